"""Edge cases of parsing, validity, folds, scoring and quantizing.

All records here are made up for the tests, many of them malformed on purpose.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from nextword.functions.numbers import java_double_string, quantize
from nextword.operators.records import assign_folds, classify_lines, clean_records, extract_records
from nextword.plans.model import ModelSettings, count_corpus, model_frame
from nextword.sources.stages import parse_stage_lines

ALEF, BET, GIMEL, DALET = "א", "ב", "ג", "ד"
HW1, HW2, HW3 = ALEF + BET, BET + GIMEL, GIMEL + DALET


def lines(spark, rows):
    return spark.createDataFrame(rows, "record_id bigint, line string")


def test_no_rows_gives_an_empty_model(spark):
    assert model_frame(lines(spark, []), ModelSettings()).count() == 0
    assert model_frame(lines(spark, [(0, "a b c\t1\t1")]), ModelSettings()).count() == 0


def test_one_record_scores_two_over_sixteen(spark):
    model = model_frame(lines(spark, [(0, f"{HW1} {HW2} {HW3}\t1990\t4\t1\t1")]), ModelSettings())
    assert [r.probability for r in model.collect()] == [0.125]


def test_quantizing_rounds_small_scores():
    values = [1e-10, 1e-17, 0.5]
    assert [1.0 - (1.0 - v) for v in values] == [1.000000082740371e-10, 0.0, 0.5]


def test_quantize_column(spark):
    df = spark.createDataFrame([(1e-10,), (1e-17,), (float("inf"),)], "p double")
    assert [r.q for r in df.select(quantize(F.col("p")).alias("q")).collect()] == [1.000000082740371e-10, 0.0, float("inf")]


def test_negative_odd_key_is_fold_one(spark):
    recs = spark.createDataFrame([(-1, "x", "y", "z", 1), (-2, "x", "y", "z", 1), (7, "x", "y", "z", 1)],
                                 "record_id bigint, w1 string, w2 string, w3 string, occurrences bigint")
    assert [r.fold for r in assign_folds(recs).orderBy("record_id").collect()] == [0, 1, 1]


def test_hebrew_rule_rejects_points_quotes_digits_newlines(spark):
    pointed = ALEF + "ַ" + BET  # a vowel point inside the word
    rows = [
        (0, f"{pointed} {HW2} {HW3}\t1\t1\t1\t1"),
        (1, f"{HW1}\" {HW2} {HW3}\t1\t1\t1\t1"),
        (2, f"{HW1}1 {HW2} {HW3}\t1\t1\t1\t1"),
        (3, f"{HW1} {HW2} {GIMEL}ך\t1\t1\t1\t1"),  # ends in a final form: kept
        (4, f"{HW1} {HW2} {HW3} {HW3}\t1\t1\t1"),  # no-break space joins two words
    ]
    kept = clean_records(lines(spark, rows)).collect()
    assert [r.record_id for r in kept] == [3]
    reasons = {r.record_id: r.outcome for r in classify_lines(lines(spark, rows)).collect()}
    assert reasons[0] == reasons[1] == reasons[2] == reasons[4] == "alphabet" and reasons[3] == "accepted"


def test_trailing_newline_inside_a_word_field_is_whitespace(spark):
    rows = [(0, f"{HW1} {HW2} {HW3}\t1\t5\t1\t1\n"), (1, f"{HW1} {HW2} {HW3}\t1\t5\r\n")]
    assert [r.occurrences for r in clean_records(lines(spark, rows)).orderBy("record_id").collect()] == [5, 5]


def test_counts_are_signed_digits_within_64_bits(spark):
    texts = ["+5", "-5", "007", "1.5", "1e3", "9223372036854775808", "", "٣"]
    rows = [(i, f"{HW1} {HW2} {HW3}\t1\t{t}\t1\t1") for i, t in enumerate(texts)]
    got = [r.occurrences for r in extract_records(lines(spark, rows)).orderBy("record_id").collect()]
    # Two tabs around an empty count are one separator, so field 4 is then the pages value.
    assert got == [5, -5, 7, 0, 0, 0, 1, 0]


def test_leading_space_gives_an_empty_first_word(spark):
    got = extract_records(lines(spark, [(0, f" {HW1} {HW2} {HW3}\t1\t1")])).collect()
    assert got[0].w1 == "" and got[0].w2 == HW1


def test_short_stage_lines_are_skipped_and_bad_numbers_fail(spark):
    stage = spark.createDataFrame([(1, "a b c\t1 2"), (1, "a b c\t1"), (1, "a b c\t+3 007 ")], "run_id bigint, line string")
    assert [(r.r0, r.r1) for r in parse_stage_lines(stage, "step1", keep=["run_id"]).collect()] == [(1, 2), (3, 7)]
    bad = spark.createDataFrame([(1, "a b c\t1 x")], "run_id bigint, line string")
    try:
        parse_stage_lines(bad, "step1", keep=["run_id"]).collect()
    except Exception as error:  # the job must fail rather than return rows
        assert "unreadable" in str(error)
    else:
        raise AssertionError("an unreadable number must fail the job")


def test_scored_stage_reads_java_doubles(spark):
    texts = ["3.2E-5", "0.0", "Infinity", "3", "1."]
    stage = spark.createDataFrame([(1, f"a b c\t{t}") for t in texts], "run_id bigint, line string")
    assert [r.probability for r in parse_stage_lines(stage, "step3").collect()] == [3.2e-5, 0.0, math.inf, 3.0, 1.0]


def test_zero_count_gives_infinity_and_null(spark):
    one = lines(spark, [(0, f"{HW1} {HW2} {HW3}\t1\t0\t1\t1")])
    assert [r.probability for r in model_frame(one, ModelSettings()).collect()] == [math.inf]
    assert [r.probability for r in model_frame(one, ModelSettings(estimator="deleted")).collect()] == [None]


def test_large_totals_do_not_overflow(spark):
    rows = [(0, f"{HW1} {HW2} {HW3}\t1\t3000000000\t1\t1"), (1, f"{HW1} {HW2} {HW3}\t1\t3000000000\t1\t1")]
    model = model_frame(lines(spark, rows), ModelSettings(quantized=False)).collect()
    # N = 6e9 and t_sum = 6e9: the product is taken in doubles.
    assert model[0].probability == 2 / (6e9 * 6e9)


def test_java_double_text(spark):
    values = [0.001, 0.0009999, 1e7, 9999999.0, 1e-4, 2.6471339734664265e-4, math.inf, 0.0, 1e23, 0.1470588235294118]
    want = ["0.001", "9.999E-4", "1.0E7", "9999999.0", "1.0E-4", "2.6471339734664265E-4", "Infinity", "0.0",
            "1.0E23", "0.1470588235294118"]
    df = spark.createDataFrame([(v,) for v in values], "p double")
    assert [r.s for r in df.select(java_double_string(F.col("p")).alias("s")).collect()] == want


def test_repeats_add_and_results_ignore_partitioning(spark):
    rows = [(i, f"{HW1} {HW2} {HW3}\t1\t{i % 3 + 1}\t1\t1") for i in range(40)] + [(0, f"{HW1} {HW2} {HW3}\t1\t1\t1\t1")]
    one = count_corpus(lines(spark, rows).repartition(1), ModelSettings()).collect()
    many = count_corpus(lines(spark, rows).repartition(7), ModelSettings()).collect()
    assert one == many and one[0].r0 == sum(i % 3 + 1 for i in range(0, 40, 2)) + 1


def test_java_double_text_needs_the_shortest_formatter(spark, monkeypatch):
    from nextword.functions import numbers

    monkeypatch.setattr(numbers, "_SHORTEST_FORMATTER", "org.example.Missing")
    with pytest.raises(Exception, match="org.example.Missing"):
        spark.range(1).select(numbers.java_double_string(F.lit(0.5))).collect()
