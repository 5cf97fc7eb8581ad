"""Relations that hold for any corpus, checked on random small ones."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nextword.operators.counts import frequency_classes
from nextword.operators.estimate import attach_class_stats
from nextword.operators.counts import unpivot_folds
from nextword.plans.model import ModelSettings, count_corpus, model_frame

WORDS = ["אב", "בג", "גד", "דה", "ה", "אב1"]  # two made-up words are invalid on purpose
record = st.tuples(
    st.integers(min_value=-20, max_value=60),
    st.sampled_from(WORDS), st.sampled_from(WORDS), st.sampled_from(WORDS),
    st.sampled_from(["1", "2", "5", "x", "-3", "+2", "007"]),
)


def as_lines(spark, records):
    rows = [(k, f"{a} {b} {c}\t2000\t{n}\t1\t1") for k, a, b, c, n in records]
    return spark.createDataFrame(rows, "record_id bigint, line string")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, max_size=30))
def test_class_sums_and_row_counts(spark, records):
    counts = count_corpus(as_lines(spark, records), ModelSettings())
    classes = frequency_classes(counts).collect()
    trigrams = counts.count()
    for fold in (0, 1):
        assert sum(c.n_r for c in classes if c.fold == fold) == trigrams
        other = 1 - fold
        assert sum(c.t_r for c in classes if c.fold == fold) == sum(c.r * c.n_r for c in classes if c.fold == other)
    assert attach_class_stats(unpivot_folds(counts), frequency_classes(counts)).count() == 2 * trigrams
    assert model_frame(as_lines(spark, records), ModelSettings()).count() == trigrams


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=1, max_size=30))
def test_shifting_every_key_swaps_folds_and_keeps_scores(spark, records):
    shifted = [(k + 1, a, b, c, n) for k, a, b, c, n in records]
    first = model_frame(as_lines(spark, records), ModelSettings()).collect()
    second = model_frame(as_lines(spark, shifted), ModelSettings()).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    c1 = {tuple(r[:3]): (r.r0, r.r1) for r in count_corpus(as_lines(spark, records), ModelSettings()).collect()}
    c2 = {tuple(r[:3]): (r.r1, r.r0) for r in count_corpus(as_lines(spark, shifted), ModelSettings()).collect()}
    assert c1 == c2
