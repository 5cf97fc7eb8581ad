"""Readers and writers: byte offsets, SequenceFiles, stage text and the ordered model file."""

from __future__ import annotations

import os


from nextword.operators.ranking import sort_model
from nextword.session import work_dir
from nextword.sources.sequence import read_sequence_lines, write_sequence_lines
from nextword.sources.stages import write_model_text
from nextword.sources.text import lines_from_bodies, numbered_lines, read_text_lines

# Made-up file bodies for the test, with every kind of line ending.
BODIES = [
    (1, "a\r\nbb\rccc\n\nd"),      # CR LF, CR, LF, an empty line, no final terminator
    (2, "אב גד\n\n"),              # two-byte letters; nothing follows the final terminator
    (3, ""),                        # an empty file has no lines
    (4, "x\r\r\ny"),                # CR then CR LF: an empty line between them
]
EXPECTED = [
    (1, 0, "a"), (1, 3, "bb"), (1, 6, "ccc"), (1, 10, ""), (1, 11, "d"),
    (2, 0, "אב גד"), (2, 10, ""),
    (4, 0, "x"), (4, 2, ""), (4, 4, "y"),
]


def test_lines_from_bodies_keep_byte_offsets(spark):
    files = spark.createDataFrame(BODIES, "shard_id bigint, body string")
    got = sorted(tuple(r) for r in lines_from_bodies(files).collect())
    assert got == EXPECTED


def test_text_files_are_read_with_byte_offsets(spark):
    folder = work_dir(spark, "text-files").removeprefix("file:")
    os.makedirs(folder)
    for shard, body in BODIES:
        with open(f"{folder}/part-{shard}.txt", "wb") as handle:
            handle.write(body.encode("utf-8"))
    # Each file read alone, so that its lines can be told apart.
    rows = []
    for shard, _ in BODIES:
        rows += [(shard, r.record_id, r.line) for r in read_text_lines(spark, f"{folder}/part-{shard}.txt").collect()]
    assert sorted(rows) == EXPECTED
    whole = []
    for shard, _ in BODIES:
        path = f"{folder}/part-{shard}.txt"
        whole += [(shard, r.record_id, r.line) for r in read_text_lines(spark, path, whole_files=True).collect()]
    assert sorted(whole) == EXPECTED


def test_large_text_files_are_split_between_tasks(spark, monkeypatch):
    body = "".join(f"line {i} é{'x' * (i % 50)}" + ("\r\n", "\n", "\r", "\n\n")[i % 4] for i in range(3000)) + "last"
    folder = work_dir(spark, "large-text").removeprefix("file:")
    os.makedirs(folder)
    with open(f"{folder}/one.txt", "wb") as handle:
        handle.write(body.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        read = read_text_lines(spark, folder)
        got = sorted(tuple(r) for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = lines_from_bodies(spark.createDataFrame([(1, body)], "shard_id int, body string")).select("record_id", "line")
    assert got == sorted(tuple(r) for r in whole.collect())
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ExistingRDD" not in plan.replace("Scan ExistingRDD[_file", "")


def test_sequence_files_keep_64_bit_keys_and_raw_text(spark):
    big = 1 << 40
    rows = [(big + 1, "a b c\t1\t2"), (big + 2, " lead\r"), (big + 3, ""), (big + 3, "")]
    path = work_dir(spark, "seq") + "/files"
    write_sequence_lines(spark.createDataFrame(rows, "record_id bigint, line string").repartition(2), path)
    got = read_sequence_lines(spark, path)
    assert dict(got.dtypes)["record_id"] == "bigint"
    assert sorted(tuple(r) for r in got.collect()) == sorted(rows)


def test_sequence_files_with_small_keys(spark):
    rows = [(0, "x y z\t1\t1"), (5, "q\tw")]
    path = work_dir(spark, "seq-small") + "/files"
    write_sequence_lines(spark.createDataFrame(rows, "record_id bigint, line string"), path)
    assert sorted(tuple(r) for r in read_sequence_lines(spark, path).collect()) == rows


def test_model_file_is_one_file_in_model_order(spark):
    scored = spark.createDataFrame(
        [(f"w{i % 7}", f"v{i % 3}", f"t{i}", float(i % 5) / 10) for i in range(300)],
        "w1 string, w2 string, w3 string, probability double",
    ).repartition(5)
    path = work_dir(spark, "model-file")
    write_model_text(scored, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    positioned = sort_model(scored, quantized=False).orderBy("position").collect()
    with open(f"{path}/{parts[0]}", encoding="utf-8") as handle:
        written = handle.read().splitlines()
    assert written == [f"{r.w1} {r.w2} {r.w3}\t{r.probability!r}" for r in positioned]
    numbered = numbered_lines(spark, path).orderBy("line_no").collect()
    assert [r.line for r in numbered] == written and [r.line_no for r in numbered] == list(range(1, 301))


def test_stage_text_round_trips(spark):
    from nextword.sources.stages import read_stage_text, write_stage_text

    counts = spark.createDataFrame([("a", "b", "c", 1, 2), ("a", "b", "d", 0, 7)], "w1 string, w2 string, w3 string, r0 bigint, r1 bigint")
    scored = spark.createDataFrame([("a", "b", "c", 2.6471339734664265e-4), ("a", "b", "d", float("inf"))],
                                   "w1 string, w2 string, w3 string, probability double")
    for stage, df in (("step1", counts), ("step3", scored)):
        path = work_dir(spark, stage)
        write_stage_text(df, path, stage)
        assert sorted(map(tuple, read_stage_text(spark, path, stage).collect())) == sorted(map(tuple, df.collect()))


def test_ordered_parts_concatenate_in_model_order(spark):
    scored = spark.createDataFrame(
        [(f"w{i % 11}", "v", f"t{i:03d}", float(i % 4)) for i in range(200)],
        "w1 string, w2 string, w3 string, probability double",
    ).repartition(4)
    path = work_dir(spark, "model-parts")
    write_model_text(scored, path, single_file=False)
    written = []
    for name in sorted(f for f in os.listdir(path) if f.startswith("part-")):
        with open(f"{path}/{name}", encoding="utf-8") as handle:
            written += handle.read().splitlines()
    positioned = sort_model(scored, quantized=False).orderBy("position").collect()
    assert written == [f"{r.w1} {r.w2} {r.w3}\t{r.probability!r}" for r in positioned]


def test_document_records_skip_the_text_round_trip_exactly(spark, small_dir):
    from nextword.functions.alphabets import LATIN
    from nextword.operators.records import clean_records
    from nextword.sources.documents import documents_to_lines, valid_document_records
    from nextword.sources.tables import read_table

    # Made-up documents: a vertical tab inside a word shifts the fields of its line.
    made_up = spark.createDataFrame(
        [(1, "ab\x0bcd ef gh ij kl"), (2, "Mixed case words here and here"), (3, None), (4, "one two")],
        "doc_id bigint, text string",
    )
    for docs in (made_up, read_table(spark, small_dir, "documents").select("doc_id", "text")):
        direct = valid_document_records(docs, LATIN)
        through_lines = clean_records(documents_to_lines(docs), LATIN, keep=("record_id",))
        assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, through_lines.collect()))
