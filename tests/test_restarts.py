"""Jobs and streams that stopped at a bad moment go on where they were."""

from __future__ import annotations

import os

import pytest

from nextword.operators.ranking import serve_requests
from nextword.plans.model import ModelSettings, build_model, count_corpus, model_frame
from nextword.session import work_dir
from nextword.sources.tables import read_table
from nextword.streaming.counts import CountsTable, start_counts_stream
from nextword.streaming.serve import rank_model, read_answers, start_request_stream


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _forget_last_batch(checkpoint: str) -> None:
    """As after a stop between the result's commit and Spark's own note that the batch is done."""
    notes = checkpoint.removeprefix("file:") + "/commits"
    last = max((name for name in os.listdir(notes) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{notes}/{name}"):
            os.remove(f"{notes}/{name}")


def test_counts_stream_goes_on_after_its_last_batch_is_replayed(spark, small_dir):
    lines = read_table(spark, small_dir, "trigram_lines")
    root = work_dir(spark, "replayed-counts")
    lines.where("record_id % 2 = 0").repartition(2).write.parquet(f"{root}/landing")
    table = CountsTable(spark, f"{root}/table")
    run = lambda: [q.awaitTermination() for q in start_counts_stream(spark, f"{root}/landing", table, f"{root}/notes", with_figures=True)]
    run()
    _forget_last_batch(f"{root}/notes/counts")
    _forget_last_batch(f"{root}/notes/figures")
    lines.where("record_id % 2 <> 0").write.mode("append").parquet(f"{root}/landing")
    run()
    run()
    assert _rows(table.counts()) == _rows(count_corpus(lines))
    assert table.figures().first()["records_read"] == lines.count()


def test_request_stream_goes_on_after_its_last_batch_is_replayed(spark, small_dir):
    requests = read_table(spark, small_dir, "prediction_requests")
    model = model_frame(read_table(spark, small_dir, "trigram_lines"))
    ranked = rank_model(model)
    root = work_dir(spark, "replayed-requests")
    requests.where("request_id % 2 = 0").write.parquet(f"{root}/landing")
    run = lambda: start_request_stream(spark, f"{root}/landing", ranked, f"{root}/answers", f"{root}/notes").awaitTermination()
    run()
    _forget_last_batch(f"{root}/notes")
    requests.where("request_id % 2 <> 0").write.mode("append").parquet(f"{root}/landing")
    run()
    run()
    assert _rows(read_answers(spark, f"{root}/answers")) == _rows(serve_requests(model, requests))


def test_interrupted_stage_is_written_again_beside_its_remains(spark):
    lines = spark.createDataFrame(
        [(0, "גן עדן שלי\t2000\t3\t1\t1"), (1, "גן עדן שלו\t2000\t2\t1\t1")], "record_id bigint, line string"
    )
    whole = _rows(build_model(spark, lines, work_dir(spark, "whole")))
    for stage in ("step1", "step3", "model"):
        out = work_dir(spark, "stopped")
        build_model(spark, lines, out)
        os.remove(f"{out.removeprefix('file:')}/{stage}/_SUCCESS")
        assert _rows(build_model(spark, lines, out)) == whole


def test_folder_with_another_build_is_refused(spark):
    lines = spark.createDataFrame([(0, "a b c\t2000\t3\t1\t1")], "record_id bigint, line string")
    out = work_dir(spark, "settings")
    build_model(spark, lines, out, ModelSettings())
    with pytest.raises(ValueError, match="another folder"):
        build_model(spark, lines, out, ModelSettings(estimator="deleted"))


def test_missing_scores_are_null_in_the_stored_model(spark):
    lines = spark.createDataFrame([(0, "גן עדן שלי\t2000\tx\t1\t1")], "record_id bigint, line string")
    model = build_model(spark, lines, work_dir(spark, "no-total"), ModelSettings(estimator="deleted"))
    assert [row["probability"] for row in model.collect()] == [None]
