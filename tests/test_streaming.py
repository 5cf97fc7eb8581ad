"""Stream jobs end where the batch jobs end, and restarts neither lose nor repeat input."""

from __future__ import annotations

from pyspark.sql import functions as F

from nextword.plans.model import ModelSettings, count_corpus, model_frame
from nextword.session import work_dir
from nextword.sources.tables import read_table
from nextword.streaming.counts import CountsTable, start_counts_stream
from nextword.streaming.serve import rank_model, read_answers, start_request_stream
from nextword.operators.ranking import serve_requests


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _run(spark, source, table, checkpoint):
    for query in start_counts_stream(spark, source, table, checkpoint, 1, with_figures=True):
        query.awaitTermination()


def test_counts_stream_survives_a_restart(spark, small_dir):
    from nextword.operators import audits

    lines = read_table(spark, small_dir, "trigram_lines")
    root = work_dir(spark, "stream-test")
    source = f"{root}/landing"
    halves = lines.withColumn("half", (F.col("record_id") % 2).cast("int"))
    halves.where("half = 0").drop("half").repartition(3).write.parquet(source)
    table = CountsTable(spark, f"{root}/table", ModelSettings(), publish_model=True, snapshot_every=2)
    _run(spark, source, table, f"{root}/checkpoint")
    first = _rows(table.counts())
    # The second half arrives in the same folder after a stop; the stream resumes there.
    halves.where("half = 1").drop("half").repartition(3).write.mode("append").parquet(source)
    _run(spark, source, table, f"{root}/checkpoint")
    _run(spark, source, table, f"{root}/checkpoint")
    assert _rows(table.counts()) == _rows(count_corpus(lines, ModelSettings()))
    assert _rows(table.model()) == _rows(model_frame(lines, ModelSettings()))
    assert first != _rows(table.counts())
    assert _rows(table.profile()) == _rows(audits.corpus_profile(lines))


def test_replayed_epoch_is_not_applied_twice(spark, small_dir):
    lines = read_table(spark, small_dir, "trigram_lines")
    counts = count_corpus(lines, ModelSettings())
    table = CountsTable(spark, work_dir(spark, "replay") + "/table", ModelSettings())
    table.apply_changes(counts, 1)
    table.apply_changes(counts.limit(3).withColumn("r0", F.lit(999).cast("bigint")), 1)
    assert _rows(table.counts()) == _rows(counts)


def test_request_stream_answers_each_request_once(spark, small_dir):
    requests = read_table(spark, small_dir, "prediction_requests")
    model = model_frame(read_table(spark, small_dir, "trigram_lines"), ModelSettings())
    root = work_dir(spark, "serve-test")
    requests.repartition(3).write.parquet(f"{root}/landing")
    # A redelivered copy of every request arrives later.
    requests.write.mode("append").parquet(f"{root}/landing")
    query = start_request_stream(spark, f"{root}/landing", rank_model(model), f"{root}/answers",
                                 f"{root}/checkpoint", max_files_per_trigger=2)
    query.awaitTermination()
    assert _rows(read_answers(spark, f"{root}/answers")) == _rows(serve_requests(model, requests))


def test_counts_upsert_applies_each_shard_once(spark, small_dir):
    from nextword.plans.delivery import upsert_counts

    lines = read_table(spark, small_dir, "trigram_lines")
    table = work_dir(spark, "upsert") + "/table"
    first = _rows(upsert_counts(spark, table, lines.where("shard_id = 1000")))
    again = _rows(upsert_counts(spark, table, lines))
    rerun = _rows(upsert_counts(spark, table, lines))
    assert first == _rows(count_corpus(lines.where("shard_id = 1000"), ModelSettings()))
    assert again == rerun == _rows(count_corpus(lines, ModelSettings()))


def test_resumed_runs_write_into_their_own_folders(spark, small_dir):
    import os

    from nextword.plans.stages import resume_stopped_runs

    runs = read_table(spark, small_dir, "runs")
    out = work_dir(spark, "resume-test")
    first = _rows(resume_stopped_runs(spark, runs, read_table(spark, small_dir, "stage_lines"), out))
    local = out.removeprefix("file:")
    stages_of = {f"{r.run_id}/{r.output_path.split(':', 1)[-1].strip('/')}": r.last_stage for r in runs.collect()}
    expected = {"step1": ["step2", "step3", "model"], "step2": ["step3", "model"], "step3": ["model"]}
    for name, last in stages_of.items():
        assert sorted(os.listdir(f"{local}/{name}")) == sorted(expected[last])
        parts = [f for f in os.listdir(f"{local}/{name}/model") if f.startswith("part-")]
        assert len(parts) == 1
    stamps = {name: os.path.getmtime(f"{local}/{name}/model/_SUCCESS") for name in stages_of}
    again = _rows(resume_stopped_runs(spark, runs, read_table(spark, small_dir, "stage_lines"), out))
    assert first == again
    assert stamps == {name: os.path.getmtime(f"{local}/{name}/model/_SUCCESS") for name in stages_of}
