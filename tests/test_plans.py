"""The physical plans stay on the JVM, broadcast only the small class table, push filters down."""

from __future__ import annotations

from nextword.plans import jobs
from nextword.plans.model import ModelSettings, model_frame
from nextword.sources.tables import read_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_plan_has_no_python_and_broadcasts_classes(spark, small_dir):
    model = model_frame(read_table(spark, small_dir, "trigram_lines"), ModelSettings())
    text = plan_text(model)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


def test_top_continuations_limit_each_context_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.best_continuations(spark, small_dir))
    assert "WindowGroupLimit" in text


def test_delivery_cutoff_reaches_the_shard_scan(spark, small_dir):
    df = jobs.late_counts(spark, small_dir)
    optimized = df._jdf.queryExecution().executedPlan().toString()
    assert "delivered_at" in optimized and "PushedFilters" in optimized


def test_counting_reads_only_the_key_and_the_line(spark, small_dir):
    from nextword.plans.model import count_corpus

    text = plan_text(count_corpus(read_table(spark, small_dir, "trigram_lines"), ModelSettings()))
    assert "ReadSchema: struct<record_id:bigint,line:string>" in text or "struct<record_id:bigint,line:string>" in text
    assert "shard_id" not in text.split("ReadSchema")[-1].split("\n")[0]


def test_counts_are_summed_inside_each_task_before_the_shuffle(spark, small_dir):
    from nextword.plans.model import count_corpus

    text = plan_text(count_corpus(read_table(spark, small_dir, "trigram_lines"), ModelSettings()))
    assert "partial_sum" in text


def test_a_profile_splits_each_line_once(spark, small_dir):
    from nextword.operators.audits import counted_outcomes
    from nextword.operators.records import classify_lines

    lines = read_table(spark, small_dir, "trigram_lines")
    for df in (counted_outcomes(lines), classify_lines(lines).where("outcome <> 'accepted'")):
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert optimized.count("split(") == 1
