"""Per-fold counts, the model and the data audit kept current while record lines arrive.

Record lines are read from a folder as a file stream. The running per-fold sums live
in Structured Streaming's state store: a stateful aggregation in update mode emits,
for each micro-batch, only the trigrams whose counts changed, with their new totals.
Those rows are stored as one committed version per epoch (see ``sources.versions``);
the current counts are the newest row of every trigram, and every ``snapshot_every``
epochs the whole current table is stored as well so that reads stay short. A batch
thus costs work in proportion to the batch, not to the table.

Line figures (records read, well formed, valid) come from a second streaming query,
a global aggregation over the same files. Republishing the model after a batch
re-scores the whole table, since classes and scores depend on every count.

A restart from the stream checkpoints replays at most the last epoch, whose version
is then found already committed; the batch is read, so that its state is kept, and stored no more: no input is lost or counted twice, and
nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextword.operators import audits
from nextword.operators.counts import WORDS, frequency_classes
from nextword.operators.estimate import score_trigrams
from nextword.operators.ranking import model_order, quantize_scores
from nextword.operators.records import assign_folds, clean_records
from nextword.plans.model import ModelSettings, enrich_counts, pooled_with_total
from nextword.session import consume
from nextword.sources import versions

LINE_FIGURES = ("records_read", "records_well_formed", "records_valid")
COUNTS_SCHEMA = "w1 string, w2 string, w3 string, r0 bigint, r1 bigint"


def score_table(counts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Quantized (or exact) scores of every trigram of a stored counts table."""
    scored = score_trigrams(pooled_with_total(enrich_counts(counts, materialize=False)), settings.estimator)
    return quantize_scores(scored) if settings.quantized else scored


def _newest_per_trigram(rows: DataFrame) -> DataFrame:
    """The row with the largest ``epoch`` of every trigram."""
    latest = F.max_by(F.struct("r0", "r1"), "epoch")
    return rows.groupBy(*WORDS).agg(latest.alias("c")).select(*WORDS, "c.r0", "c.r1")


class CountsTable:
    """A stored counts table that a stream of record lines keeps up to date."""

    def __init__(self, spark: SparkSession, path: str, settings: ModelSettings = ModelSettings(),
                 publish_model: bool = False, snapshot_every: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.settings = settings
        self.publish_model = publish_model
        self.snapshot_every = max(int(snapshot_every), 1)

    @property
    def figures_path(self) -> str:
        """Folder of the running line figures, one committed version per epoch."""
        return f"{self.path}/_figures"

    def _counts_from(self, done: list[tuple[int, str]], pending: tuple[int, str] | None = None) -> DataFrame:
        """Current counts from committed versions, plus the changes of an uncommitted one."""
        snapshots = [(n, folder) for n, folder in done if n % self.snapshot_every == 0]
        base_epoch, base = snapshots[-1] if snapshots else (None, None)
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(f"{base}/snapshot").withColumn("epoch", F.lit(base_epoch).cast("bigint")))
        for number, folder in done + ([pending] if pending else []):
            if base_epoch is None or number > base_epoch:
                parts.append(self.spark.read.parquet(f"{folder}/changes").withColumn("epoch", F.lit(number).cast("bigint")))
        if not parts:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return _newest_per_trigram(rows)

    def counts(self) -> DataFrame:
        """The current counts ``(w1, w2, w3, r0, r1)``."""
        return self._counts_from(versions.committed_versions(self.spark, self.path))

    def apply_changes(self, changed: DataFrame, epoch_id: int) -> None:
        """Store one epoch's changed trigrams (with their new totals) as a committed version."""
        done = versions.committed_versions(self.spark, self.path)
        if any(number == epoch_id for number, _ in done):
            consume(changed)
            return
        target = versions.attempt_dir(self.path, epoch_id)
        changed.select(*WORDS, "r0", "r1").write.parquet(f"{target}/changes")
        current = None
        if epoch_id % self.snapshot_every == 0 or self.publish_model:
            current = self._counts_from(done, (epoch_id, target))
        if epoch_id % self.snapshot_every == 0:
            current.write.parquet(f"{target}/snapshot")
        if self.publish_model:
            stored = self.spark.read.parquet(f"{target}/snapshot") if epoch_id % self.snapshot_every == 0 else current
            score_table(stored, self.settings).orderBy(*model_order()).write.parquet(f"{target}/model")
        versions.commit(self.spark, target, epoch_id)

    def apply_figures(self, figures: DataFrame, epoch_id: int) -> None:
        """Store the running line figures after one epoch."""
        if any(number == epoch_id for number, _ in versions.committed_versions(self.spark, self.figures_path)):
            consume(figures)
            return
        target = versions.attempt_dir(self.figures_path, epoch_id)
        figures.write.parquet(f"{target}/figures")
        versions.commit(self.spark, target, epoch_id)

    def model(self) -> DataFrame:
        """The model published after the newest committed batch."""
        newest = versions.latest(self.spark, self.path)
        if newest is None:
            return score_table(self.spark.createDataFrame([], COUNTS_SCHEMA), self.settings)
        return self.spark.read.parquet(f"{newest[1]}/model")

    def figures(self) -> DataFrame:
        """The running line figures after the newest committed epoch."""
        newest = versions.latest(self.spark, self.figures_path)
        if newest is None:
            return self.spark.createDataFrame([(0, 0, 0)], ", ".join(f"{c} bigint" for c in LINE_FIGURES))
        return self.spark.read.parquet(f"{newest[1]}/figures")

    def profile(self) -> DataFrame:
        """The seven audit figures of the current state."""
        counts = self.counts()
        wide = self.figures().crossJoin(
            counts.agg(
                F.count(F.lit(1)).cast("bigint").alias("distinct_trigrams"),
                F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n_total"),
            )
        ).crossJoin(frequency_classes(counts).agg(F.count(F.lit(1)).cast("bigint").alias("classes"))).crossJoin(
            score_table(counts, self.settings).agg(F.count(F.lit(1)).cast("bigint").alias("scored_rows"))
        )
        pairs = ", ".join(f"'{m}', {m}" for m in audits.PROFILE_METRICS)
        return wide.select(F.expr(f"stack({len(audits.PROFILE_METRICS)}, {pairs}) as (metric, value)"))

    def counts_with_total(self) -> DataFrame:
        """The current counts with N on every row."""
        counts = self.counts()
        total = counts.agg(F.coalesce(F.sum(F.col("r0") + F.col("r1")), F.lit(0)).cast("bigint").alias("n_total"))
        return counts.crossJoin(F.broadcast(total))


def record_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Record lines ``(record_id, shard_id, line)`` arriving as Parquet files in ``source``."""
    reader = spark.readStream.schema("record_id bigint, shard_id bigint, line string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def running_counts(stream: DataFrame, settings: ModelSettings) -> DataFrame:
    """Stateful per-fold sums of the valid records of a stream of record lines."""
    records = assign_folds(clean_records(stream, settings.alphabet, settings.min_length, keep=("record_id",)))
    occ = F.col("occurrences")
    return records.groupBy(*WORDS).agg(
        F.sum(F.when(F.col("fold") == 0, occ).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("r0"),
        F.sum(F.when(F.col("fold") == 1, occ).otherwise(F.lit(0).cast("bigint"))).cast("bigint").alias("r1"),
    )


def running_figures(stream: DataFrame, settings: ModelSettings) -> DataFrame:
    """Stateful totals of records read, well formed and valid."""
    checked = audits.line_checks(stream.select("record_id", "line"), settings.alphabet, settings.min_length)
    return checked.agg(
        F.count(F.lit(1)).cast("bigint").alias("records_read"),
        F.count_if("well_formed").cast("bigint").alias("records_well_formed"),
        F.count_if("valid").cast("bigint").alias("records_valid"),
    )


def start_counts_stream(
    spark: SparkSession,
    source: str,
    table: CountsTable,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    with_figures: bool = False,
) -> list[StreamingQuery]:
    """Start keeping ``table`` current with the record lines arriving in ``source``.

    Returns the started queries: the counts, and with ``with_figures`` the line figures.
    Each processes the files present and stops; call again to take in later arrivals.
    """
    root = checkpoint_location.rstrip("/")
    counts = running_counts(record_line_stream(spark, source, max_files_per_trigger), table.settings)
    queries = [
        counts.writeStream.outputMode("update").foreachBatch(table.apply_changes)
        .option("checkpointLocation", f"{root}/counts").trigger(availableNow=True).start()
    ]
    if with_figures:
        figures = running_figures(record_line_stream(spark, source, max_files_per_trigger), table.settings)
        queries.append(
            figures.writeStream.outputMode("complete").foreachBatch(table.apply_figures)
            .option("checkpointLocation", f"{root}/figures").trigger(availableNow=True).start()
        )
    return queries
