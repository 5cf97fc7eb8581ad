"""Answer next-word requests as they arrive, against a fixed model.

Requests are read as a file stream. A request is the distinct
``(request_id, w1, w2, k_used)``; Structured Streaming drops repeats with its state
store, without a watermark, so a retry that comes days later still answers once and
a late request is answered rather than dropped. At scale the state store should be
the RocksDB provider, which keeps the keys on disk.

The model is ranked once before the stream starts. Ranks within a context come from
a global sort with per-partition offsets, so a context with a huge number of
continuations is spread over many tasks. Each micro-batch joins only the contexts it
asks for and only down to its deepest k; its answers are written as a committed
version numbered by the epoch, so a replayed batch is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nextword.operators.ordering import broadcast_if_small, with_position
from nextword.session import consume
from nextword.sources import versions
from nextword.operators.ranking import continuation_order

REQUEST_SCHEMA = (
    "request_id bigint, session_id bigint, ts timestamp, received_at timestamp, "
    "w1 string, w2 string, k int, client string"
)


def rank_model(model: DataFrame) -> DataFrame:
    """Model rows with ``rank``: 1-based place within the context, best first."""
    return with_position(model.select("w1", "w2", "w3", "probability"), continuation_order(),
                         by=["w1", "w2"], name="rank").withColumn("rank", F.col("rank").cast("int"))


def request_keys(requests: DataFrame, default_k: int = 5) -> DataFrame:
    """``(request_id, w1, w2, k_used)`` of answerable requests, repeats not yet removed."""
    return (
        requests.where(F.col("w1").isNotNull() & F.col("w2").isNotNull())
        .select("request_id", "w1", "w2", F.coalesce(F.col("k"), F.lit(default_k)).cast("int").alias("k_used"))
        .where(F.col("k_used") > 0)
    )


class AnswerWriter:
    """Joins each micro-batch of new requests with the ranked model and stores the answers."""

    def __init__(self, ranked: DataFrame, results: str):
        self.ranked = ranked
        self.results = results.rstrip("/")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if any(number == epoch_id for number, _ in versions.committed_versions(batch.sparkSession, self.results)):
            consume(batch)
            return
        # The batch comes from the state store; it is read there once and used three times.
        batch = batch.persist()
        try:
            self._answer(batch, epoch_id)
        finally:
            batch.unpersist()

    def _answer(self, batch: DataFrame, epoch_id: int) -> None:
        k_max = batch.agg(F.max("k_used")).first()[0]
        if k_max is None:
            return
        target = versions.attempt_dir(self.results, epoch_id)
        contexts = broadcast_if_small(batch.select("w1", "w2").distinct())
        candidates = self.ranked.where(F.col("rank") <= F.lit(int(k_max))).join(contexts, ["w1", "w2"], "left_semi")
        answers = batch.join(candidates, ["w1", "w2"]).where(F.col("rank") <= F.col("k_used"))
        answers.select("request_id", "w1", "w2", "k_used", "rank", "w3", "probability").write.parquet(
            f"{target}/answers"
        )
        versions.commit(batch.sparkSession, target, epoch_id)


def start_request_stream(
    spark: SparkSession,
    source: str,
    ranked: DataFrame,
    results: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
    default_k: int = 5,
) -> StreamingQuery:
    """Start answering the requests that arrive as Parquet files in ``source``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    keys = request_keys(reader.parquet(source), default_k).dropDuplicates(["request_id", "w1", "w2", "k_used"])
    return (
        keys.writeStream.foreachBatch(AnswerWriter(ranked, results))
        .option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )


ANSWER_SCHEMA = "request_id bigint, w1 string, w2 string, k_used int, rank int, w3 string, probability double"


def read_answers(spark: SparkSession, results: str) -> DataFrame:
    """All answers of committed micro-batches."""
    folders = [f"{folder}/answers" for _, folder in versions.committed_versions(spark, results)]
    if not folders:
        return spark.createDataFrame([], ANSWER_SCHEMA)
    return spark.read.schema(ANSWER_SCHEMA).parquet(*folders)
