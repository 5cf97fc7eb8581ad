"""Where jobs keep intermediate and output folders.

Lineage is cut with ``DataFrame.checkpoint()`` or with tables written to the shared
folder that the cluster names in ``spark.checkpoint.dir``. On a local master with no
such setting, a fresh folder under the system temporary directory is used instead,
which is only safe when the driver and the executors share one machine.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session's settings.

    ``spark.checkpoint.dir`` wins; else the context's checkpoint folder, if one was set.
    On a local master with neither, a fresh temporary folder becomes the checkpoint
    folder of the context.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nextword-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, writing into the shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one job's outputs.

    The folder is not created; the first write into it does that.
    """
    return f"{shared_root(spark)}/jobs/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint(df, eager: bool = True):
    """Reliable checkpoint of ``df`` in the shared folder (never a local one)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


def _hadoop_path(spark: SparkSession, path: str):
    """Hadoop ``FileSystem`` and ``Path`` for ``path``, so that any cluster filesystem works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its filesystem."""
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, folder.rstrip("/") + "/_SUCCESS")


def consume(batch: DataFrame) -> None:
    """Compute ``batch`` and keep nothing.

    A streaming batch with state must be read to its end even if its result is stored already: its state is
    committed only then.
    """
    batch.write.format("noop").mode("overwrite").save()


@contextmanager
def wrapping_sums(spark: SparkSession) -> Iterator[None]:
    """Sums in DataFrames made inside wrap beyond 64 bits, as in stored builds, and do not fail the job."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder``; empty when it does not exist."""
    fs, hpath = _hadoop_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]
