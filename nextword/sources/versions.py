"""Numbered versions of a stored table, committed by a marker written last.

Each attempt at a version goes to a fresh folder ``v=<n>-<id>``; the version counts
only once its ``commit`` marker exists. A replayed or retried attempt therefore never
needs to delete what an earlier, interrupted attempt left behind, and readers never
see a half-written version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from nextword.session import committed, list_names, path_exists


def attempt_dir(table: str, number: int) -> str:
    """A fresh folder for one attempt at version ``number`` of ``table``."""
    return f"{table.rstrip('/')}/v={number}-{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, folder: str, number: int) -> None:
    """Mark the attempt in ``folder`` as the committed version ``number``."""
    spark.createDataFrame([(number,)], "version bigint").coalesce(1).write.json(f"{folder}/commit")


def committed_versions(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """``(number, folder)`` of every committed version, oldest first, one folder per number."""
    found: dict[int, str] = {}
    for name in sorted(list_names(spark, table)):
        number = name[2:].split("-", 1)[0]
        if not (name.startswith("v=") and number.isdigit()):
            continue
        folder = f"{table.rstrip('/')}/{name}"
        if int(number) not in found and committed(spark, f"{folder}/commit"):
            found[int(number)] = folder
    return sorted(found.items())


def finished(spark: SparkSession, folder: str) -> str | None:
    """Where the output ``folder`` was written to the end: there, or in a retry beside it; None if nowhere."""
    folder = folder.rstrip("/")
    if committed(spark, folder):
        return folder
    parent, name = folder.rsplit("/", 1)
    retries = (f"{parent}/{x}" for x in sorted(list_names(spark, parent)) if x.startswith(f"{name}.retry-"))
    return next((x for x in retries if committed(spark, x)), None)


def unused(spark: SparkSession, folder: str) -> str:
    """``folder``, or a fresh retry beside it where an interrupted write left something behind."""
    folder = folder.rstrip("/")
    return f"{folder}.retry-{uuid.uuid4().hex[:12]}" if path_exists(spark, folder) else folder


def latest(spark: SparkSession, table: str, before: int | None = None) -> tuple[int, str] | None:
    """The newest committed version, optionally only among those numbered below ``before``."""
    versions = [v for v in committed_versions(spark, table) if before is None or v[0] < before]
    return versions[-1] if versions else None
