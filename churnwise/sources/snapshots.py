"""Folders whose content a job can replace while others read it, and without deleting anything.

Every run writes a new version and then moves the folder's pointer to it.  Readers follow
the pointer, so they see the old content or the new one, never a mixture, and a run that
fails before it publishes changes nothing.  Old versions stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_POINTERS = "number long, target string"


def new_version(folder: str) -> str:
    """A fresh path under ``folder`` for the next version."""
    return f"{folder.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"


def _latest(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    try:
        pointers = spark.read.schema(_POINTERS).parquet(f"{folder.rstrip('/')}/pointers/*")
    except AnalysisException:  # nothing was published yet
        return 0, None
    row = pointers.orderBy(F.desc("number"), F.desc("target")).first()
    return (row["number"], row["target"]) if row else (0, None)


def current(spark: SparkSession, folder: str) -> str | None:
    """The path that ``folder`` stands for at present; None before the first publication."""
    return _latest(spark, folder)[1]


def publish(spark: SparkSession, folder: str, target: str) -> None:
    """Makes ``target`` what readers of ``folder`` get from now on."""
    number = _latest(spark, folder)[0] + 1
    pointer = f"{folder.rstrip('/')}/pointers/{number}-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(number, target)], _POINTERS).coalesce(1).write.parquet(pointer)
