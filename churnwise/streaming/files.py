"""Tables of files as streams, oldest file first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: New files that one micro-batch takes from a table.  A micro-batch costs much the same whether
#: its files are small or large, so it is cut by their size and not by their number.
BATCH_BYTES = 1 << 30


def new_files(spark: SparkSession, schema: StructType | str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files under ``path`` as a stream, up to ``BATCH_BYTES`` in a micro-batch, or
    ``files_per_batch`` files where that is given."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
