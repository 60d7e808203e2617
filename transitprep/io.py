"""Writing result tables, reading them back and joining them with large texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many ids are sent to every task to pick out texts; beyond that the texts are shuffled.
MAX_SENT_IDS = 1_000_000


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table.

    Reading the written table back cuts the lineage: later steps and retries
    start from storage instead of recomputing the inputs.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.option("basePath", path)
    return reader.schema(df.schema).parquet(path) if not partition_by else reader.parquet(path)


def sent_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, marked to be sent to every task of a join if they are few enough, so that the texts they pick out stay in place.

    Left to itself, Spark judges by the size of the files that the ids are read
    from and may shuffle every text to find a few.
    """
    return F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids
