"""Reading corpus tables and joining against intermediate tables of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a narrow table is broadcast; a larger one is joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` under names that clash with nothing, and the columns that bring the old names back."""
    names = {c: c if c in used else f"aside_{k}_" for k, c in enumerate(docs.columns)}
    return docs.select(*(docs[c].alias(name) for c, name in names.items())), [F.col(name).alias(c) for c, name in names.items()]


def sized(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count shows at most ``most`` rows, else as it is.

    Only for narrow tables that are already stored (checkpointed), so that the count is cheap.
    """
    return F.broadcast(df) if df.count() <= most else df
