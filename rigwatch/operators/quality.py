"""Data-quality checks that guard the stored tables.

Parquet enforces no constraint, so each rule a relational table would
enforce (required columns, unique keys, the level domain, resolvable
lookups) is a query returning the offending rows. Loads run the relevant
check on what they are about to write and refuse to write when it finds
anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class CheckFailed(Exception):
    """A load found rows breaking a table rule and wrote nothing."""


def null_violations(df: DataFrame, required: list[str], item_cols: list[str]) -> DataFrame:
    """One row per (item, required column) that is null: ``item_cols`` plus
    ``column_name``."""
    parts = [
        df.where(F.col(c).isNull()).select(*item_cols, F.lit(c).alias("column_name")) for c in required
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_keys(df: DataFrame, scope: list[str], key: str) -> DataFrame:
    """Non-null key values that occur more than once within a scope: ``scope``,
    ``key_value`` and ``n``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(*scope, F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def key_not_unique(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key combinations that occur more than once, with their count ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def level_violations(accepted: DataFrame, levels: tuple[str, ...] = ("ERROR", "WARNING")) -> DataFrame:
    """Accepted log lines whose level is not in ``levels`` (case-sensitive)."""
    return accepted.where(~F.col("type_msg").isin(*levels))


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise :class:`CheckFailed` when ``violations`` has any row, with their number and one of them."""
    first = violations.first()
    if first is not None:
        raise CheckFailed(f"{what}: {violations.count()} rows, such as {first.asDict()}")
