"""Competition ranking ("1, 1, 3") that does not put a whole group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, within: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``: 1 plus the number of rows of the same ``within`` group
    whose ``value`` is strictly greater. Ties share a rank and leave a gap.

    A window over the rows themselves would sort each whole group in one
    task. Instead the ranks are computed on the group's histogram of distinct
    values, which is far smaller than the group (a group with N failures has
    fewer than sqrt(2N) distinct counts), and joined back on (group, value).
    """
    hist = df.groupBy(*within, value).agg(F.count(F.lit(1)).alias("_c"))
    above = Window.partitionBy(*within).orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *within,
        value,
        (F.lit(1) + F.coalesce(F.sum("_c").over(above), F.lit(0))).cast("bigint").alias(out),
    )
    return df.join(ranks, [*within, value], "inner")
