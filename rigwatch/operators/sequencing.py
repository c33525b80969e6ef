"""Global numbering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rigwatch.session import materialize


def sequence(df: DataFrame, order_cols: list[str], out: str = "rn") -> DataFrame:
    """Number the rows 1..N in the total order of ``order_cols``.

    ``order_cols`` must identify each row, so the order has no ties. A window
    ``row_number() OVER (ORDER BY ...)`` would pull every row into one task;
    instead the rows are range-partitioned and sorted, each row gets its
    position inside its partition, and a running total of the (few)
    partition sizes turns that into a global position. The sorted rows are
    materialised in the shared checkpoint folder first, so the positions
    stay fixed if a task is re-run.
    """
    ordered = df.orderBy(*order_cols).select(
        *df.columns,
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    ordered = materialize(ordered)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a size bounded by the partition count.
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    rn = (F.col("_off") + (F.col("_mid") - F.col("_base")) + 1).cast("bigint")
    return numbered.select(*df.columns, rn.alias(out))
