"""Insert-only loading of keyed deliveries, all runs planned at once.

A dimension table (equipment, sensor assignments) is loaded delivery by
delivery. Each delivery is one *run*, applied in a fixed order:

* a record is *new* when its key is null or not yet stored;
* the run is rejected whole when a new record lacks a required value or a
  new key appears twice in the run;
* otherwise its new records are appended; stored rows never change, so a
  later record for a known key is ignored.

Running the deliveries one Spark job at a time would not scale with the
number of deliveries, so the outcome of every run is computed together.
Whether run *k* is accepted depends only on which earlier runs were
accepted, and accepting a run can only make later runs acceptable (it stores
keys that then stop being new), never the reverse. The accepted set is
therefore the least fixpoint of "a run is accepted when every problem key
it has was stored by an earlier accepted run". It is reached by iterating
from the runs that have no problem at all, until no further run is accepted;
usually the first pass settles it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.session import materialize


@dataclass
class InsertOnlyPlan:
    """Everything an insert-only load of several runs decides.

    ``final``: stored rows plus inserted rows (the table after the load).
    ``inserted``: the rows appended, with the run's ``file_name``.
    ``runs``: one row per run: ``file_name``, ``accepted``, ``reason``
    (null, 'null_value' or 'duplicate_key'), ``rows_in``, ``rows_inserted``.
    ``changes``: ignored updates of stored keys, one row per differing field.
    ``loaded``: the records with a key of all accepted runs, in their own columns.
    """

    final: DataFrame
    inserted: DataFrame
    runs: DataFrame
    changes: DataFrame
    loaded: DataFrame


def plan_insert_only(
    records: DataFrame,
    stored: DataFrame,
    key: str,
    values: list[str],
    run_order: list[str],
    delivery_col: str = "file_name",
    deliveries: DataFrame | None = None,
) -> InsertOnlyPlan:
    """Plan the load of ``records`` (all runs) onto ``stored``.

    ``records`` holds one row per record with ``delivery_col``, the
    ``run_order`` columns (which together identify and order a run), ``key``
    and ``values``. ``stored`` holds ``key`` and ``values``. ``key`` and every
    column in ``values`` are required. ``deliveries`` lists every run (its
    ``delivery_col`` and ``run_order`` columns), so that a delivery without
    records still counts as a run; by default the runs are those of
    ``records``.
    """
    run = F.struct(*[F.col(c) for c in run_order])
    recs = records.withColumn("_run", run)
    known = stored.select(F.col(key).alias("_skey"), F.lit(True).alias("_stored"))

    # One row per run and key settles everything; the deliveries are parsed once for it. A key
    # that a run inserts occurs in it once, so the minimum of its values is the record itself.
    facts = materialize(
        recs.groupBy("_run", delivery_col, key)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.bool_or(reduce(lambda a, b: a | b, [F.col(v).isNull() for v in values])).alias("_incomplete"),
            *[F.min(v).alias(v) for v in values],
        )
        .join(known, F.col(key) == F.col("_skey"), "left")
        .drop("_skey")
    )
    lacks = F.col(key).isNull() | F.col("_incomplete")
    problems = facts.where(F.col("_stored").isNull() & (lacks | (F.col("_n") > 1)))

    refused, n_refused = problems.select("_run").distinct(), None
    while True:
        held = facts.join(refused, "_run", "left_anti").groupBy(key).agg(F.min("_run").alias("_first"))
        uncovered = ~F.coalesce(F.col("_first") < F.col("_run"), F.lit(False))
        verdict = materialize(
            problems.join(held, key, "left")
            .groupBy("_run")
            .agg(F.bool_or(uncovered).alias("_refused"), F.bool_or(uncovered & lacks).alias("_lacking"))
        )
        refused = verdict.where("_refused").select("_run")
        doubtful, still = verdict.agg(F.count(F.lit(1)), F.count_if("_refused")).first()
        if still == (doubtful if n_refused is None else n_refused):
            break
        n_refused = still

    # A new key is inserted by the first accepted run that has it.
    fresh = facts.where(F.col(key).isNotNull() & F.col("_stored").isNull()).join(refused, "_run", "left_anti")
    first = fresh.groupBy(key).agg(F.min(F.struct("_run", delivery_col, *values)).alias("_f"))
    inserted = materialize(first.select(key, "_f.*"))
    final = stored.select(key, *values).unionByName(inserted.select(key, *values))

    per_run = facts.groupBy("_run", delivery_col).agg(F.sum("_n").alias("rows_in"))
    if deliveries is not None:
        all_runs = deliveries.select(run.alias("_run"), delivery_col).distinct()
        per_run = all_runs.join(per_run.drop(delivery_col), "_run", "left")
    counts = inserted.groupBy("_run").agg(F.count(F.lit(1)).alias("rows_inserted"))
    accepted = ~F.coalesce("_refused", F.lit(False))
    runs = (
        per_run.join(verdict, "_run", "left")
        .join(counts, "_run", "left")
        .select(
            "_run",
            delivery_col,
            accepted.alias("accepted"),
            F.when(~accepted, F.when(F.col("_lacking"), "null_value").otherwise("duplicate_key")).alias("reason"),
            F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
            F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"),
        )
    )

    # Ignored changes: records of accepted runs for keys stored before the run.
    loaded = recs.where(F.col(key).isNotNull()).join(refused, "_run", "left_anti")
    old = [F.col(v).alias("_old_" + v) for v in values]
    before = stored.select(key, *old).unionByName(inserted.select(key, *old, F.col("_run").alias("_since")), allowMissingColumns=True)
    compared = loaded.join(before, key).where(F.col("_since").isNull() | (F.col("_run") > F.col("_since")))
    changes = reduce(
        DataFrame.unionByName,
        [
            compared.where(~F.col(v).eqNullSafe(F.col("_old_" + v))).select(
                delivery_col,
                F.col(key).alias("key_id"),
                F.lit(v).alias("field"),
                F.col("_old_" + v).cast("string").alias("stored"),
                F.col(v).cast("string").alias("incoming"),
            )
            for v in values
        ],
    ).distinct()

    return InsertOnlyPlan(
        final=final,
        inserted=inserted.select(delivery_col, key, *values),
        runs=runs,
        changes=changes,
        loaded=loaded.select(*records.columns),
    )
