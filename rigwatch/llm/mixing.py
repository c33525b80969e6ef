"""Mixing of sources to target weights by systematic sampling.

Each source gets a share of all words by its weight, but no more than
``MOST_REPEATS`` times what it has; what is cut off goes to the other sources.
A document is then expected to appear target / source size times. Expected
copies are summed up along the source, a random offset is added, and a document
is taken once for every whole number its stretch crosses. Documents lie in
order of size, so that long and short ones are taken in proportion. Only
DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.window import Window

from rigwatch.llm.columns import apart

MOST_REPEATS = 3
#: Documents that are ranked in one place, about.
CELL_ROWS = 20_000
#: Expected copies are whole numbers of 1 / 2**SHIFT, so that sums over billions of documents stay exact.
SHIFT = 24


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row for each source.

    Sources take the weights in turn, by code point, the null source last.
    Sources are filled up in order of how soon they reach their limit: the share
    of a unit of weight among those that are not full is then the same.
    """
    everywhere = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(everywhere) - 1) % len(weights)
    limit = F.col("source_size") * MOST_REPEATS
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))).withColumn("limit", limit)
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    unit = left / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    filled = weighed.withColumn("unit", unit).withColumn("full", F.col("limit") <= F.col("unit") * F.col("weight"))
    # from the first source that does not fill up, the unit stays as it is
    rest = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("unit").alias("unit")))).over(whole)["unit"]
    target = F.when(F.col("full"), F.col("limit").cast("double")).otherwise(F.least(F.col("limit").cast("double"), rest * F.col("weight")))
    return filled.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """Add to each document how often the mix takes it.

    Added columns: ``size`` (words), ``source_size``, ``target`` (words wanted
    from its source) and ``copies`` (0 to 3); columns of these names are
    replaced. The result depends on the rows and ``seed`` only. Null texts have
    size 0; null sources form a source of their own, without crashing on null
    ids, repeated rows or empty tables.
    """
    added = ("size", "source_size", "target", "copies")
    numbered, name = apart(docs)
    id, text, source = name[id], name[text], name[source]
    sized = numbered.withColumn("size", word_count(F.col(text)))
    # like sizes are neighbours: eight steps for each doubling; a cell holds a bounded number of documents of a step
    step = F.floor(F.log2(F.col("size") + 1) * 8)
    cells = docs.agg(F.greatest(F.ceil(F.count("*") / CELL_ROWS), F.lit(1))).scalar()
    sized = sized.withColumn("step", step).withColumn("tie", F.xxhash64(F.lit(seed), F.col(id), F.col(text)))
    sized = sized.withColumn("cell", F.pmod("tie", cells))

    cells = sized.groupBy(F.col(source).alias("source"), "step", "cell").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    along = Window.partitionBy("source").orderBy("step", "cell")
    cells = cells.withColumn("before", F.sum("n").over(along) - F.col("n"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    cells = cells.alias("c").join(targets.alias("t"), F.expr("c.source <=> t.source"))
    cells = cells.select(F.col("c.source").alias("_source"), F.col("step").alias("_step"), F.col("cell").alias("_cell"), "before", "source_size", "target")

    placed = sized.join(cells, F.col(source).eqNullSafe(F.col("_source")) & (F.col("step") == F.col("_step")) & (F.col("cell") == F.col("_cell")))
    inside = Window.partitionBy("_source", "_step", "_cell").orderBy("size", F.col(id), "tie")
    rank = F.col("before") + F.row_number().over(inside)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share = F.round(expected * (1 << SHIFT)).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("_source")), F.lit(1 << SHIFT))
    placed = placed.withColumns({"until": rank * share + offset, "expected": share})
    crossed = F.shiftright("until", SHIFT) - F.shiftright(F.col("until") - F.col("expected"), SHIFT)
    kept = [F.col(name[c]).alias(c) for c in docs.columns if c not in added]
    return placed.withColumn("copies", crossed.cast("int")).select(*kept, *added)


def emit_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[float, ...] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns it had."""
    numbered, name = apart(docs)
    mixed = mix_sources(numbered, name[id], name[text], name[source], weights, seed)
    taken = mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return taken.select(*name.values()).toDF(*docs.columns)
