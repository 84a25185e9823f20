"""Mixing sources to target weights.

Documents get hash-random keys. Within each source they are ranged by key, and a prefix sum
of their sizes runs over the ranges and then inside each range, so that no task holds a
whole source. Each source is cut where the sum meets its budget; a source whose budget
exceeds its size starts over with a second epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"

#: Documents in one range of keys, on average.
ROWS_PER_RANGE = 2_000


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    share: float = 1.5,
    max_epochs: float = 2.0,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    A document's size is its number of words (0 for a null or empty text). Sources in the
    order of their names by code point, null last, weigh ``weights``, repeating, and share
    ``share`` times all sizes. No source gets more than ``max_epochs`` times its size; what
    that leaves over goes to the others by weight. ``taken`` is how many words of the document
    the mix takes, repeats counted: the document at the cut gives only its first words, so
    each source gives exactly its target, rounded down.

    Keys depend on the rows alone, so reruns agree; repeated rows are interchangeable.
    """
    sized = staged(
        spark,
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("doc_id", "text").alias("key"),
        ),
        "source-mix",
    )
    budgets = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
        weights, share, max_epochs,
    )
    ranges = F.ceil(F.col("rows") / ROWS_PER_RANGE)
    # The upper 32 bits of the key, from 0 to 1, place it in one of the source's ranges.
    at = (F.shiftright("key", 32) + 2**31) / F.lit(2.0**32)
    placed = sized.join(
        F.broadcast(budgets) if budgets.count() <= 100_000 else budgets, sized.source.eqNullSafe(budgets.name)
    ).withColumn("range", F.floor(at * ranges))

    by_source = Window.partitionBy("name").orderBy("range")
    before = (
        placed.groupBy("name", "range")
        .agg(F.sum("size").alias("in_range"))
        .select("name", "range", (F.sum("in_range").over(by_source) - F.col("in_range")).alias("before"))
        .withColumnsRenamed({"name": "name_", "range": "range_"})
    )
    inside = Window.partitionBy("name", "range").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    start = F.col("before") + F.col("upto") - F.col("size")
    budget = F.floor("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return (
        placed.withColumn("upto", F.sum("size").over(inside))
        .join(before, F.col("name").eqNullSafe(F.col("name_")) & (F.col("range") == F.col("range_")))
        .withColumn("taken", taken.cast("long"))
        .select("doc_id", "source", "size", "source_size", "target", "taken")
    )


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """``name, source_size, rows, target`` for each row of ``sources`` (source, source_size,
    rows).

    Filling by weight until none is above its limit ends at one level: sources whose limit
    divided by weight is below the level get their limit, the others the level times their
    weight. The windows hold one row for each source.
    """
    names = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(names) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", max_epochs * F.col("source_size"))
    everything = Window.partitionBy(F.lit(0))
    filling = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    by_weight = left / F.sum("weight").over(later) * F.col("weight")
    # Once a source stays under its limit, all later ones do, at the same level.
    level = F.first(
        F.when(by_weight < F.col("limit"), by_weight / F.col("weight")), ignorenulls=True
    ).over(filling.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return limited.withColumn("level", level).select(
        F.col("source").alias("name"),
        "source_size",
        "rows",
        F.coalesce(F.col("level") * F.col("weight"), F.col("limit")).alias("target"),
    )
