"""Relational building blocks: matched and unmatched rows, key de-duplication and
pre-aggregated bridge walks.

Joins are written as plain equi-joins and left to the planner: with adaptive execution
a side is broadcast only when its measured size at run time is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise both sides shuffle on the key. The
one explicit broadcast is for tables whose size is fixed by the data model
(``fixed_size``), such as the 17-row category list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fixed_size(df: DataFrame) -> DataFrame:
    """Mark a table whose row count is fixed by the data model (not growing with the data)
    for broadcast, so that joining it never shuffles the large side."""
    return F.broadcast(df)


def _keys_of(right: DataFrame, keys: list[str], distinct_keys: bool) -> DataFrame:
    side = right.select(*keys)
    # Many repeats per key (rentals per copy, payments per rental): reduce them map-side.
    # The aggregate hash-partitions on the join keys, so the join reuses its exchange.
    return side.distinct() if distinct_keys else side


def matched(left: DataFrame, right: DataFrame, on: str | Sequence[str], distinct_keys: bool = False) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right``, never duplicated
    (``EXISTS``). Null keys match nothing."""
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(_keys_of(right, keys, distinct_keys), keys, "left_semi").select(*left.columns)


def unmatched(left: DataFrame, right: DataFrame, on: str | Sequence[str], distinct_keys: bool = False) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` (``NOT EXISTS``). Null keys on the
    right hide nothing, unlike ``NOT IN``."""
    keys = [on] if isinstance(on, str) else list(on)
    return left.join(_keys_of(right, keys, distinct_keys), keys, "left_anti").select(*left.columns)


def one_per_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """One row per key, for extracts whose rows sharing a key are exact copies."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def rentals_per_copy(rental: DataFrame, *extra: Column) -> DataFrame:
    """Rentals counted per inventory copy (``inventory_id``, ``rentals`` plus extra sums).

    Counting before joining turns the largest fact table into one row per copy, so the
    walk to films and categories joins small inputs. Partial aggregation runs before the
    shuffle, so a customer or copy holding many rentals does not overload one task.
    """
    return (
        rental.where(F.col("inventory_id").isNotNull())
        .groupBy("inventory_id")
        .agg(F.count(F.lit(1)).alias("rentals"), *extra)
    )


def per_film(per_copy: DataFrame, inventory: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Roll per-copy measures up to films through the inventory (copy -> film)."""
    copies = inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")
    return (
        per_copy.join(copies, "inventory_id")
        .groupBy("film_id")
        .agg(*[F.sum(m).alias(m) for m in measures])
    )


def revenue_per_rental(payment: DataFrame) -> DataFrame:
    """Payment rows summed per rental (``rental_id``, ``paid``); rows count as stored and
    ``paid`` is null when every amount of the rental is null."""
    return (
        payment.where(F.col("rental_id").isNotNull())
        .groupBy("rental_id")
        .agg(F.sum("amount").alias("paid"))
    )


def rental_copy(rental: DataFrame) -> DataFrame:
    """The rental -> copy edge, without null copies."""
    return rental.where(F.col("inventory_id").isNotNull()).select("rental_id", "inventory_id")
