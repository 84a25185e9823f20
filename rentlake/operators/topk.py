"""Ranked top-k, globally and per group.

A global top-k is ``orderBy`` directly followed by ``limit``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own k best rows and only those reach the
final merge, so no full sort or single-partition shuffle of the input happens.

Per group, ``row_number`` over a window filtered to ``<= k`` is planned with a partial
``WindowGroupLimit`` before the shuffle, so a hot group sends at most k rows per map
task instead of all its rows.

The order must be total (end it with a unique tie-break) for the result to be stable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``."""
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= k)
