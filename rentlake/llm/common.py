"""Helpers shared by the corpus operators: staged tables and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.session import new_work_dir

#: A table of at most this many rows of ids, hashes or counts (under 64 MB) may be broadcast.
BROADCAST_ROWS = 1_000_000


def staged(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` below the cluster's shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost executor
    never repeats the work before this point.
    """
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_lean(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``staged``, and the shuffle files that led to ``df`` are deleted as soon as it is written,
    so a job of several steps only holds those of one."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return staged(spark, df, job)
    finally:
        spark.conf.set(setting, before)


def sampled_texts(rows: DataFrame, label: str, limit: int, per_label: bool = False) -> DataFrame:
    """``text``, ``label`` and ``copies``: about ``limit`` different texts at most (of each label
    if ``per_label``), chosen by a hash of the text, each with the number of its rows."""
    digested = rows.withColumn("digest", F.xxhash64("text"))
    return _chosen(digested, label, limit, per_label).groupBy("text", label).agg(F.count("*").alias("copies"))


def sampled_documents(known: DataFrame, docs: DataFrame, label: str, limit: int) -> DataFrame:
    """The same as ``sampled_texts`` of each label, for ``known`` rows without their texts: ``doc_id``,
    ``digest`` (hash of the text) and ``label``. Only the texts chosen are fetched from ``docs``."""
    chosen = (
        _chosen(known, label, limit, per_label=True)
        .groupBy("digest", label)
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
    )
    fetched = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``limit`` bounds it
    return fetched.where(F.xxhash64("text") == F.col("digest")).dropDuplicates(["digest", label]).select("text", label, "copies")


def _chosen(rows: DataFrame, label: str, limit: int, per_label: bool) -> DataFrame:
    """The rows whose ``digest`` is among the lowest. How many differ is estimated from those in the
    lowest sixteenth."""
    chance = F.shiftright("digest", 11) / F.lit(2.0**53) + 0.5
    part = rows.where(chance < 1 / 16).groupBy(label).agg(F.count_distinct("digest").alias("n"))
    texts = {r[label]: 16 * r.n for r in part.collect()}
    rate = F.lit(1.0 if per_label else min(1.0, limit / max(1, sum(texts.values()))))
    for value, n in texts.items() if per_label else ():
        rate = F.when(F.col(label) == value, min(1.0, limit / n)).otherwise(rate)
    return rows.where(chance < rate)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are few enough; otherwise as it
    is, for a shuffled join."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest member reachable from every linked node.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction, repeats, loops
    and nulls don't matter. Returns ``node, component`` with one row per node that has a
    link to another node.

    Alternates the two star steps of Kiveris et al. (2014): neighbours above a node link to
    its least neighbour, then those below it do. Every step is a minimum per node and a
    join, so a hub's neighbours never gather in one list, and the number of rounds grows
    with the logarithm of the graph's size. Each round is checkpointed. Joins are shuffled
    at any size, since broadcasts of many rounds would add up in the driver's memory.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        edges = _small_star(_large_star(edges)).checkpoint()
    lowest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return lowest.unionByName(roots.join(lowest, "node", "left_anti"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    below = edges.join(least.hint("merge"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return below.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
