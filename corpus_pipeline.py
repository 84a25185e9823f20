"""From raw documents to a training mix.

Each stage takes the documents that the one before it kept and returns those that it keeps;
the last one says how many words of each document the mix takes. ``run`` writes every
stage's result below the session's shared folder and starts the next one from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import decontamination, quality, simhash_dedup, source_mix, toxicity
from rentlake.llm.common import staged
from rentlake.llm.queries import GOOD_GRADE, TOXIC_SCORE, quality_ratings


def _labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't rejected; those without an id stay."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under the toxicity limit."""
    scores = toxicity.toxicity_scores(spark, docs, _labels(spark, data_dir).select("doc_id", "toxic"))
    return _without(docs, scores.where(F.col("score") >= TOXIC_SCORE))


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely of a good grade than not."""
    grades = quality.quality_grades(spark, docs, quality_ratings(spark, docs, data_dir), wanted=GOOD_GRADE)
    return _without(docs, grades.where(F.col("p_wanted") < 0.5))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose SimHashes differ in at most 3 bits."""
    return simhash_dedup.keep_one_of_each(spark, docs, shingle_words=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return decontamination.without_contaminated(spark, docs, benchmark)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return source_mix.mix_sources(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
