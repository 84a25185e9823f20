"""The corpus operators bound to a folder of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet``
for each table, and returns the operator's full result over the whole table.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm import (
    decontamination,
    license_scan,
    page_text,
    quality,
    repeat_removal,
    simhash_dedup,
    source_mix,
    target_sampling,
    token_counts,
    toxicity,
    url_filter,
    vector_dedup,
    whitening,
)
from rentlake.session import new_work_dir

#: Longest document that fits one training sequence, in tokens.
CONTEXT_TOKENS = 512

#: From this score on a document counts as toxic.
TOXIC_SCORE = 0.7

#: Quality grade that a document must probably reach to stay.
GOOD_GRADE = 1

#: Words of a passage that must not occur twice in the corpus.
REPEATED_WORDS = 20

#: Principal components kept of each embedding.
COMPONENTS = 32

#: Hosts and sections that a crawl may or may not use: host, path, action.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, counted with the byte-level BPE vocabulary in the
    folder that ``TOKENIZER_DIR`` names. The cache lies in the folder that the session setting
    ``spark.rentlake.tokenCountCache`` names, else in a new one for this run."""
    counts = token_counts.token_counts(
        spark,
        _table(spark, data_dir, "documents").select("doc_id", "text"),
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        spark.conf.get("spark.rentlake.tokenCountCache", None) or new_work_dir(spark, "token-count-cache"),
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document, and the group it falls in."""
    return simhash_dedup.simhash_groups(spark, _table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items."""
    return decontamination.contaminated(
        spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents."""
    return license_scan.license_blocks(_table(spark, data_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings grouped by a cosine of 0.95 or more."""
    return vector_dedup.embedding_groups(spark, _table(spark, data_dir, "embeddings"), min_cosine=0.95)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is more likely good than not."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    grades = quality.quality_grades(spark, docs, quality_ratings(spark, docs, data_dir), wanted=GOOD_GRADE)
    return grades.withColumn("keep", F.col("p_wanted") >= 0.5)


def quality_ratings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("grade"))
    return docs.select("doc_id", "text").join(labels, "doc_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page."""
    return page_text.main_text(spark, _table(spark, data_dir, "pages").select("page_id", "url", "html"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document. A third of the ids is held out: their labels
    teach nothing, so they measure the score."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    known = _table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity.toxicity_scores(spark, docs, known)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "evidence",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the training mix takes."""
    return source_mix.mix_sources(spark, _table(spark, data_dir, "documents"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl may use each page, by URL rules and redirects."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.filter_urls(spark, _table(spark, data_dir, "pages"), rules).drop("url")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's place along the principal components, one row for each component.

    Components are fitted to embeddings in steps of 1/64, as whole numbers. ``deviation`` is the
    squared distance from the mean times the squared number of vectors, which keeps it whole; null
    where it exceeds 64 bits. ``identity_error`` is how far the result's covariance is from the
    identity at most.
    """
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    vectors = whitening.usable_vectors(_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", steps.alias("vector")
    )
    fitted = whitening.fit_whitening(spark, vectors, COMPONENTS)
    whitened = whitening.whiten(spark, vectors, fitted)
    found = len(fitted.variances)
    spread = whitening.scatter(whitened, "whitened", np.zeros(found), np.eye(found)) / max(fitted.n, 1)
    sums = vectors.agg(*[F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(len(fitted.mean))]).first() if found else ()
    squares = F.zip_with(
        "vector",
        F.array(*[F.lit(s).cast("long") for s in sums]),
        lambda x, s: F.try_multiply(F.lit(fitted.n).cast("long") * x - s, F.lit(fitted.n).cast("long") * x - s),
    )
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances])
    return whitened.select(
        "vec_id",
        F.aggregate(squares, F.lit(0).cast("long"), F.try_add).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).cast("double").alias("explained"),
        F.lit(float(np.abs(spread - np.eye(found)).max(initial=0.0))).alias("identity_error"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document loses to passages that occur earlier, and a digest of the rest."""
    left = repeat_removal.remove_repeats(spark, _table(spark, data_dir, "documents").select("doc_id", "text"), REPEATED_WORDS)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return target_sampling.target_sample(
        spark, _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10
    )
