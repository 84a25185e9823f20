"""Token counts with a cache keyed by content and tokenizer digests.

A text is tokenized once for each tokenizer version: its SHA-256 digest is joined to the
counts stored earlier, only texts without one are encoded, once for all their copies,
and the new counts are appended to the cache.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"

#: White space and what follows it. Python counts four separators, U+001C to U+001F, as
#: white space, tokenizers don't.
PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")

#: Texts encoded at a time, and pieces remembered by one task.
BATCH_TEXTS = 64
REMEMBERED_PIECES = 1_000_000


def token_counts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``tokenizer_file`` is a tokenizers ``.json`` file on the driver; its contents travel
    with the tasks. ``cache`` is a folder that all executors reach; it is made on first
    use. Counts are those of the whole text without added begin or end tokens.

    A null text counts as empty: 0 bytes, 0 tokens. Repeated rows and ids stay. An empty
    table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    version = hashlib.sha256(model.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256)).alias("digest")

    # An empty append makes the folder, so that the first run reads an empty cache.
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    known = _cached(spark, cache, version)
    # The document with the least hash of its id stands for all copies of a text. Only digests
    # and hashes are grouped; the texts move once, to the join.
    keyed = docs.select(text.alias("text"), digest, F.xxhash64("doc_id").alias("row"))
    misses = keyed.groupBy("digest").agg(F.min("row").alias("row")).join(known, "digest", "left_anti")
    found = (
        keyed.join(misses.hint("shuffle_hash"), ["digest", "row"], "left_semi")
        .select("digest", "text")
        .mapInPandas(_encoder(model), "digest binary, n_tokens long")
        .dropDuplicates(["digest"])
        .select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
    )
    found.write.mode("append").parquet(cache)

    return (
        docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest)
        .join(_cached(spark, cache, version), "digest", "left")
        .select("doc_id", "n_bytes", "n_tokens")
    )


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    """Stored counts of one tokenizer version; runs that overlapped may have stored a text twice."""
    rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    return rows.groupBy("digest").agg(F.first("n_tokens").alias("n_tokens"))


def splits_at_spaces(model: dict) -> bool:
    """Whether tokens of this tokenizer never span the place where white space follows another
    character, so that the pieces between such places may be counted alone."""
    pre = model.get("pre_tokenizer") or {}
    return (
        model.get("normalizer") is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
        and not any(re.search(r"\s", t["content"]) or t.get("rstrip") for t in model.get("added_tokens", []))
    )


@functools.lru_cache(maxsize=2)
def text_counter(model: str):
    """A function from a list of texts to their token counts; a worker keeps it between tasks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    if not splits_at_spaces(json.loads(model)):
        return encode
    pieces = PIECES.findall
    known: dict[str, int] = {}

    def count(texts: list[str]) -> list[int]:
        split = [pieces(t) for t in texts]
        new = list({p for ps in split for p in ps if p not in known})
        if len(known) > REMEMBERED_PIECES:
            known.clear()
            new = list({p for ps in split for p in ps})
        known.update(zip(new, encode(new)))
        return [sum(map(known.__getitem__, ps)) for ps in split]

    return count


def _encoder(model: str):
    def encode(batches: Iterator) -> Iterator:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = text_counter(model)
        for batch in batches:
            texts = batch.pop("text").tolist()
            batch["n_tokens"] = [
                n for i in range(0, len(texts), BATCH_TEXTS) for n in count(texts[i : i + BATCH_TEXTS])
            ]
            yield batch

    return encode
