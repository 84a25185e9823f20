"""SimHash near-duplicates by meeting in the middle.

Two fingerprints that differ in at most r bits have a common neighbour within half of r
bits of each. So every fingerprint emits all variants within half the radius, fingerprints
meet at equal variants, and colliding pairs are verified by their exact bit distance. Where
r is odd, the bit left over is absorbed by leaving out one third of the bits in turn: one of
the thirds holds a differing bit, and the rest then differs in at most r - 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlake.llm.common import connected_components, staged

BITS = 64
SEED = 42


def simhash_groups(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Words are runs without ASCII white space, A-Z in lower case. A fingerprint bit is 1 if it
    is set in over half of the XXH64 hashes of the shingles, repeats included; texts of fewer
    words have one shingle, and null or empty ones the fingerprint zero, which links like any
    other. Rows whose fingerprints are linked, directly or over others, by at most
    ``max_bits`` differing bits share a component, named after its least ``doc_id``.

    Repeated rows stay. A null ``doc_id`` names no component unless its members have no other.
    """
    prints = staged(
        spark,
        docs.select("doc_id", "text").mapInPandas(_fingerprinter(shingle_words), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long"),
        "simhash",
    )
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(close_pairs(groups.select("fp"), max_bits))
    joined = groups.join(members.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp")
    )
    least = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(least, "component").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` names their component: one document of each group.

    Where rows repeat a ``doc_id``, one of them stays. Rows without an id all stay: nothing
    tells them apart.
    """
    groups = simhash_groups(spark, docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    unique = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return unique.select(docs.columns).unionByName(docs.where("doc_id is null"))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the distinct fingerprints ``fp`` that differ in 1 to
    ``max_bits`` bits."""
    parts = []
    for part, mask in enumerate(_masks(max_bits)):
        flipped = prints.select("fp", F.explode(F.lit(_flips(mask, max_bits // 2))).alias("flip"))
        key = F.col("fp").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip"))
        parts.append(flipped.select("fp", F.lit(part).cast("byte").alias("part"), key.alias("key")))
    variants = reduce(DataFrame.unionByName, parts)
    a, b = variants.alias("a"), variants.alias("b")
    differ = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    same_outside = F.lit(False)
    for part, mask in enumerate(_masks(max_bits)):
        same_outside |= (F.col("a.part") == part) & (differ.bitwiseAND(F.lit(mask)) == 0) & (
            F.col("a.fp").bitwiseAND(F.lit(mask)) != F.col("a.key")
        )
    # Fingerprints equal outside the part left out share every variant; one meeting is enough.
    # Spark's size estimate leaves out that each fingerprint has over a hundred variants, so it
    # would take them for a small table and broadcast them: both sides are shuffled instead.
    return (
        a.join(b.hint("merge"), (F.col("a.part") == F.col("b.part")) & (F.col("a.key") == F.col("b.key"))
               & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(differ) <= max_bits) & ~same_outside)
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
        .distinct()
    )


def _masks(max_bits: int) -> list[int]:
    """The bits compared in each part, as signed longs: all for an even radius, else two thirds."""
    if max_bits % 2 == 0:
        return [-1]
    thirds = [sum(1 << i for i in range(k, BITS, 3)) for k in range(3)]
    return [_signed(((1 << BITS) - 1) ^ third) for third in thirds]


def _flips(mask: int, most: int) -> list[int]:
    """All ways to flip up to ``most`` of the mask's bits."""
    bits = [i for i in range(BITS) if mask >> i & 1]
    return [_signed(sum(1 << i for i in some)) for n in range(most + 1) for some in combinations(bits, n)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as a signed long."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), dtype=">u8")
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 65536):
        ones += np.unpackbits(hashes[i : i + 65536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _fingerprinter(shingle_words: int):
    def run(batches: Iterator) -> Iterator:
        for batch in batches:
            batch["fp"] = [fingerprint(t, shingle_words) for t in batch.pop("text")]
            yield batch

    return run
