"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

Pairs are found with covering locality-sensitive hashing. Every fingerprint
is put into 2^(r+1) - 1 tables, each keeping the bits that a structured mask
selects. For any r bits some mask keeps none of them, so two fingerprints
that differ in at most r bits agree in at least one table: no pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.session import ensure_checkpoint_dir

BITS = 64
SEED = 42

#: Up to this many different fingerprints of one table entry are compared
#: with each other in one task (256 KB of them). Larger entries are linked
#: through the points around each fingerprint instead, which is linear.
DIRECT_LIMIT = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """64-bit SimHash of the word shingles of ``text``, as a signed integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A bit is set when it is set in over half of the shingles' hashes. Fewer
    words than a shingle count as one shingle; no words give 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def covering_masks(max_bits: int) -> list[int]:
    """Masks such that any ``max_bits`` bit positions are left out by at least one.

    Bit i has the code i mod 2^(r+1). Mask v keeps the bits whose code has
    an odd number of ones in common with v. For r codes, some v other than 0
    has an even number in common with each of them.
    """
    size = 1 << (max_bits + 1)
    return [sum(1 << i for i in range(BITS) if ((i % size) & v).bit_count() % 2) for v in range(1, size)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def linked(members: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect ``members`` exactly as all pairs within ``max_bits`` would.

    At most one link fewer than there are members: each is linked once, to
    the neighbour it was first reached from.
    """
    left = np.unique(members)
    while left.size > 1:
        found, left = [left[0]], left[1:]
        while found and left.size:
            at = found.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            if near.any():
                found.extend(left[near])
                yield from ((int(at), int(x)) for x in left[near])
                left = left[~near]


def _direct_links(buckets: DataFrame, max_bits: int) -> DataFrame:
    def link(batches):
        for batch in batches:
            pairs = [p for m in batch["members"] for p in linked(np.asarray(m, np.int64), max_bits)]
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")

    members = buckets.groupBy("mask", "kept").agg(F.collect_list("fp").alias("members"))
    return members.select("members").mapInPandas(link, "a long, b long")


def _links_around_points(buckets: DataFrame, masks: list[int], max_bits: int) -> DataFrame:
    """Links within buckets of any size, from rows that grow with the members, not their pairs.

    Two fingerprints are within r bits exactly if some point lies within
    floor(r/2) of one and within ceil(r/2) of the other. So each fingerprint
    is written once per point around it, and all that meet at a point are
    linked to the least one that lies in the inner ring there. Members of a
    bucket differ only in bits that its mask leaves out, so only these vary.
    """
    inner, outer = max_bits // 2, max_bits - max_bits // 2

    def around(v: int) -> list[tuple[int, bool]]:
        ring, seen = {0}, {0: 0}
        free = [1 << i for i in range(BITS) if not masks[v] >> i & 1]
        for distance in range(1, outer + 1):
            ring = {x | bit for x in ring for bit in free if not x & bit}
            seen.update((x, distance) for x in ring)
        return [(_signed(x), d <= inner) for x, d in seen.items()]

    spark = buckets.sparkSession
    offsets = spark.createDataFrame([(v, x, near) for v in range(len(masks)) for x, near in around(v)],
                                    "mask int, offset long, near boolean")
    points = buckets.join(F.broadcast(offsets), "mask").select(
        "mask", "fp", "near", F.col("fp").bitwiseXOR(F.col("offset")).alias("point"))
    centres = points.filter("near").groupBy("mask", "point").agg(F.min("fp").alias("centre"))
    return (points.join(centres, ["mask", "point"]).filter("fp != centre")
            .select(F.col("fp").alias("a"), F.col("centre").alias("b")).distinct())


def fingerprint_links(distinct: DataFrame, max_bits: int, direct_limit: int = DIRECT_LIMIT) -> DataFrame:
    """Links ``(a, b)`` that connect the different fingerprints ``fp`` as all close pairs would."""
    masks = covering_masks(max_bits)
    entries = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(v).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("kept"))
        for v, m in enumerate(masks)])).alias("e")).select("fp", "e.mask", "e.kept")
    shared = entries.groupBy("mask", "kept").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = entries.join(shared, ["mask", "kept"]).checkpoint()
    links = _direct_links(buckets.filter(F.col("n") <= direct_limit), max_bits)
    if not buckets.filter(F.col("n") > direct_limit).isEmpty():
        links = links.unionByName(_links_around_points(buckets.filter(F.col("n") > direct_limit), masks, max_bits))
    return links


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 3, max_bits: int = 3, direct_limit: int = DIRECT_LIMIT) -> DataFrame:
    """Fingerprint and near-duplicate group of every row of ``docs``.

    Returns ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest id that can be reached over fingerprints at most
    ``max_bits`` bits apart, the row's own included. A null or blank text has
    fingerprint zero and links like any other. Repeated rows stay repeated;
    a null id is never the smallest unless its whole group has none. Other
    columns are ignored, whatever their names.

    Equal fingerprints are merged before any comparison, so copies of one
    text cost no more than one row however many there are.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    marked = docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col)).alias("fp")).checkpoint()
    distinct = marked.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct, max_bits, direct_limit))
    grouped = (distinct.join(groups, distinct["fp"] == groups["node"], "left")
               .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_fp = grouped.join(least, "component").select("fp", "component_id")
    return marked.join(by_fp, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest id stays.

    Columns are unchanged. Rows that repeat an id are copies: one of them stays.
    Of rows without an id, only those with equal texts are copies. An empty
    table gives no rows.
    """
    groups = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    first = groups.select(F.col("component_id").alias("_kept")).distinct()
    kept = docs.join(first, docs[id_col].eqNullSafe(first["_kept"]), "left_semi")
    return kept.withColumn("_copy", F.when(F.col(id_col).isNull(), F.xxhash64(text_col))).dropDuplicates([id_col, "_copy"]).drop("_copy")
