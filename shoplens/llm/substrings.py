"""Passages that repeat across documents, found by content-defined chunks.

Texts are cut where a gear rolling hash of the last bytes is smallest among
the neighbouring word ends. A cut depends only on the text around it, so a
passage is cut the same way wherever it stands, also after insertions. Chunks
are compared by digest; runs of chunks seen earlier are cut out.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: One random 32-bit value per byte, from a fixed seed.
GEAR = np.array([random.Random(f"gear {b}").getrandbits(32) for b in range(256)], np.uint32)
SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))

#: A cut is the smallest hash among this many word ends to either side, so
#: chunks have about twice as many words.
REACH = 3


def _rolling(codes: np.ndarray) -> np.ndarray:
    """Gear hash of the 16 bytes that end at each position.

    Shifting by one per byte is a sum over the window; it is built by doubling.
    """
    hashes = GEAR[codes]
    for width in (1, 2, 4, 8):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
    return hashes


def chunks(data: bytes, reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """Offsets at which the chunks of ``data`` start, its length at the end, and their words.

    Empty text has no chunk. Text that repeats one word has equal hashes
    everywhere, so no cut: it is one chunk.
    """
    codes = np.frombuffer(data, np.uint8)
    blank = SPACES[codes]
    ends = np.flatnonzero(blank[1:] & ~blank[:-1]) + 1
    if not len(codes):
        return np.zeros(1, np.int64), np.zeros(0, np.int64)
    at_end = np.full(len(ends) + 2 * reach, np.iinfo(np.uint32).max, np.uint32)
    at_end[reach:len(ends) + reach] = _rolling(codes)[ends - 1]
    middle = at_end[reach:len(ends) + reach]
    lowest = np.ones(len(ends), bool)
    for k in range(1, reach + 1):
        lowest &= middle < at_end[reach - k:len(ends) + reach - k]
        lowest &= middle <= at_end[reach + k:len(ends) + reach + k]
    cuts = np.flatnonzero(lowest)
    starts = np.concatenate([[0], ends[cuts], [len(codes)]])
    total = len(ends) + (not blank[-1])
    return starts, np.diff(np.concatenate([[0], cuts + 1, [total]]))


def _chunk_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per chunk: id, digest, where it stands, its words, and if the text had it before."""
    for batch in batches:
        columns = []
        for row_id, text in zip(batch["id"], batch["text"]):
            data = (text or "").encode("utf-8", "replace")
            starts, words = chunks(data)
            bounds = starts.tolist()
            digests = np.array([xxhash.xxh3_64_intdigest(data[a:b].strip()) for a, b in zip(bounds, bounds[1:])],
                               np.uint64).view(np.int64)
            first = np.zeros(len(digests), bool)
            first[np.unique(digests, return_index=True)[1]] = True
            columns.append((np.full(len(digests), row_id, np.int64), digests, starts[:-1], starts[1:], words, ~first))
        if columns:
            yield pd.DataFrame(dict(zip(("id", "digest", "start", "stop", "words", "again"),
                                        map(np.concatenate, zip(*columns)))))


def _without(text: str | None, seen: list | None, min_words: int) -> tuple[str | None, int]:
    """``text`` without its runs of seen chunks of ``min_words`` or more, and the words cut out."""
    if text is None or seen is None or not len(seen):
        return text, 0
    data, kept, at, removed = text.encode("utf-8", "replace"), [], 0, 0
    runs: list[list[int]] = []
    for start, stop, words in sorted((x["start"], x["stop"], x["words"]) for x in seen):
        if runs and runs[-1][1] == start:
            runs[-1][1], runs[-1][2] = stop, runs[-1][2] + words
        else:
            runs.append([start, stop, words])
    for start, stop, words in runs:
        if words >= min_words:
            kept.append(data[at:start])
            at, removed = stop, removed + words
    return b"".join([*kept, data[at:]]).decode("utf-8") if removed else text, removed


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   min_words: int = 20) -> DataFrame:
    """``docs`` with passages cut out that an earlier document or place has already.

    The document with the smallest id keeps a passage; within one document the
    first place does. Runs of repeated chunks shorter than ``min_words`` words
    stay, so common phrases and one-line notices are left alone. A passage is
    found from its first to its last cut: a few words at either end can stay.
    Adds ``removed_words``; all other columns and the number of rows stay as
    they are. Null texts stay null; rows with one id count as one document.

    Counts and first owners are combined before the shuffle, so a passage in
    a third of all documents costs no more per task than any other.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = source.filter("id is not null and text is not null").mapInPandas(
        _chunk_rows, "id long, digest long, start long, stop long, words long, again boolean")
    shared = (pieces.groupBy("digest").agg(F.min("id").alias("owner"), F.max("id").alias("last"), F.max("again").alias("twice"))
              .filter("owner != last or twice").select("digest", "owner"))
    seen = (pieces.join(shared, "digest").filter("id != owner or again")
            .groupBy("id").agg(F.collect_set(F.struct("start", "stop", "words")).alias("_seen"))
            .withColumnRenamed("id", "_id"))

    @F.pandas_udf("text string, removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, s, min_words) for t, s in zip(texts, found)], columns=["text", "removed"])

    others = [docs[c] for c in docs.columns if c != text_col]
    joined = docs.join(seen, docs[id_col] == seen["_id"], "left").withColumn("_cut", cut(docs[text_col], F.col("_seen")))
    columns = [F.col("_cut.text").alias(c) if c == text_col else docs[c] for c in docs.columns if c != "removed_words"]
    return joined.select(*columns, F.col("_cut.removed").alias("removed_words"))
