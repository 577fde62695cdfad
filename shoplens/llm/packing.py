"""Pack token sequences into training sequences of one length, best fit first.

Only the number of documents of each length matters for the packing, so the
search runs on that histogram, which has no more entries than a sequence has
places. It plans bins by bin completion: take the largest document left,
list the fillings around it that no other filling dominates, and follow the
least waste first, with branch and bound against the best plan so far. Each
filling is used as often as its lengths last, so the search does not grow
with the table. Documents are then numbered within their length and take the
places of the plan in that order.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.bpe import ADDED, SPLIT
from shoplens.session import ensure_checkpoint_dir

#: Words whose tokens each Python worker remembers.
REMEMBERED = 500_000
#: Steps the search for a better plan may take after the first plan.
SEARCH_STEPS = 3000


class Words(dict):
    """Token ids of words that follow a space, as little-endian bytes, found when first asked for."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def tokens(self, text: str) -> bytes:
        return np.array(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise ValueError("white space after a space belongs to one token with it")
        found = self.tokens(" " + word)
        if len(self) < REMEMBERED:
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        """Token ids of ``text``, names of added tokens included."""
        (name, number), = ADDED.items()
        return number.to_bytes(4, "little").join(map(self.plain, text.split(name)))

    def plain(self, text: str) -> bytes:
        """Token ids of ``text`` without added tokens. No token spans the start of a word, so words can be looked up one by one."""
        first, *rest = text.split(" ")
        try:
            return self.tokens(first) + b"".join(map(self.__getitem__, rest))
        except ValueError:
            return self.tokens(text)


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> Words:
    return Words(vocabulary)


def pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int,
           id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize each text, add ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    ``vocabulary`` is a file of byte-level BPE ranks that every executor can
    open. Only longer documents are cut; their first piece takes the odd
    length. Null counts as empty text, which has the end token alone.
    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    on request, ``ids``.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = _words(vocabulary)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                data = words.encode(text) + end
                stop = (len(data) // 4 - 1) % capacity + 1
                for piece, at in enumerate(range(stop - capacity, len(data) // 4, capacity)):
                    part = data[4 * max(at, 0):4 * (at + capacity)]
                    rows.append((doc, piece, max(at, 0), len(part) // 4, zlib.crc32(part),
                                 *([np.frombuffer(part, "<u4").astype("int32")] if with_ids else [])))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    texts = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = dict(docs.dtypes)[id_col]
    schema = "id string, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    cut_up = texts.mapInPandas(cut, schema)
    return cut_up.select(F.col("id").cast(kind).alias(id_col), *cut_up.columns[1:])


def least_bins(counts: np.ndarray) -> int:
    """A number of bins that no packing can beat; ``counts[n]`` documents have length n.

    For each limit a, documents longer than half a bin need one each; those
    from a to half a bin must fit into the room these leave, or need more.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    many, much = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(counts * sizes))
    half = capacity // 2
    a = np.arange(1, half + 1)
    alone = many[-1] - many[half + 1]
    room = (many[capacity - a + 1] - many[half + 1]) * capacity - (much[capacity - a + 1] - much[half + 1])
    over = much[half + 1] - much[a] - room
    return int(max(alone + np.maximum(0, -(-over // capacity)).max(initial=0), -(-much[-1] // capacity)))


def fillings(counts: np.ndarray, room: int, width: int) -> list[tuple[int, ...]]:
    """Up to ``width`` fillings of ``room`` with the least waste, none dominated by a single document.

    A document that fills the room alone dominates every other filling.
    Otherwise pairs and then triples count if they fill more than the
    largest single one; what is left over takes the largest that still fits.
    """
    sizes = np.flatnonzero(counts[:room + 1])
    if not len(sizes):
        return [()]
    if sizes[-1] == room:
        return [(room,)]
    found = {(int(sizes[-1]),)}

    def pairs(left: int, most: int) -> Iterator[tuple[int, int]]:
        first = sizes[(sizes < left) & (sizes <= most)]
        at = np.searchsorted(sizes, np.minimum(left - first, first), side="right") - 1
        for a, b in zip(first[at >= 0].tolist(), sizes[at[at >= 0]].tolist()):
            if a + b > left - room + sizes[-1] and (a != b or counts[a] > 1):
                yield a, b

    found.update(pairs(room, room))
    if max(map(sum, found)) < room:
        for a in sizes[::-1][:64].tolist():
            found.update((a, *p) for p in pairs(room - a, a) if counts[a] > (a, *p).count(a) - 1)
    best = sorted(found, key=lambda f: (room - sum(f), len(f), [-x for x in f]))[:width]
    return [_topped_up(counts, f, room) for f in best]


def _topped_up(counts: np.ndarray, filling: tuple[int, ...], room: int) -> tuple[int, ...]:
    out = list(filling)
    left = room - sum(out)
    while left > 0:
        fits = [n for n in np.flatnonzero(counts[:left + 1])[::-1][:8].tolist() if counts[n] > out.count(n)]
        if not fits:
            break
        out.append(fits[0])
        left -= fits[0]
    return tuple(out)


def plan_bins(counts: np.ndarray, steps: int = SEARCH_STEPS, width: int = 3) -> list[tuple[int, tuple[int, ...]]]:
    """``(times, lengths)``: bins that hold all documents, ``counts[n]`` of length n, in few bins.

    The first descent always ends, and is the plan to beat; after it the
    search may take ``steps`` more steps. It stops when no packing can be
    better. ``counts`` reaches up to the length of a bin.
    """
    capacity, bound = len(counts) - 1, least_bins(counts)
    best: list = []
    fewest, taken = np.inf, 0
    stack = [(counts.copy(), 0, [])]
    while stack and fewest > bound and (taken < steps or not best):
        left, used, plan = stack.pop()
        taken += bool(best)
        if used + least_bins(left) >= fewest:
            continue
        if not left.any():
            fewest, best = used, plan
            continue
        largest = int(np.flatnonzero(left)[-1])
        left[largest] -= 1
        options = fillings(left, capacity - largest, width)
        left[largest] += 1
        for filling in reversed(options):
            lengths, needs = np.unique((largest, *filling), return_counts=True)
            times = int((left[lengths] // needs).min())
            after = left.copy()
            after[lengths] -= times * needs
            stack.append((after, used + times, [*plan, (times, (largest, *filling))]))
    return best


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> pd.DataFrame:
    """Where the documents of each length go: runs of them that fill the same kind of bin."""
    rows, given, sequence = [], {}, 0
    for times, lengths in plan:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            per_bin = lengths.count(length)
            rows.append((length, given.get(length, 0), sequence, per_bin, offset))
            given[length] = given.get(length, 0) + times * per_bin
            offset += per_bin * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "per_bin", "offset"], dtype="int64").sort_values(["length", "first"])


def pack(parts: DataFrame, capacity: int, steps: int = SEARCH_STEPS) -> DataFrame:
    """``parts`` with ``sequence_id`` and ``offset``: every row placed in a sequence of ``capacity`` tokens.

    ``parts`` has a ``length`` from 1 to ``capacity``. Places in a sequence
    have no gaps. Repeated rows each get a place; an empty table gives none.
    The rows of one length are numbered in pieces by task, so a length that a
    third of all rows share is never gathered.
    """
    ensure_checkpoint_dir(parts.sparkSession)
    rows = parts.checkpoint().withColumn("_task", F.spark_partition_id())
    sums = rows.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("length", "_task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in rows.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    places = _places(plan_bins(counts, steps))
    keys = places["length"].to_numpy() * (1 << 48) + places["first"].to_numpy()
    first, sequence, per_bin, offset = (places[c].to_numpy() for c in ("first", "sequence", "per_bin", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * (1 << 48) + nth.to_numpy(), side="right") - 1
        step = nth.to_numpy() - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + step // per_bin[at],
                             "offset": offset[at] + step % per_bin[at] * length.to_numpy()})

    order = Window.partitionBy("length", "_task").orderBy(*[c for c in ("piece", "start") if c in parts.columns] or ["length"])
    numbered = rows.join(starts, ["length", "_task"]).withColumn("_nth", F.col("_start") + F.row_number().over(order) - 1)
    return (numbered.withColumn("_place", place("length", "_nth"))
            .select(*[c for c in parts.columns if c not in ("sequence_id", "offset")], "_place.*"))
