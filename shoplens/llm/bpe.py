"""Encode texts with byte-level BPE and decode them again, reusing what documents share.

Texts are cut into chunks where a rolling hash of the last bytes says so, so a
passage that stands in many documents gives the same chunks in each. A task
encodes a chunk once and remembers its ids. Near its ends a chunk's ids can
depend on what stands beside it. So each join is encoded anew, from the last
word start in the left chunk that holds in any surroundings up to the first such
one in the right chunk; from there on both encodings agree.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens outside the merges; their names are recognised in texts.
ADDED = {"<|endoftext|>": 50256}

#: A chunk ends where the hash of the last bytes has these bits unset: every 512 bytes on average.
CUT_BITS = np.uint32(0x1FF << 20)
#: One fixed pseudo-random number per byte value.
GEAR = ((np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
#: ASCII characters that print: next to a space they show where a word starts.
PRINTS = (np.arange(256) > 32) & (np.arange(256) < 127)
#: Bytes of text that a task remembers, at least half of them the latest.
REMEMBERED = 32 << 20


def cuts(codes: np.ndarray, unset: np.uint32 = CUT_BITS) -> np.ndarray:
    """Where the chunks of a text end, but for the last: depends on the 16 bytes before only."""
    hashes = GEAR[codes]
    for width in (1, 2, 4, 8):
        hashes[width:] = hashes[width:] + (hashes[:-width] << np.uint32(width))
    return np.flatnonzero((hashes & unset) == 0) + 1


def parts(data: bytes, unset: np.uint32 = CUT_BITS) -> list[bytes]:
    """``data`` in parts that can be encoded one by one: the insides of chunks and the joins between them.

    A space between two printing ASCII characters starts a token whatever else
    the text has. The inside of a chunk reaches from its first such space to its
    last. A chunk with fewer than two belongs to a join as a whole.
    """
    codes = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero((codes[1:-1] == 32) & PRINTS[codes[:-2]] & PRINTS[codes[2:]]) + 1
    ends = cuts(codes, unset)
    first = np.searchsorted(starts, np.append(0, ends) + 1)
    last = np.searchsorted(starts, np.append(ends, len(codes)) - 1) - 1
    inside = first < last
    bounds = [0, *np.stack([starts[first[inside]], starts[last[inside]]], 1).ravel().tolist(), len(data)]
    return [data[a:b] for a, b in zip(bounds, bounds[1:])]


class Tokens:
    """A vocabulary, and the parts of texts encoded with it lately."""

    def __init__(self, path: str, added: dict[str, int]):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("texts", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.added = added
        self.names = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)")
        by_id = {rank: token for token, rank in ranks.items()} | {n: name.encode() for name, n in added.items()}
        self.bytes = [by_id.get(n, b"") for n in range(max(by_id) + 1)]
        self.new, self.old, self.size, self.reused = {}, {}, 0, 0

    def _part(self, data: bytes) -> bytes:
        found = self.new.get(data)
        if found is None:
            found = self.old.get(data)
            if found is None:
                found = np.array(self.encoding.encode_ordinary(data.decode()), "<i4").tobytes()
            else:
                self.reused += len(data)
            self.new[data] = found
            self.size += len(data)
            if self.size > REMEMBERED // 2:
                self.old, self.new, self.size = self.new, {}, 0
        else:
            self.reused += len(data)
        return found

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian 32-bit numbers."""
        ids, at = [], 0
        for name in self.names.finditer(text):
            ids += map(self._part, parts(text[at:name.start()].encode()))
            ids.append(self.added[name[0]].to_bytes(4, "little"))
            at = name.end()
        return b"".join([*ids, *map(self._part, parts(text[at:].encode()))])


@lru_cache(maxsize=1)
def _tokens(path: str, added: tuple[tuple[str, int], ...]) -> Tokens:
    return Tokens(path, dict(added))


def encode(text: Column, vocabulary: str, added: dict[str, int] | None = None) -> Column:
    """Token ids of ``text``, as an array of int; null counts as empty text, which has none.

    ``vocabulary`` is a file of byte-level BPE ranks that every executor can
    open. ``added`` names the tokens outside of it.
    """
    names = tuple((ADDED if added is None else added).items())

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        tokens = _tokens(vocabulary, names)
        found = [tokens.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    # Spark would run a deterministic function again for each column made from its result.
    return ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: str, added: dict[str, int] | None = None) -> Column:
    """The text that token ``ids`` stand for; null stays null.

    Ids that make no whole character give U+FFFD, and unknown ones nothing.
    """
    names = tuple((ADDED if added is None else added).items())

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        table = _tokens(vocabulary, names).bytes
        rows = []
        for row in lists:
            ids = row.values.to_numpy(zero_copy_only=False) if row.is_valid else None
            if ids is not None and len(ids) and (ids.min() < 0 or ids.max() >= len(table)):
                ids = ids[(ids >= 0) & (ids < len(table))]
            rows.append(None if ids is None else b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "replace"))
        return pa.array(rows, pa.string())

    return text(ids)
