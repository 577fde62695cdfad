"""Fingerprints of texts by consistent weighted sampling.

A text is a set of words weighted by how often they occur. Each sample of a
fingerprint picks one weighted word with gamma-distributed variables that
depend only on the word, so two texts pick the same one with a chance equal
to their generalised Jaccard similarity: the sum of the smaller weights over
the sum of the larger ones. Everything is built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLES = 64
#: Samples found in one pass over the words; more make the generated code too long to be compiled.
PASS = 32
_UNIT = 2.0 ** -32


def _uniform(bits: Column) -> tuple[Column, Column]:
    """Two numbers in (0, 1) from the halves of a 64-bit hash."""
    return ((F.shiftrightunsigned(bits, 32) + 0.5) * _UNIT, (bits.bitwiseAND(0xFFFFFFFF) + 0.5) * _UNIT)


def _sample_keys(word: Column, sample: int, log_weights: list[Column]) -> list[Column]:
    """The hashed word's sampling key for each of its weights; the least key of a text is its sample.

    With r and c from Gamma(2, 1) and b uniform, the weight is rounded down
    to a step t = floor(ln(w) / r + b) and the key is ln(c) - r (t - b + 1).
    Equal keys mean the same word at the same step, so the least key stands
    for both.
    """
    u1, u2 = _uniform(F.xxhash64(word, F.lit(3 * sample)))
    u3, u4 = _uniform(F.xxhash64(word, F.lit(3 * sample + 1)))
    b = _uniform(F.xxhash64(word, F.lit(3 * sample + 2)))[0]
    r, log_c = -F.log(u1 * u2), F.log(-F.log(u3 * u4))
    return [log_c - r * (F.floor(w / r + b) - b + 1.0) for w in log_weights]


def fingerprints(texts: DataFrame, keys: list[str], columns: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` with, for each text column in ``columns``, an array of ``samples`` numbers of the same name.

    ``keys`` must tell rows apart. Null counts as empty text, which has a
    fingerprint of its own. Words are separated by white space. Texts of one
    row share the random variables of their common words. If ``texts`` is
    partitioned by some of ``keys``, nothing is shuffled again: a word leaves
    its task only as part of a minimum.
    """
    words = (texts.select(*keys, F.posexplode(F.array(*[F.coalesce(c, F.lit("")) for c in columns])).alias("_side", "_text"))
             .select(*keys, "_side", F.explode(F.split("_text", r"\s+")).alias("_word"))
             .groupBy(*keys, F.xxhash64("_word").alias("_word"))
             .agg(*[F.count(F.when(F.col("_side") == i, 1)).alias(f"_n{i}") for i in range(len(columns))]))
    # The logarithm of a weight of 0 is null, which no minimum takes.
    weights = [F.log(F.nullif(F.col(f"_n{i}"), F.lit(0))).alias(f"_w{i}") for i in range(len(columns))]
    weighted = words.select(*keys, "_word", *weights)
    passes = F.explode(F.sequence(F.lit(0), F.lit(-(-samples // PASS) - 1)))
    seeded = weighted.withColumn("_pass", passes).withColumn("_word", F.xxhash64("_word", "_pass"))
    least = [F.min(key).alias(f"_s{i}_{j}") for j in range(min(samples, PASS)) for i, key in enumerate(
        _sample_keys(F.col("_word"), j, [F.col(f"_w{i}") for i in range(len(columns))]))]
    short = lambda c: F.xxhash64(c).bitwiseAND(0xFFFFFFFF)
    parts = seeded.groupBy(*keys, "_pass").agg(*least).select(*keys, F.struct("_pass", *[
        F.array(*[short(f"_s{i}_{j}") for j in range(min(samples, PASS))]).alias(f"_f{i}") for i in range(len(columns))]).alias("_part"))
    return parts.groupBy(*keys).agg(F.array_sort(F.collect_list("_part")).alias("_parts")).select(
        *keys, *[F.slice(F.flatten(F.col(f"_parts._f{i}")), 1, samples).alias(c) for i, c in enumerate(columns)])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples in two fingerprints: an estimate of the generalised Jaccard similarity."""
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / F.size(a)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text, eight digits a sample."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def in_ranges(docs: DataFrame, order_col: str, ranges: int) -> DataFrame:
    """``docs`` with ``range`` and ``closing``, so that each row's successor is in its own range.

    Rows are dealt into ranges of about equally many by ``order_col``. The
    first row of each range also closes the range before it (``closing`` is
    true there), and the very first row closes the last range. This gives
    every row its successor without sorting the table in one task.
    """
    edges = docs.agg(F.min(order_col).alias("first"),
                     F.percentile_approx(order_col, [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges).alias("cuts")).first()
    cuts = sorted({edges["first"], *(edges["cuts"] or [])} - {None}) or [0]
    starts, at = F.lit(cuts), F.col(order_col)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    # Binary search: how many ranges start at or before this row.
    reached = F.aggregate(F.lit(steps), F.lit(0), lambda n, step: n + F.when(
        F.try_element_at(starts, n + step) <= at, step).otherwise(0))
    located = docs.withColumn("range", F.greatest(reached, F.lit(1)))
    own = F.struct(F.col("range"), F.lit(False).alias("closing"))
    before = F.struct(F.when(F.col("range") == 1, len(cuts)).otherwise(F.col("range") - 1).alias("range"), F.lit(True).alias("closing"))
    places = F.when(F.element_at(starts, F.col("range")) == at, F.array(own, before)).otherwise(F.array(own))
    return located.select(*docs.columns, F.explode(places).alias("_place")).select(*docs.columns, "_place.range", "_place.closing")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       samples: int = SAMPLES, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text, the text after an edit, and compare them and the next text.

    The edit replaces the last quarter of the text (rounded down) with the
    start of the next document's, by ascending id; the first document follows
    the last. Returns ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next``.
    Null counts as empty text, repeated rows stay repeated, and other columns
    are ignored. An empty table gives no rows.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = Window.partitionBy("range").orderBy("closing", "id")
    placed = (in_ranges(texts, "id", ranges)
              .withColumn("following", F.lead("text").over(order)).withColumn("nth", F.row_number().over(order))
              .withColumn("n_chars", F.length("text").cast("long")))
    changed = F.floor(F.col("n_chars") / 4).cast("int")
    edited = placed.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - changed).cast("int")),
        F.coalesce(F.substring("following", F.lit(1), changed), F.lit(""))))
    marks = fingerprints(edited, ["range", "nth"], ["text", "edited"], samples)
    about = edited.select("range", "nth", "id", "closing", "n_chars", F.sha2("edited", 256).alias("edited_sha256"))
    return (about.join(marks, ["range", "nth"])
            .withColumn("near_next", likeness(F.col("text"), F.lead("text").over(Window.partitionBy("range").orderBy("nth"))))
            .filter("not closing")
            .select(F.col("id").alias(id_col), "n_chars", "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
                    as_text(F.col("edited")).alias("edited_fingerprint"),
                    likeness(F.col("text"), F.col("edited")).alias("near_edited"), "near_next"))
