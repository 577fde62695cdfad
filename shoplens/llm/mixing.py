"""Mix sources to target weights within a token budget.

The sources are the leaves of a tree, such as domain, language, source. The
budget is divided from the root down by the weights of siblings. A subtree
with too few tokens for its share takes all it has, and its siblings divide
the rest; only what they cannot take either is left to the level above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir

#: Documents in a slice of a shuffled source: what one task puts in order.
SLICE = 2000


def budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float, epochs: int) -> DataFrame:
    """``leaves`` (``levels``, ``tokens``) with ``budget``, the tokens to take from each.

    ``weights[level][value]`` is the weight among siblings, 1 where none is
    given. No leaf gives more than ``epochs`` times its tokens. The budgets
    add up to ``total`` unless all leaves together have less.
    """
    shared = leaves.groupBy().agg(F.least(F.sum("tokens") * epochs, F.lit(total)).cast("double").alias("budget"))
    for depth, level in enumerate(levels, 1):
        above, given = levels[:depth - 1], weights.get(level, {})
        weight = F.lit(1.0)
        for value, w in given.items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        nodes = (leaves.groupBy(*levels[:depth]).agg((F.sum("tokens") * epochs).cast("double").alias("_room"))
                 .withColumn("_weight", weight).filter("_weight > 0"))
        nodes = _same(nodes, shared, above)
        family = Window.partitionBy(*above).orderBy(F.col("_room") / F.col("_weight"), level)
        before, onward = family.rowsBetween(Window.unboundedPreceding, -1), family.rowsBetween(0, Window.unboundedFollowing)
        # By tokens per weight, the scarcest first: each takes all it has while that is no more
        # than its part of what is left. From the first that has more on, all get equal parts.
        part = (F.col("budget") - F.coalesce(F.sum("_room").over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
        nodes = (nodes.withColumn("_part", part).withColumn("_short", F.col("_room") <= F.col("_part") * F.col("_weight"))
                 .withColumn("_even", F.first(F.when(~F.col("_short"), F.col("_part")), ignorenulls=True).over(
                     family.rowsBetween(Window.unboundedPreceding, 0))))
        shared = nodes.select(*levels[:depth], F.when(F.col("_short"), F.col("_room"))
                              .otherwise(F.col("_even") * F.col("_weight")).alias("budget"))
    return _same(leaves, shared, levels)


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Join on equal ``columns``, null equal to null; without columns, to the one row of ``right``."""
    if not columns:
        return left.join(F.broadcast(right))
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") for c in columns], *[c for c in right.columns if c not in columns])
    condition = [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in columns]
    return left.join(renamed, condition).drop(*[f"_r_{c}" for c in columns])


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = 1.0,
        epochs: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents of each source up to its budget, as rows of ``docs`` with ``epoch``.

    ``levels`` names the tree from the root down, with the column that holds
    each level; ``share`` is the budget as a part of all tokens (words of the
    texts). A source is read in epochs: each is all its documents in an order
    drawn from ``seed`` and the epoch. Whole epochs are taken as far as the
    budget reaches, then the next one's start: the document that crosses the
    budget is taken too if that brings the source closer to it. Null levels
    are a source of their own, texts without words are part of every epoch
    that is taken whole, and rows with one id count as one document, which
    has the tokens of the longest. An empty table gives no rows. A column ``epoch`` of ``docs`` is replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = [f"_{name}" for name in levels]
    tokens = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)).cast("long")
    slim = (docs.select(F.col(id_col).alias("id"), *[c.cast("string").alias(f"_{n}") for n, c in levels.items()], tokens.alias("tokens"))
            .groupBy("id").agg(F.max_by(F.struct(*names), "tokens").alias("at"), F.max("tokens").alias("tokens"))
            .select("id", "at.*", "tokens").checkpoint())
    leaves = slim.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("docs")).checkpoint()
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * share
    given = {f"_{name}": by_value for name, by_value in weights.items()}
    plan = budgets(leaves, names, given, total, epochs).select(
        *names, F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9).cast("int").alias("whole"),
        F.ceil(F.col("docs") / SLICE).alias("slices"), "budget", F.col("tokens").alias("leaf_tokens"))
    planned = _same(slim, plan, names).withColumn("rest", F.col("budget") - F.col("whole") * F.col("leaf_tokens"))
    drawn = planned.withColumn("draw", F.pmod(F.xxhash64("id", "whole", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40))
    sliced = drawn.withColumn("slice", F.floor(F.col("draw") * F.col("slices")))
    # A source is added up slice by slice, then within slices, so a large one is spread over tasks.
    sums = sliced.groupBy(*names, "slice").agg(F.sum("tokens").alias("in_slice"))
    earlier = Window.partitionBy(*names).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*names, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*names, "slice").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    taken = (_same(sliced, offsets, [*names, "slice"])
             .withColumn("extra", (F.col("before") + F.sum("tokens").over(within) - F.col("tokens") / 2 <= F.col("rest")) & (F.col("tokens") > 0))
             .withColumn("times", F.col("whole") + F.col("extra").cast("int")).filter("times > 0")
             .select(F.col("id").alias("_id"), "times"))
    chosen = docs.join(taken, docs[id_col].eqNullSafe(taken["_id"]))
    kept = [docs[c] for c in docs.columns if c != "epoch"]
    return chosen.select(*kept, F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch"))
