"""Unbroken runs in the history of a key, however many rows one key has.

A customer's or sensor's history is cut into slices of time that are worked on
separately. Only the first and the last row of each slice are then looked at in
order over the whole history, to see which runs go on from one slice to the
next. So a key with a tenth of all rows is spread over as many tasks as it has
slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mark_runs(rows: DataFrame, keys: list[str], slice_col: str, order: list[str], compare: list[str],
              goes_on: Callable[[Column, Column], Column], times: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``run``, the ``order`` values of the first row of each row's run, and ``next_run``, the first of them for the run after it.

    ``spans`` tells whether the run has rows in more than one slice. The rows of any
    other run are together in one task, so they can be added up without a shuffle.

    ``goes_on(before, row)`` tells whether a row belongs to the run of the one
    before it; both are structs of ``compare``, those of the ``order`` columns that it needs.
    ``slice_col`` rises with ``order``. None of the named columns is null. Rows
    that are equal in ``order`` share a run, and ``next_run`` needs them to be
    different. The last run of a key has no next one.

    If it took work to free ``rows`` of copies, ``times`` gives its named columns from before
    that. What goes on from slice to slice is then found there, and the work is not done twice.
    """
    part = [*keys, slice_col]
    start, row = F.struct(*order), F.struct(*compare)
    onward = Window.partitionBy(*part).orderBy(*order)
    back = Window.partitionBy(*part).orderBy(*[F.desc(c) for c in order]).rowsBetween(Window.unboundedPreceding, -1)

    def begins(of: DataFrame) -> DataFrame:
        return (of.withColumn("_before", F.lag(row).over(onward))
                .withColumn("_begins", F.when(F.col("_before").isNotNull() & ~goes_on(F.col("_before"), row), start)))

    marked = (begins(rows).withColumn("_own", F.last("_begins", ignorenulls=True).over(onward.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_later", F.last(F.col("_begins")[order[0]], ignorenulls=True).over(back)))
    slices = begins(rows if times is None else times).groupBy(*part).agg(
        F.min(start).alias("_first"), F.max(start).alias("_last"), F.min(F.col("_begins")[order[0]]).alias("_first_begin"), F.max("_begins").alias("_last_begin"))
    slices = slices.withColumn("_last", F.struct(*[F.col("_last")[c].alias(c) for c in compare]))
    over_slices, back = (Window.partitionBy(*keys).orderBy(c) for c in (F.asc(slice_col), F.desc(slice_col)))
    earlier = (Window.unboundedPreceding, -1)
    opens = F.coalesce(~goes_on(F.lag("_last").over(over_slices), F.col("_first")), F.lit(True))
    slices = (slices.withColumn("_opens", F.when(opens, F.col("_first")))
              .withColumn("_from", F.coalesce("_opens", F.last(F.coalesce("_last_begin", "_opens"), ignorenulls=True).over(over_slices.rowsBetween(*earlier))))
              .withColumn("_to", F.last(F.coalesce(F.col("_opens")[order[0]], "_first_begin"), ignorenulls=True).over(back.rowsBetween(*earlier)))
              .withColumn("_enters", F.col("_opens").isNull())
              .withColumn("_leaves", F.when(F.lead("_enters").over(over_slices), F.coalesce("_last_begin", "_from"))))
    run = F.coalesce("_own", "_from")
    spans = F.col("_own").isNull() & F.col("_enters") | run.eqNullSafe(F.col("_leaves"))
    return marked.join(slices.select(*part, "_from", "_to", "_enters", "_leaves"), part).select(
        *rows.columns, run.alias("run"), F.coalesce("_later", "_to").alias("next_run"), spans.alias("spans"))
