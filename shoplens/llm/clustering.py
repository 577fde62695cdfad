"""Cluster vectors around centroids, in whole numbers, with few full distances.

Vectors are rotated once to their principal axes. The leading coordinates and
the length of what is left of a vector give a lower bound of its distance to
any centroid. Only centroids whose bound is no larger than a distance that is
known already are compared in full, and that in integers. So results are exact
and the same however the table is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import run_dir

#: Components are kept within this bound, so that a squared distance fits 64 bits.
LARGEST = 1 << 27
#: Rotated coordinates that are kept of each vector.
LEADING = 16


def _matrix(batch: pa.RecordBatch, column: str, width: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _totals(found: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Rows ``(part, place, total)`` for arrays that Spark then adds up over all tasks."""
    kind = next(iter(found.values())).dtype if found else np.int64
    return pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(np.array(list(found), np.int32), [len(v) for v in found.values()])),
         pa.array(np.concatenate([np.arange(len(v), dtype=np.int32) for v in found.values()] or [np.zeros(0, np.int32)])),
         pa.array(np.concatenate(list(found.values()) or [np.zeros(0, kind)]))], ["part", "place", "total"])


def _added_up(rows: DataFrame, parts: int, width: int, kind: type) -> np.ndarray:
    out = np.zeros((parts, width), kind)
    for part, place, total in rows.groupBy("part", "place").agg(F.sum("total")).collect():
        out[part, place] = total
    return out


class Rotation:
    """Principal axes of a table of vectors, fitted to all of them."""

    def __init__(self, vectors: DataFrame, width: int, leading: int):
        def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((width + 1, width + 1))
            for batch in batches:
                rows = np.pad(_matrix(batch, "vector", width).astype(float), ((0, 0), (0, 1)), constant_values=1)
                found += rows.T @ rows
            yield _totals(dict(enumerate(found)))

        found = _added_up(vectors.select("vector").mapInArrow(moments, "part int, place int, total double"), width + 1, width + 1, float)
        many = max(found[-1, -1], 1)
        self.mean = found[-1, :-1] / many
        self.axes = np.linalg.eigh(found[:-1, :-1] / many - np.outer(self.mean, self.mean))[1][:, ::-1][:, :leading]

    def __call__(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each row and the length of its rest."""
        centred = rows - self.mean
        lead = centred @ self.axes
        return lead, np.linalg.norm(centred - lead @ self.axes.T, axis=1)


def nearest(rows: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            centre_lead: np.ndarray, centre_rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each row, its squared distance, and how many full distances that took.

    Of centroids at equal distance the one with the smallest number counts.
    """
    bound = ((lead[:, None] - centre_lead) ** 2).sum(2) + (rest[:, None] - centre_rest) ** 2
    rounding = 1e-9 * ((lead ** 2).sum(1) + rest ** 2)[:, None] + 1e-9 * ((centre_lead ** 2).sum(1) + centre_rest ** 2)
    known = ((rows - centroids[bound.argmin(1)]) ** 2).sum(1)
    row, centre = np.nonzero(bound - rounding <= known[:, None])
    distances = np.full(bound.shape, np.iinfo(np.int64).max)
    distances[row, centre] = ((rows[row] - centroids[centre]) ** 2).sum(1)
    chosen = distances.argmin(1)
    return chosen, distances[np.arange(len(rows)), chosen], len(row) + len(rows)


def cluster(vectors: DataFrame, clusters: int, rounds: int, seed: int, width: int, scale: int = 1024,
            id_col: str = "vec_id", vector_col: str = "embedding", leading: int = LEADING) -> tuple[DataFrame, DataFrame]:
    """Each vector with its cluster, and the clusters' centroids.

    Components are scaled by ``scale`` and rounded down. The first centroids
    are the ``clusters`` vectors whose ids, after ``seed``, hash lowest. Each
    of ``rounds`` rounds assigns all vectors, then moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays. Vectors are
    then assigned once more.

    Returns ``(id_col, cluster, distance)``, the distance squared, and
    ``(cluster, centroid)``. Vectors that are null, not ``width`` long, or hold
    a null, NaN or infinite component have no row. Repeated rows count each
    time; a missing id hashes last. With fewer vectors than ``clusters`` there
    are as many centroids as vectors. Components beyond 2^27 after scaling
    count as that bound. Other columns are ignored.
    """
    spark = vectors.sparkSession
    path, assigned_path = (run_dir(spark, f"clusters-{part}") for part in ("vectors", "assigned"))
    unusable = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("v", lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    kept = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
            .filter(F.size("v") == width).filter(~unusable).select("id", whole.alias("vector")))

    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(hashed.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, width)
    rotation = Rotation(kept, width, leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead, rest = rotation(_matrix(batch, "vector", width))
            starts = pa.array(np.arange(len(lead) + 1) * lead.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, pa.array(lead.ravel())), pa.array(rest)],
                                             ["id", "vector", "lead", "rest"])

    kind = dict(kept.dtypes)["id"]
    kept.mapInArrow(rotate, f"id {kind}, vector array<int>, lead array<double>, rest double").write.parquet(path)
    table = spark.read.parquet(path)

    def assign(batch: pa.RecordBatch, centres: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, lead = _matrix(batch, "vector", width).astype(np.int64), _matrix(batch, "lead", min(leading, width))
        return rows, *nearest(rows, lead, batch.column("rest").to_numpy(), *centres)[:2]

    def sums(centres: tuple[np.ndarray, ...]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = np.zeros((len(centres[0]), width + 1), np.int64)
            for batch in batches:
                rows, chosen, _ = assign(batch, centres)
                for c in np.unique(chosen):
                    mine = rows[chosen == c]
                    found[c] += np.append(mine.sum(0), len(mine))
            yield _totals(dict(enumerate(found)))
        return run

    for _ in range(rounds if len(centroids) else 0):
        now = _added_up(table.drop("id").mapInArrow(sums((centroids, *rotation(centroids))), "part int, place int, total long"),
                        len(centroids), width + 1, np.int64)
        moved = np.where(now[:, -1:] > 0, now[:, :-1] // np.maximum(now[:, -1:], 1), centroids)
        if (moved == centroids).all():
            break
        centroids = moved

    centres = (centroids, *rotation(centroids))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, chosen, distance = assign(batch, centres)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chosen.astype(np.int32)), pa.array(distance)],
                                             [id_col, "cluster", "distance"])

    table.mapInArrow(place, f"{id_col} {kind}, cluster int, distance long").write.parquet(assigned_path)
    found = spark.createDataFrame([(n, c) for n, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return spark.read.parquet(assigned_path), found
