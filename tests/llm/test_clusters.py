"""Clusters of vectors, against exact arithmetic on whole numbers over all pairs."""

import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import clustering


def plain_clusters(rows, clusters, rounds, width):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:clusters]]
    for last in range(rounds + 1):
        distances = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centroids] for _, v in kept]
        chosen = [d.index(min(d)) for d in distances]
        if last == rounds:
            return sorted(((i, c, d[c]) for (i, _), c, d in zip(kept, chosen, distances)), key=repr), centroids
        for n in range(len(centroids)):
            mine = [v for (_, v), c in zip(kept, chosen) if c == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]


def compare(spark, rows, clusters=4, rounds=5, width=6, leading=3):
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int").repartition(5)
    placed, centroids = clustering.cluster(frame, clusters, rounds, seed=3, width=width, leading=leading)
    want, centres = plain_clusters(rows, clusters, rounds, width)
    assert sorted((tuple(r) for r in placed.collect()), key=repr) == want
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == centres


def test_equals_all_distances_in_whole_numbers(spark):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(i % 3, 0.3) for _ in range(6)]) for i in range(400)]
    rows += [(1000 + i, [0.5, -0.25, 0.0, 1.0, 2.0, -3.0]) for i in range(200)]
    rows += [(5, None), (6, []), (7, [1.0] * 5), (8, [None] + [1.0] * 5), (9, [math.nan] + [1.0] * 5), (10, [math.inf] + [1.0] * 5)]
    rows += [(None, [0.1] * 6), (2000, [90_000.0, -90_000.0, 0.0, 0.0, 0.0, 0.0])]
    compare(spark, rows)


def test_ties_go_to_the_smaller_number(spark):
    compare(spark, [(i, [float(i % 2), float(i // 2 % 2)]) for i in range(40)], width=2, leading=1, rounds=3)


def test_fewer_vectors_than_clusters(spark):
    compare(spark, [(1, [1.0, 2.0]), (2, [3.0, 4.0])], width=2, leading=1)
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    placed, centroids = clustering.cluster(empty, 8, 10, seed=3, width=64)
    assert placed.count() == centroids.count() == 0


def test_most_full_distances_are_skipped():
    draw = np.random.default_rng(1)
    centres = draw.integers(-5000, 5000, (8, 64))
    rows = centres[draw.integers(0, 8, 500)] + draw.integers(-50, 50, (500, 64))
    axes = np.eye(64)[:, :16]
    parts = [(x @ axes, np.linalg.norm(x - x @ axes @ axes.T, axis=1)) for x in (rows, centres)]
    chosen, distances, full = clustering.nearest(rows, *parts[0], centres, *parts[1])
    every = ((rows[:, None] - centres) ** 2).sum(2)
    assert (chosen == every.argmin(1)).all() and (distances == every.min(1)).all()
    assert full < 0.3 * every.size
