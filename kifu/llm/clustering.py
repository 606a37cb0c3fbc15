"""Exact k-means over whole-number vectors, with bounds that spare most distances.

Every vector remembers its nearest and second-nearest centroid, an upper bound of its
distance to the first and a lower bound of its distance to all others. As long as the
bounds don't meet, a moved centroid costs the vector nothing. Where they do, both
remembered centroids are measured and the scan starts from the closer one: its
neighbours are tried in order of distance, within a ball that shrinks with each better
centroid found. Bounds only ever rule out centroids that are certainly farther;
the survivors are compared in whole numbers, so the result is exactly that of a full
comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import saved, table

#: Components up to this size have exact squared distances in 64 bits, for up to 1,024 dimensions.
LARGEST = 1 << 25
#: Relative rounding error that the bounds allow for.
SLACK = 1e-9


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number rows."""
    gap = a - b
    return np.einsum("...i,...i->...", gap, gap)


@dataclass
class Centroids:
    """Centroids with each one's neighbours in order of distance, and how far each has moved."""

    at: np.ndarray
    order: np.ndarray
    gaps: np.ndarray
    moved: np.ndarray

    @classmethod
    def of(cls, at: np.ndarray, before: np.ndarray | None = None) -> Centroids:
        apart = np.sqrt(np.stack([squared(at, row) for row in at]).astype(float))
        np.fill_diagonal(apart, -1)
        order = np.argsort(apart, axis=1, kind="stable")
        gaps = np.take_along_axis(apart, order, 1)
        # One more column, for the neighbour that a lone centroid lacks.
        gaps = np.concatenate([gaps, np.full((len(at), 1), np.inf)], axis=1)
        moved = np.zeros(len(at)) if before is None else np.sqrt(squared(at, before).astype(float))
        return cls(at, order, gaps, moved)


def _closer(d: np.ndarray, c: np.ndarray, than_d: np.ndarray, than_c: np.ndarray) -> np.ndarray:
    """Whether centroids c at squared distance d come before others; of equally near ones the smaller number does."""
    return (d < than_d) | ((d == than_d) & (c < than_c))


def reassign(
    x: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray, lower: np.ndarray, centroids: Centroids
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The nearest and second-nearest centroid of each vector and its two bounds, from those before the centroids moved."""
    near, second, at = near.copy(), second.copy(), centroids.at
    fastest = int(np.argmax(centroids.moved))
    others = np.delete(centroids.moved, fastest).max(initial=0)
    upper = upper + centroids.moved[near]
    lower = np.maximum(lower - np.where(near == fastest, others, centroids.moved[fastest]), 0)
    safe = np.maximum(lower, centroids.gaps[near, 1] / 2) * (1 - SLACK)

    unsure = np.flatnonzero(upper * (1 + SLACK) >= safe)
    first_d = squared(x[unsure], at[near[unsure]])
    upper[unsure] = np.sqrt(first_d)
    still = upper[unsure] * (1 + SLACK) >= safe[unsure]
    unsure, first_d = unsure[still], first_d[still]
    if not len(unsure):
        return near, second, upper, lower

    rows, first, other = x[unsure], near[unsure], second[unsure]
    other_d = squared(rows, at[other])
    swap = _closer(other_d, other, first_d, first)
    start, known = np.where(swap, other, first), np.where(swap, first, other)
    best, best_d = start.copy(), np.where(swap, other_d, first_d)
    runner, runner_d = known.copy(), np.where(swap, first_d, other_d)
    reach, live = np.sqrt(best_d), np.arange(len(rows))
    for rank in range(1, len(at)):
        # A centroid nearer than the runner-up lies within this ball around the start.
        ball = (reach[live] + np.sqrt(runner_d[live])) * (1 + SLACK)
        live = live[centroids.gaps[start[live], rank] * (1 - SLACK) <= ball]
        if not len(live):
            break
        c = centroids.order[start[live], rank]
        here, c = live[c != known[live]], c[c != known[live]]
        d = squared(rows[here], at[c])
        wins = _closer(d, c, best_d[here], best[here])
        places = ~wins & _closer(d, c, runner_d[here], runner[here])
        won, placed = here[wins], here[places]
        runner[won], runner_d[won] = best[won], best_d[won]
        best[won], best_d[won] = c[wins], d[wins]
        runner[placed], runner_d[placed] = c[places], d[places]
    near[unsure], second[unsure] = best, runner
    upper[unsure], lower[unsure] = np.sqrt(best_d), np.sqrt(runner_d)
    return near, second, upper, lower


def whole_vectors(vectors: DataFrame, dims: int, scale: float, id_col: str, vector_col: str) -> DataFrame:
    """(id, codes) of the vectors with ``dims`` finite components x, each as the whole number floor(scale * x)."""
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.size("v") == dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, dims)
            with np.errstate(invalid="ignore", over="ignore"):
                codes = np.floor(values * scale)
                sound = (np.abs(codes) <= LARGEST).all(axis=1)
            codes = codes[sound].astype(np.int32)
            ids = batch.column(0).filter(pa.array(sound))
            yield pa.RecordBatch.from_arrays([ids, _lists(codes)], names=["id", "codes"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, codes array<int>")


def _lists(codes: np.ndarray) -> pa.Array:
    offsets = np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(codes.reshape(-1)))


STATE = {"cluster": "int", "second": "int", "upper": "double", "lower": "double"}


def _assigned(rows: DataFrame, centroids: Centroids) -> DataFrame:
    """The rows with their nearest centroid, what they remember for the next round, and their exact squared distance."""
    shared = rows.sparkSession.sparkContext.broadcast(centroids)
    names = ["id", "codes", *STATE, "distance"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        dims = centroids.at.shape[1]
        for batch in batches:
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(batch.num_rows, dims)
            if batch.num_columns > 2:
                state = [c.to_numpy(zero_copy_only=False) for c in batch.columns[2:6]]
            else:
                far = np.full(len(x), np.inf)
                state = [np.zeros(len(x), int), np.full(len(x), min(1, len(centroids.at) - 1)), far, np.zeros(len(x))]
            state = reassign(x, *state, centroids)
            new = [pa.array(v, t) for v, t in zip(state, (pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *new, pa.array(squared(x, centroids.at[state[0]]))], names=names)

    kind = rows.schema["id"].dataType.simpleString()
    added = ", ".join(f"{name} {kind}" for name, kind in STATE.items())
    return rows.select("id", "codes", *[c for c in STATE if c in rows.columns]).mapInArrow(
        run, f"id {kind}, codes array<int>, {added}, distance long"
    )


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: float = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """(id, cluster, distance) of every vector, and (cluster, centroid, size, inertia) of every centroid.

    Takes the vectors with exactly ``dims`` components, none of them null or non-finite,
    as whole numbers floor(scale * x); the others are left out, as are those with a
    component beyond ``LARGEST``, whose squared distance has no exact 64-bit value.
    The first centroids are the vectors whose SHA-256 of ``seed:id`` is smallest. Each
    round assigns every vector to its nearest centroid, the smaller number at a tie, and
    moves each centroid that has vectors to the floor of their mean. Vectors are assigned
    once more at the end. Repeated rows count as often as they stand, a null id counts as
    empty text, and with fewer vectors than ``clusters`` each starts a centroid. Only
    centroids and their sums, ``clusters`` times ``dims`` numbers, reach the driver.
    """
    spark = vectors.sparkSession
    rows = saved(whole_vectors(vectors, dims, scale, id_col, vector_col), "whole_vectors")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = rows.select(first.alias("hash"), "codes").orderBy("hash", "codes").limit(clusters).collect()
    members = rows.select(F.col("id").alias(id_col), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    kinds = "cluster int, centroid array<long>, size long, inertia long"
    if not start:
        return members, spark.createDataFrame([], kinds)
    centroids = Centroids.of(np.array([r["codes"] for r in start], np.int64))
    for _ in range(rounds):
        rows = saved(_assigned(rows, centroids), "assigned_vectors")
        sums = rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.get("codes", F.lit(i))) for i in range(dims)])
        moved = centroids.at.copy()
        for cluster, n, *total in sums.collect():
            moved[cluster] = [t // n for t in total]
        centroids = Centroids.of(moved, centroids.at)
    rows = saved(_assigned(rows, centroids).select("id", "cluster", "distance"), "clusters")
    found = {r["cluster"]: r for r in rows.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("distance").alias("d")).collect()}
    about = [(k, at, found[k]["n"] if k in found else 0, found[k]["d"] if k in found else 0) for k, at in enumerate(centroids.at.tolist())]
    return rows.withColumnRenamed("id", id_col), spark.createDataFrame(about, kinds)


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster, its squared distance, the inertia and the hash of its final centroid."""
    members, centroids = cluster_vectors(table(spark, tables_dir, "embeddings"))
    # One row for each centroid, so the join needs no shuffle of the vectors.
    about = centroids.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(centroids.agg(F.coalesce(F.sum("inertia"), F.lit(0))).first()[0]).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
