"""Near-duplicate embeddings by products of quantised tiles.

Vectors are dealt to blocks of bounded size, and each pair of blocks is one task.
A task multiplies int8 codes of unit vectors tile by tile. The length of what
quantisation cut off bounds the error of each product rigorously, so only pairs
that might reach the threshold are computed again in double precision. A task
returns link counts and the links of a spanning forest of its own, a number of
rows in proportion to its vectors however many pairs link.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import saved, table
from kifu.llm.components import connected_components

#: Most vectors in a block, roughly, and in the side of a tile.
BLOCK, TILE = 8192, 1024


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, the scale of each, and a bound on the length of its error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    error = np.linalg.norm(unit - codes * scale[:, None], axis=1) * (1 + 1e-12) + 1e-12
    return codes, scale, error


def _forest(a: np.ndarray, b: np.ndarray, parent: dict[int, int]) -> list[tuple[int, int]]:
    """The links among (a, b) that join parts not joined before."""

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    links = []
    for x, y in zip(a.tolist(), b.tolist()):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            links.append((x, y))
    return links


def tile_links(left: np.ndarray, right: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Link counts of the left and right vectors, and (left row, right row) links of a spanning forest.

    With ``same`` the two sides are one block, whose pairs count once.
    """
    units = [x / np.linalg.norm(x, axis=1, keepdims=True) for x in (left, right)]
    (ca, sa, ea), (cb, sb, eb) = map(quantised, units)
    counts = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    parent: dict[int, int] = {}
    links: list[tuple[int, int]] = []
    shift = 0 if same else len(left)
    for i in range(0, len(left), TILE):
        # Codes are whole numbers below 128, so their products are exact in single precision up to 1,000 dimensions;
        # the margin covers the rounding of longer vectors and of the scaling.
        a = ca[i : i + TILE].astype(np.float32)
        for j in range(i if same else 0, len(right), TILE):
            b = cb[j : j + TILE].astype(np.float32)
            rough = a @ b.T
            rough *= sa[i : i + TILE, None].astype(np.float32)
            rough *= sb[None, j : j + TILE].astype(np.float32)
            slack = float(ea[i : i + TILE].max() + eb[j : j + TILE].max()) * 1.02 + 1e-5
            x, y = np.nonzero(rough >= np.float32(threshold - slack))
            near = rough[x, y] + ea[i + x] + eb[j + y] + ea[i + x] * eb[j + y] + 1e-5 >= threshold
            x, y = x[near] + i, y[near] + j
            if same:
                x, y = x[x < y], y[x < y]
            for k in range(0, len(x), 1 << 16):
                p, q = x[k : k + (1 << 16)], y[k : k + (1 << 16)]
                linked = np.einsum("ij,ij->i", units[0][p], units[1][q]) >= threshold
                p, q = p[linked], q[linked]
                counts[0][:] += np.bincount(p, minlength=len(left))
                counts[1][:] += np.bincount(q, minlength=len(right))
                links += [(u, v - shift) for u, v in _forest(p, q + shift, parent)]
    return *counts, links


def near_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Vectors link when their cosine is at least ``threshold``. Vectors that are null,
    empty or zero, or that hold a null or non-finite component, link with nothing;
    vectors of different length never link. ``component_id`` is the smallest id
    reachable over links. Rows that repeat an id are vectors of their own; rows with
    a null id link with nothing. Every pair of blocks is compared, so the work grows with the square of
    the number of vectors.
    """
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v")
    )
    largest = F.array_max(F.transform("v", F.abs))
    sound = F.col("id").isNotNull() & ~F.exists("v", lambda x: x.isNull() | F.isnan(x)) & (largest > 0) & (largest < float("inf"))
    rows = saved(rows.withColumn("v", F.when(sound, F.transform("v", lambda x: x / largest))), "vectors")
    sound = rows.where("v is not null").select("row", "v")
    blocks = max(1, -(-sound.count() // BLOCK))
    own = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    dealt = sound.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("first", F.least("own", "other")).withColumn("second", F.greatest("own", "other"))

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        same = key[0] == key[1]
        sides = [rows[rows["own"] == k] for k in key[:2]]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame({"row": [], "n": [], "peer": []})
        ids = [s["row"].to_numpy() for s in sides]
        left, right, links = tile_links(*(np.stack(s["v"]) for s in sides), threshold, same)
        n = pd.DataFrame({"row": np.concatenate(ids), "n": np.concatenate([left, right]), "peer": None})
        ends = pd.DataFrame({"row": [ids[0][a] for a, _ in links], "n": 0, "peer": [ids[1][b] for _, b in links]})
        found = pd.concat([n[n["n"] > 0], ends]) if links else n[:0]
        return found.astype({"peer": "Int64"})

    found = saved(
        dealt.groupBy("first", "second", F.size("v").alias("dims")).applyInPandas(run, "row long, n long, peer long"), "vector_links"
    )
    counts = found.groupBy("row").agg(F.sum("n").alias("n_links"))
    parts = connected_components(found.where("peer is not null").select("row", "peer")).withColumnRenamed("node", "row")
    linked = rows.select("row", "id").join(parts, "row")
    least = linked.groupBy("component").agg(F.min("id").alias("component_id"))
    return (
        rows.select("row", "id")
        .join(counts, "row", "left")
        .join(linked.join(least, "component").select("row", "component_id"), "row", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its number of links and its near-duplicate group."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
