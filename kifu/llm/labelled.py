"""A bounded sample of labelled documents for fitting classifiers."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kifu.llm.common import map_texts


def _least_shingles(texts: list[str]) -> dict[str, list[int]]:
    """Two min-hashes of each text's word triples."""
    made: dict[str, list[int]] = {"first": [], "second": []}
    for text in texts:
        words = np.array([crc32(w) for w in text.encode("utf-8", "replace").lower().split()] or [0], np.uint64)
        words = np.pad(words, (0, max(0, 3 - len(words))), mode="edge")
        triples = words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]
        for name, factor in (("first", 0xD6E8FEB86659FD93), ("second", 0xA0761D6478BD642F)):
            mixed = triples * np.uint64(factor)
            made[name].append(int((mixed ^ (mixed >> np.uint64(31))).min().view(np.int64)))
    return made


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows: int, where: Column | None = None, id_col: str = "doc_id"
) -> DataFrame:
    """(text, label) of at most ``rows`` labelled documents, chosen by a hash of their ids.

    ``where`` narrows the labelled rows first. Only the sample of ids, whose size
    ``rows`` bounds, is sent to every executor; texts stay where they are. Copies
    of one text, near copies mostly included, count once: else what their text
    happens to say would pass for evidence.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    if where is not None:
        chosen = chosen.where(where)
    chosen = chosen.select(id_col, F.col(label).cast("int").alias("label")).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    found = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(chosen.withColumnRenamed(id_col, "id")), "id"
    )
    found = map_texts(found, "text", lambda: _least_shingles, ["id", "label", "text"], "first long, second long")
    for key, rest in (("first", ["second"]), ("second", [])):
        found = found.groupBy(key).agg(F.min(F.struct("id", "label", *rest, "text")).alias("row")).select("row.*")
    return found.select("text", "label")


def logistic_fit(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights of a logistic model, drawn towards ``prior``; the last column of ``x`` is constant."""
    signs = np.where(y == 1, 1.0, -1.0)

    def loss(w: np.ndarray) -> float:
        return float(np.logaddexp(0, -signs * (x @ w)).sum() + strength / 2 * ((w - prior) ** 2).sum())

    w = prior.astype(float)
    for _ in range(100):
        p = probabilities(x @ w)
        slope = x.T @ (p - (y == 1)) + strength * (w - prior)
        curve = (x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def probabilities(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
