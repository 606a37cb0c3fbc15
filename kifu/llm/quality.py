"""Text quality by a naive Bayes support vector machine over n-gram indicators.

The n-grams describe how a text is written rather than what it says: runs of
letters, capitals, digits, spaces and each punctuation mark become one symbol
each, and n-grams of these symbols, plus runs of one word said again and again,
are the features. Each indicator is scaled by the log ratio of its class
frequencies; a linear hinge-loss model is then fitted by dual coordinate descent.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import fold, map_texts, table
from kifu.llm.labelled import labelled_sample, logistic_fit, probabilities

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 12_000
#: Symbols in the longest n-gram.
LONGEST = 4
#: Size of the feature space; n-grams are hashed into it.
FEATURES = 1 << 18
#: A document is predicted to be good from this score on.
GOOD = 0.3

_SYMBOL = np.full(256, 1, np.uint32)  # letters and bytes beyond ASCII
_SYMBOL[:33] = 2
_SYMBOL[10] = 3
_SYMBOL[48:58] = 4
_SYMBOL[65:91] = 5
_SYMBOL[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = np.arange(6, 39)
#: A run of three or more equal marks is a symbol of its own.
_LONG_RUN = 40


def features(text: str) -> np.ndarray:
    """The distinct feature numbers of a text."""
    raw = text.encode("utf-8", "replace")
    words = raw.split()
    again = np.fromiter(map(eq, words, words[1:]), bool)
    runs = [np.array([0], np.uint32)]
    for length in (1, 2, 4, 8):
        again = again if length == 1 else again[: -(length // 2)] & again[length // 2 :]
        if not again.any():
            break
        runs.append(np.array([length], np.uint32))
    symbols = _SYMBOL[np.frombuffer(raw, np.uint8)]
    starts = np.flatnonzero(np.diff(symbols, prepend=0))
    lengths = np.diff(starts, append=len(symbols))
    runs_of = symbols[starts]
    runs_of = runs_of + np.where((lengths > 2) & (runs_of > 5), _LONG_RUN, 0).astype(np.uint32)
    grams = runs_of
    for n in range(1, LONGEST + 1):
        if n > 1:
            grams = grams[:-1] * np.uint32(97) + runs_of[n - 1 :]
        if not len(grams):
            break
        runs.append(16 + ((grams * np.uint32(2654435761)) >> np.uint32(14)) % np.uint32(FEATURES - 16))
    return np.unique(np.concatenate(runs)).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights, and the scale and offset that turn a margin into a log odds."""
    signs = np.where(labels == 1, 1.0, -1.0)
    counts = np.ones((2, FEATURES))
    for x, y in zip(rows, labels):
        counts[y, x] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, alpha = np.zeros(FEATURES), np.zeros(len(rows))
    norms = [float((ratio[x] ** 2).sum()) or 1.0 for x in rows]
    # Mistakes on the rarer class weigh as much in all as those on the other.
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    limits = cost * np.where(labels == 1, 0.5 / max(share[1], 1e-9), 0.5 / max(share[0], 1e-9))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        moved = 0.0
        for i in order.permutation(len(rows)):
            x = rows[i]
            slope = signs[i] * float(weights[x] @ ratio[x]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), limits[i])
            if new != alpha[i]:
                weights[x] += (new - alpha[i]) * signs[i] * ratio[x]
                moved = max(moved, abs(new - alpha[i]) * norms[i])
                alpha[i] = new
        if moved < 1e-2:
            break
    weights *= ratio
    margins = np.array([weights[x].sum() for x in rows])
    scale = logistic_fit(np.column_stack([margins, np.ones(len(rows))]), labels, np.array([2.0, 0.0]))
    return weights.astype(np.float32), scale


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """A model fitted on at most ``rows`` labelled documents outside the held-out fold.

    Without labelled rows of both classes every document scores 1.
    """
    sample = labelled_sample(docs, labels, "quality", rows, fold("doc_id", 5) != 0)

    def make():
        return lambda texts: {"features": [features(t) for t in texts]}

    found = map_texts(sample, "text", make, ["label"], "features array<int>").toPandas()
    y = found["label"].to_numpy(int)
    if len(set(y)) < 2:
        return np.zeros(FEATURES, np.float32), np.array([0.0, 30.0])
    return fit([np.asarray(x) for x in found["features"]], y)


def quality_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], keep: list[str], name: str = "score") -> DataFrame:
    """The ``keep`` columns of every row and its score from 0 to 1 as column ``name``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        weights, scale = shared.value
        return lambda texts: {
            name: probabilities(np.array([weights[features(t)].sum(dtype=float) for t in texts]) * scale[0] + scale[1])
        }

    return map_texts(docs, "text", make, keep, f"{name} double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fold, quality score and predicted label."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs, table(spark, tables_dir, "labels"))
    return quality_scores(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )
