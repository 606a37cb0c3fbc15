"""Draws the documents that look most like a target set, by importance weights of hashed n-grams.

Texts are brought to lower-case words with one space between them. One regular
expression then finds, at the start of every word, the runs of one, two and three words
that begin there; matches overlap, so each run is cut from the text as it stands and
goes straight into a CRC-32 bucket. How much more often the target set fills a bucket
than the documents do is the bucket's gain. A document's weight is the sum of its gains,
and random Gumbel noise on top turns the highest scores into a weighted draw.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import map_texts, saved, table

#: Buckets that n-grams are hashed to.
BUCKETS = 10_000
#: Bytes of a word: digits, letters and everything beyond ASCII; letters become lower-case and all other bytes spaces.
_TO_WORDS = bytes(ord(chr(c).lower()) if c >= 128 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
#: At a word's start: the run of up to three words, of up to two, and the word. Possessive, so no run ends within a word.
_RUNS = regex.compile(rb"(?<![^ ])((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+)")
_ALL_THREE = itemgetter(1, 2, 3)


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words of a text, and the bucket of every run of one to three words."""
    words = b" ".join(text.encode("utf-8", "replace").translate(_TO_WORDS).split())
    runs = chain.from_iterable(map(_ALL_THREE, _RUNS.finditer(words, overlapped=True)))
    found = np.fromiter(map(crc32, runs), np.uint32).reshape(-1, 3)
    n = len(found)
    # The last two words begin shorter runs only, which stand in the row once too often.
    whole = np.ones((n, 3), bool)
    whole[-1:, :2] = False
    whole[-2:, 0] = False
    return n, (found[whole] % BUCKETS).astype("<u2")


def _features(docs: DataFrame, text_col: str, keep: list[str]) -> DataFrame:
    """The ``keep`` columns with the number of words and features and each feature's bucket."""

    def make() -> Callable[[list], dict]:
        def run(texts: list) -> dict:
            found = [feature_buckets(t) for t in texts]
            return {"n_words": [n for n, _ in found], "n_features": [len(b) for _, b in found], "buckets": [b.tobytes() for _, b in found]}

        return run

    return map_texts(docs, text_col, make, keep, "n_words long, n_features long, buckets binary")


def _bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features each bucket holds; every task adds up its own rows first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch.column(0):
                total += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=BUCKETS)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    counts = features.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(BUCKETS, np.int64)
    found[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return found


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the log of how much likelier the target has it, one added to each count, rounded down."""
    s, t = (int(x.sum()) + len(x) for x in (source, target))
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(source.tolist(), target.tolist())], np.int64)


def _weighted(features: DataFrame, gain: np.ndarray, keep: list[str]) -> DataFrame:
    """Adds each row's weight, the sum of its features' gains."""
    names = [*keep, "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [int(gain[np.frombuffer(row.as_buffer(), "<u2")].sum()) for row in batch.column(len(keep))]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], pa.array(weights, pa.int64())], names=names)

    schema = features.select(*keep).withColumn("weight", F.lit(0).cast("long")).schema
    return features.select(*keep, "buckets").mapInArrow(run, schema)


def _ranked(rows: DataFrame, *order) -> DataFrame:
    """Adds each row's place in the given order, from 1, without bringing the rows into one task."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated id holds the partition above bit 33 and the place within it below.
    dealt = saved(dealt.withColumn("__place", F.monotonically_increasing_id()), "sorted_rows")
    part = F.shiftright("__place", 33)
    sizes = sorted(dealt.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect())
    before = np.cumsum([0, *[n for _, n in sizes]]).tolist()
    starts = rows.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(sizes, before)], "__part long, __before long")
    place = F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return dealt.withColumn("__part", part).join(F.broadcast(starts), "__part").withColumn("rank", place).drop("__part", "__before", "__place")


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    seed: int = 42,
    min_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) for every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred are drawn:
    those with the highest scores, the smaller id first at a tie. A null text has no words
    and a null id counts as empty text and comes first; rows that repeat an id are ranked
    one by one. Without target texts all gains come from the documents' own counts. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    features = saved(_features(rows, "text", ["id"]), "text_features")
    gain = gains(_bucket_counts(features), _bucket_counts(_features(target.select(F.col(target_text_col).alias("text")), "text", [])))
    head = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(head, 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = _weighted(features, gain, ["id", "n_words", "n_features"]).withColumn("score", F.col("weight") + noise)
    scored = saved(scored, "importance_scores")
    able = F.col("n_words") >= min_words
    drawn = scored.where(able).count() * percent // 100
    ranked = _ranked(scored.where(able), F.desc("score"), F.asc("id"))
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~able).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its importance for the benchmark's distribution, and its rank if it is drawn."""
    return resample(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
