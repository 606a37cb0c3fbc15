"""Packing documents into training sequences by cutting-stock column generation.

Documents are cut only where they are longer than a sequence. Piece lengths,
rounded up to a few tokens, form a histogram of bounded size. A linear program
over packing patterns covers it with as few sequences as possible: a knapsack
dynamic program prices new patterns until none can improve the plan. Rounding
down leaves few pieces, which are packed one sequence at a time around the
longest piece left. Pieces, ranked within their length class, then take the
places that the plan holds for the class. One task makes the plan from the
histogram: Spark keeps the matrix library of its workers to one thread, while
its threads can lock up in a driver process that has started a session.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kifu.llm.common import map_texts, saved, table
from kifu.llm.tokens import Encoder, tokenizer_file

#: Tokens in a unit of length: classes are whole units.
UNIT = 8
#: Column generation ends when the plan is within this share of the best possible plan.
TOLERANCE = 2e-3
#: Pieces ranked by one task, roughly.
RANKED = 50_000

#: A pattern: (length class in units, pieces of it) pairs.
Pattern = tuple[tuple[int, int], ...]


def token_pieces(
    docs: DataFrame, tokenizer: bytes, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, start, length, doc_tokens, token_ids): each document's ids and ``end_id``, cut every ``capacity`` ids.

    ``token_ids`` holds little-endian 32-bit ids. A null text counts as empty and
    still gives the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end, step = end_id.to_bytes(4, "little"), 4 * capacity
    names = [id_col, "start", "length", "doc_tokens", "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows, starts, totals, pieces = [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    ids = encoder.encode(text or "") + end
                    for start in range(0, len(ids), step):
                        rows.append(row)
                        starts.append(start // 4)
                        totals.append(len(ids) // 4)
                        pieces.append(ids[start : start + step])
                lengths = [len(p) // 4 for p in pieces]
                columns = [part.column(0).take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, totals))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, start long, length long, doc_tokens long, token_ids binary"
    )


def token_counts(docs: DataFrame, keep: list[str], tokenizer_path: str | None = None, text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row and how many ``tokens`` its text has; a null text has none."""
    with open(tokenizer_path or tokenizer_file("word_bpe_49k.json"), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def make():
        encoder = Encoder(shared.value)
        return lambda texts: {"tokens": [len(encoder.encode(t)) // 4 for t in texts]}

    return map_texts(docs, text_col, make, keep, "tokens long")


def _best_pattern(worth: np.ndarray, classes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pattern of greatest worth that fits into ``room`` units, and its worth."""
    value = np.full(room + 1, -np.inf)
    value[classes] = worth
    best, taken = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for w in range(1, room + 1):
        with_last = best[w - 1 :: -1] + value[1 : w + 1]
        k = int(with_last.argmax())
        best[w], taken[w] = max((best[w - 1], 0), (with_last[k], k + 1))
    column, w = np.zeros(room + 1), room
    while w > 0:
        column[taken[w]] += 1
        w -= taken[w] or 1
    return best[room], column[classes]


def fractional_plan(demand: dict[int, int], room: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(classes, patterns as columns, copies): the linear program's cover of ``demand`` pieces per class."""
    classes = np.array(sorted(demand))
    need = np.array([demand[c] for c in classes], float)
    patterns = np.diag((room // classes).astype(float))
    inverse = np.diag(1 / np.diag(patterns))
    copies = inverse @ need
    for turn in range(40 * len(classes)):
        if turn and turn % 200 == 0:
            inverse = np.linalg.inv(patterns)
            copies = np.maximum(inverse @ need, 0)
        worth = inverse.sum(axis=0)
        value, column = _best_pattern(worth, classes, room)
        if value <= 1 + TOLERANCE:
            break
        change = inverse @ column
        falls = change > 1e-9
        ratio = np.where(falls, copies / np.where(falls, change, 1), np.inf)
        out = int(ratio.argmin())
        copies = np.maximum(copies - ratio[out] * change, 0)
        copies[out] = ratio[out]
        patterns[:, out] = column
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return classes, patterns, copies


def _fill(left: Counter, room: int) -> Pattern:
    """The longest piece left and the fullest choice of others beside it."""
    first = max(left)
    items = [first] + [c for c in sorted(left, reverse=True) for _ in range(min(left[c] - (c == first), (room - first) // c))]
    reached = [1 << first]
    full = 1 << room
    for size in items[1:]:
        if reached[-1] & full:
            break
        reached.append(reached[-1] | (reached[-1] << size) & (2 * full - 1))
    total, chosen = reached[-1].bit_length() - 1, Counter([first])
    for k in range(len(reached) - 1, 0, -1):
        if not reached[k - 1] >> total & 1:
            chosen[items[k]] += 1
            total -= items[k]
    return tuple(sorted(chosen.items(), reverse=True))


def packing_plan(demand: dict[int, int], room: int) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences follow each; they hold exactly the ``demand``."""
    plan: Counter = Counter()
    if demand.get(room):
        plan[((room, 1),)] = demand[room]
    left = Counter({c: n for c, n in demand.items() if c < room and n})
    if left:
        classes, patterns, copies = fractional_plan(dict(left), room)
        for column, x in zip(patterns.T, np.floor(copies + 1e-9).astype(int).tolist()):
            pattern = tuple((int(c), int(n)) for c, n in zip(classes[::-1], column[::-1]) if n)
            x = min([x, *(left[c] // n for c, n in pattern)])
            if x:
                plan[pattern] += x
                left.subtract({c: n * x for c, n in pattern})
    left = +left
    while left:
        pattern = _fill(left, room)
        plan[pattern] += 1
        left = +(left - Counter(dict(pattern)))
    return list(plan.items())


def planned_places(sizes: DataFrame, room: int) -> DataFrame:
    """Which sequences hold the pieces of each length class, from (__class, count) rows.

    The pieces ranked from ``first`` to before ``last`` in their class lie in the
    sequences from ``sequence`` on, ``each`` of them in one.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        demand = {int(c): int(n) for batch in batches for c, n in zip(batch["__class"], batch["count"])}
        places, first_sequence, filled = [], 0, Counter()
        for pattern, copies in packing_plan(demand, room):
            for size, each in pattern:
                places.append((size, filled[size], filled[size] + each * copies, each, first_sequence))
                filled[size] += each * copies
            first_sequence += copies
        yield pd.DataFrame(places, columns=["__class", "first", "last", "each", "sequence"])

    return sizes.coalesce(1).mapInPandas(run, "__class int, first long, last long, each long, sequence long")


def pack(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` from 1 to ``capacity``.

    Each piece lies in one sequence, sequences hold at most ``capacity`` tokens
    and their offsets leave no gap. ``order`` names the columns that rank pieces of
    one length; rows equal in them are ranked either way. ``capacity`` is a
    multiple of the length unit.
    """
    if capacity % UNIT:
        raise ValueError(f"capacity must be a multiple of {UNIT}")
    pieces = saved(pieces.withColumn("__class", F.ceil(F.col("length") / UNIT).cast("int")), "pieces")
    plan = saved(planned_places(pieces.groupBy("__class").count(), capacity // UNIT), "packing_plan")

    shares = max(1, pieces.count() // RANKED)
    dealt = pieces.withColumn("__share", F.pmod(F.xxhash64(*order), F.lit(shares)))
    sizes = dealt.groupBy("__class", "__share").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("__class").orderBy("__share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("__class", "__share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("__class", "__share").orderBy(*order)) - 1
    ranked = dealt.withColumn("__within", within).join(sizes, ["__class", "__share"])
    ranked = ranked.withColumn("__rank", F.col("before") + F.col("__within"))

    here = (ranked["__class"] == plan["__class"]) & (ranked["__rank"] >= plan["first"]) & (ranked["__rank"] < plan["last"])
    placed = ranked.join(F.broadcast(plan), here).withColumn(
        "sequence_id", F.expr("sequence + (__rank - first) div each")
    )
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc(ranked["__class"]), "__rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return placed.select(*(c for c in pieces.columns if c != "__class"), "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids.

    Returns doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.
    The tokenizer file defaults to ``word_bpe_49k.json`` of TOKENIZER_DIR.
    """
    with open(tokenizer_path or tokenizer_file("word_bpe_49k.json"), "rb") as f:
        pieces = token_pieces(docs, f.read(), end_id)
    return pack(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"))
