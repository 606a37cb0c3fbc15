"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

Fingerprints of 64 bits link when they differ in at most two bits. The bits are
dealt to three segments of at most 22 bits. With two errors in all, leaving out
the segment with most errors leaves one segment without any and one with at
most one, so it is enough to look for pairs that agree in one segment and
nearly agree in another. Nearly equal segments meet through the extended binary
Golay code: each is decoded to the indices of its nearest codewords (one, or six
where six are equally near), and two words that differ in one bit always share
one of them. A key joins the exact segment with a codeword index.

Pairs that share a key are verified bit by bit. A key shared by very many
fingerprints is not paired out: there, every fingerprint is listed under the 65
values within one bit of it. All fingerprints under one such value lie within
two bits of each other, and any two within two bits share one, so linking each
to the smallest of its list finds the same components with linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import map_texts, saved, table
from kifu.llm.components import connected_components

SEED = 42
MAX_BITS = 2
#: (first bit, width) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Keys with more fingerprints than this are linked through shared neighbours instead of pairs.
CROWDED = 32
#: Generator polynomial of the binary Golay code of length 23.
GOLAY = 0b110001110101


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text's word shingles; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = min(shingle_words, len(words))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[n - 1 :].tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, fingerprint) per row; a null text counts as empty."""

    def make():
        return lambda texts: {"fingerprint": [fingerprint(t, shingle_words) for t in texts]}

    return map_texts(docs, text_col, make, [id_col], "fingerprint long")


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and per syndrome the message parts of its least errors.

    Where fewer than six errors of least weight exist, the only one is repeated.
    """
    checks = np.zeros(4096, np.uint32)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= GOLAY << (bit - 11)
        word = message << 11 | rest
        checks[message] = rest << 1 | (word.bit_count() & 1)
    errors: dict[int, list[int]] = {}
    for weight in range(5):
        found: dict[int, list[int]] = {}
        for bits in combinations(range(24), weight):
            e = sum(1 << b for b in bits)
            s = (e & 4095) ^ int(checks[e >> 12])
            if s not in errors:
                found.setdefault(s, []).append(e >> 12)
        errors |= found
    return checks, np.array([(errors[s] * 6)[:6] for s in range(4096)], np.uint32)


def codeword_indices(words: np.ndarray) -> np.ndarray:
    """The messages of the nearest codewords of 24-bit words: six columns, repeats included."""
    checks, errors = _TABLES
    message = words >> 12
    return message[:, None] ^ errors[(words & 4095) ^ checks[message]]


_TABLES = _golay_tables()


def fuzzy_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) arrays: the distinct keys of each signed 64-bit fingerprint."""
    bits = values.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.uint32) for at, width in SEGMENTS]
    keys = []
    for i in range(3):
        near = codeword_indices(parts[(i + 1) % 3]).astype(np.int64)
        keys.append((np.int64(i) << 34) | (parts[i].astype(np.int64)[:, None] << 12) | near)
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column(0).to_numpy()
        row, key = fuzzy_keys(values)
        yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(values[row])], names=["key", "f"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    flips = np.concatenate([[np.uint64(0)], np.uint64(1) << np.arange(64, dtype=np.uint64)])
    for batch in batches:
        values = batch.column(0).to_numpy()
        near = (values.view(np.uint64)[:, None] ^ flips).view(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(near), pa.array(np.repeat(values, 65))], names=["near", "f"])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """(f, g) links that connect all fingerprints within two bits; ``distinct`` has one column."""
    keys = saved(distinct.mapInArrow(_keyed, "key long, f long"), "fuzzy_keys")
    sizes = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = saved(keys.join(sizes, "key"), "shared_keys")
    few = shared.where(F.col("n") <= CROWDED).select("key", "f")
    pairs = few.join(few.select("key", F.col("f").alias("g")), "key").where(
        (F.col("f") < F.col("g")) & (F.bit_count(F.col("f").bitwiseXOR(F.col("g"))) <= MAX_BITS)
    )
    near = shared.where(F.col("n") > CROWDED).select("f").distinct().mapInArrow(_neighbours, "near long, f long")
    least = near.groupBy("near").agg(F.min("f").alias("g"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return pairs.select("f", "g").unionByName(near.join(least, "near").where("f > g").select("f", "g")).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = MAX_BITS
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own
    included. Rows without words share fingerprint 0 and link like any others.
    Repeated rows stay repeated; a row with a null id belongs to its component
    but never names it. Other columns are ignored.
    """
    if max_bits != MAX_BITS:
        raise ValueError(f"the keys are built for links of at most {MAX_BITS} differing bits")
    prints = saved(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    groups = saved(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least")), "fingerprint_groups")
    parts = connected_components(fingerprint_links(groups.select("fingerprint")))
    linked = groups.join(parts, groups.fingerprint == parts.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("part")
    )
    smallest = linked.groupBy("part").agg(F.min("least").alias("component_id"))
    named = linked.join(smallest, "part").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, "fingerprint", "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hex and the smallest id of its near-duplicate group."""
    found = near_duplicates(table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
