"""Context-tree weighting over bytes, with a unigram word model to compare it with.

A byte is eight binary decisions, each made in the context of the bytes before it.
Every context from none to ``DEPTH`` bytes keeps a Krichevsky-Trofimov estimate of
each decision, and context-tree weighting mixes them by how well each explains the
corpus. Training gathers byte n-gram counts from all training documents; the
estimates and weights follow from the counts in closed form. The tree is weighed
and asked branch by branch, so no process holds all of it.

Texts are read as their words in lower case (ASCII only), a space after each and a
line feed at the end, so both models predict the same tokens.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import fold, saved, table

#: Bytes in the longest context.
DEPTH = 5
#: Contexts of fewer bytes form the trunk, which every task loads: at most 256 ** TRUNK n-grams, whatever the corpus.
#: Those that end in the same TRUNK bytes form a branch, and each part of the model holds some whole branches.
TRUNK = 3
#: N-grams of a part, roughly, and the factor that spreads branches over parts.
PART_GRAMS, SPREAD = 1 << 19, 2654435761
#: Text that is scored at once, roughly.
CHUNK_BYTES = 1 << 24
#: Words whose counts every task holds; other words meet theirs in a join.
COMMON_WORDS = 1 << 18
#: Added to each word count of the unigram model.
ADDED = 0.1
#: The end of a text among the words; no word contains a line feed.
END = b"\n"


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").lower().split()


def byte_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The code of each byte with the ``DEPTH`` bytes before it, and the text it belongs to."""
    pad = b"\n" * DEPTH
    raw = np.frombuffer(b"".join(pad + t for t in texts) or pad, np.uint8)
    codes = np.zeros(max(0, len(raw) - DEPTH), np.uint64)
    for k in range(DEPTH + 1):
        codes = (codes << np.uint64(8)) | raw[k : k + len(codes)]
    lengths = np.array([len(t) for t in texts], np.int64)
    inside = np.repeat(np.arange(len(texts)), lengths)
    starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
    within = np.arange(len(inside)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return codes[starts[inside] + within], inside


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """log Γ(x) for x ≥ 1/2, by Stirling's series after a shift by 6."""
    shift = np.ones_like(x)
    for k in range(6):
        shift = shift * (x + k)
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


def _estimate(n0: np.ndarray, n1: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to n0 zeros and n1 ones in any order."""
    return _log_gamma(n0 + 0.5) + _log_gamma(n1 + 0.5) - _log_gamma(n0 + n1 + 1.0) - np.log(np.pi)


def _shorter(keys: np.ndarray, depth: int) -> np.ndarray:
    """N-gram or decision codes with only the last ``depth`` context bytes."""
    return keys & np.uint64((1 << (8 * depth + 8)) - 1)


def _decisions(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted codes, zeros and ones of the decisions on all bits of sorted n-grams."""
    context, last = grams & ~np.uint64(255), grams & np.uint64(255)
    found = []
    for bit in range(8):
        node = context | np.uint64(1 << (7 - bit)) | (last >> np.uint64(bit + 1))
        starts = np.flatnonzero(np.diff(node, prepend=node[:1] + np.uint64(1)))
        total = np.add.reduceat(counts, starts) if len(starts) else counts
        ones = counts * ((last >> np.uint64(bit)) & np.uint64(1)).astype(np.int64)
        ones = np.add.reduceat(ones, starts) if len(starts) else ones
        found.append((node[starts], (total - ones).astype(float), ones.astype(float)))
    keys, zeros, ones = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys)
    return keys[order], zeros[order], ones[order]


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of the values of each."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, values, len(distinct)).astype(values.dtype)


def levels(grams: np.ndarray, counts: np.ndarray, first: int, last: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The n-grams with ``first`` to ``last`` context bytes, and their counts, from those with ``last``."""
    found = [_summed(grams, counts)]
    for depth in range(last - 1, first - 1, -1):
        found.insert(0, _summed(_shorter(found[0][0], depth), found[0][1]))
    return [g for g, _ in found], [n for _, n in found]


def weigh(
    grams: list[np.ndarray], counts: list[np.ndarray], first: int = 0, longer: tuple[np.ndarray, np.ndarray] | None = None
) -> tuple[list[tuple[np.ndarray, np.ndarray, np.ndarray]], tuple[np.ndarray, np.ndarray]]:
    """Weighs the decisions in contexts of ``first`` bytes and more against those in longer ones.

    Returns, for each length, the decisions' codes, estimates of a one, and the share
    that the mixture gives to this length rather than to longer ones; then what the
    next shorter contexts need as ``longer``: their codes and log probabilities to add up.
    """
    found = []
    for depth in range(first + len(grams) - 1, first - 1, -1):
        keys, n0, n1 = _decisions(grams[depth - first], counts[depth - first])
        own = weighted = _estimate(n0, n1)
        stop = np.ones(len(keys))
        if longer:
            below = np.bincount(np.searchsorted(keys, longer[0]), longer[1], len(keys))
            weighted = np.logaddexp(own, below) - np.log(2)
            stop = np.exp(own - np.log(2) - weighted)
        found.insert(0, (keys, (n1 + 0.5) / (n0 + n1 + 1), stop))
        longer = _shorter(keys, depth - 1), weighted
    return found, longer


class ContextTree:
    """The mixed predictions of all decisions that the counts contain.

    ``grams[d]`` and ``counts[d]`` are the sorted codes of d context bytes and one
    more, and how often each occurs. A decision is coded as its context and the bits
    of the byte read so far behind a leading one. With a ``trunk``, the tree of all
    shorter contexts, the codes continue it, and may be those of some branches only.
    """

    def __init__(
        self,
        grams: list[np.ndarray],
        counts: list[np.ndarray],
        trunk: ContextTree | None = None,
        longer: tuple[np.ndarray, np.ndarray] | None = None,
    ) -> None:
        self.keys, self.ones = ([*trunk.keys], [*trunk.ones]) if trunk else ([], [])
        #: What shorter contexts add to a decision, and what is left to longer ones.
        self.mixed, self.left = (trunk.mixed, trunk.left) if trunk else (np.zeros(1), np.ones(1))
        first = len(self.keys)
        for depth, (keys, own, stop) in enumerate(weigh(grams, counts, first, longer)[0], first):
            up = np.searchsorted(self.keys[-1], _shorter(keys, depth - 1)) if depth else np.zeros(len(keys), np.int64)
            mixed, left = self.mixed[up], self.left[up]
            self.keys.append(keys)
            self.ones.append(mixed + left * own)
            self.mixed, self.left = mixed + left * stop * own, left * (1 - stop)

    def _bits(self, codes: np.ndarray) -> np.ndarray:
        """Log10 probability of the last byte of each code, decision by decision, each in its longest known context."""
        total = np.zeros(len(codes))
        context, last = codes & ~np.uint64(255), codes & np.uint64(255)
        for bit in range(7, -1, -1):
            node = context | np.uint64(1 << (7 - bit)) | (last >> np.uint64(bit + 1))
            ones, rest = np.full(len(codes), 0.5), np.arange(len(codes))
            for depth in range(len(self.keys) - 1, -1, -1):
                if not len(rest) or not len(self.keys[depth]):
                    continue
                key = _shorter(node[rest], depth)
                at = np.minimum(np.searchsorted(self.keys[depth], key), len(self.keys[depth]) - 1)
                found = self.keys[depth][at] == key
                ones[rest[found]] = self.ones[depth][at[found]]
                rest = rest[~found]
            total += np.log10(np.where((last >> np.uint64(bit)) & np.uint64(1), ones, 1 - ones))
        return total


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and byte n-gram counts of each batch; n-grams carry no word."""
    for batch in batches:
        words: Counter = Counter()
        for at in range(0, batch.num_rows, 4000):
            texts = []
            for text in batch.column(0).slice(at, 4000).to_pylist():
                found = words_of(text or "")
                words.update(found)
                texts.append(b" ".join([*found, END]))
            words[END] += len(texts)
            grams, counts = np.unique(byte_grams(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(grams), pa.binary()), pa.array(grams.view(np.int64)), pa.array(counts)], names=["word", "gram", "n"]
            )
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(words), pa.binary()), pa.nulls(len(words), pa.int64()), pa.array(list(words.values()), pa.int64())],
            names=["word", "gram", "n"],
        )


def _packed(codes: np.ndarray) -> bytes:
    """Sorted codes as their compressed differences, all first bytes before all second ones and so on."""
    steps = np.diff(codes, prepend=codes.dtype.type(0))
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    steps = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(steps.T).view(np.uint64).reshape(-1), dtype=np.uint64)


def _part_of(grams: np.ndarray, parts: int) -> np.ndarray:
    """The part of the model that holds the branch of each n-gram; :func:`_branches` has the same in Spark."""
    branch = (grams >> np.uint64(8)) & np.uint64((1 << (8 * TRUNK)) - 1)
    return ((branch * np.uint64(SPREAD)) >> np.uint64(16)) % np.uint64(parts)


def _branches(grams: DataFrame, parts: int) -> DataFrame:
    """The (gram, n) counts by part, and what the trunk needs to know of their branches."""

    def weighed(group: pa.Table) -> pa.Table:
        codes, n = group["gram"].to_numpy().view(np.uint64), group["n"].to_numpy()
        order = np.argsort(codes)
        codes, n = codes[order], n[order]
        keys, weights = _summed(*weigh(*levels(codes, n, TRUNK, DEPTH), TRUNK)[1])
        columns = [group["part"][:1], [codes.tobytes()], [n.tobytes()], [keys.view(np.int64)], [weights]]
        return pa.table(columns, names=["part", "grams", "counts", "keys", "weights"])

    branch = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << (8 * TRUNK)) - 1))
    rows = grams.withColumn("part", F.shiftright(branch * F.lit(SPREAD), 16) % F.lit(parts).cast("long"))
    found = rows.groupBy("part").applyInArrow(weighed, "part long, grams binary, counts binary, keys array<long>, weights array<double>")
    return saved(found, "branches")


def _trunk(grams: DataFrame, branches: DataFrame) -> ContextTree:
    """The tree of contexts shorter than ``TRUNK`` bytes."""
    code = F.col("gram").bitwiseAND(F.lit((1 << (8 * TRUNK)) - 1))
    short = grams.groupBy(code.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    below = branches.select(F.explode(F.arrays_zip("keys", "weights")).alias("x")).groupBy("x.keys").agg(F.sum("x.weights").alias("weight"))
    below = below.toArrow()
    counts = levels(short["gram"].to_numpy().view(np.uint64), short["n"].to_numpy(), 0, TRUNK - 1)
    return ContextTree(*counts, longer=(below["keys"].to_numpy().view(np.uint64), below["weight"].to_numpy()))


def _gram_scores(trunk: ContextTree, branches: DataFrame, wanted: DataFrame) -> DataFrame:
    """(chunk, part, scores) of the (part, chunk, grams) that texts have, in the order of the grams, each part scored by its branches."""
    shared = wanted.sparkSession.sparkContext.broadcast(trunk)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held = shared.value, None
        for batch in batches:
            for row in range(batch.num_rows):
                part, chunk, grams, counts = (c[row] for c in batch.columns)
                if not chunk.is_valid:
                    codes = np.frombuffer(grams.as_buffer(), np.uint64)
                    n = np.frombuffer(counts.as_buffer(), np.int64)
                    tree, held = ContextTree(*levels(codes, n, TRUNK, DEPTH), shared.value), part
                    continue
                scores = (tree if part == held else shared.value)._bits(_unpacked(grams.as_py()))
                yield pa.RecordBatch.from_pydict({"chunk": [chunk.as_py()], "part": [part.as_py()], "scores": [scores.tobytes()]})

    # The branches of a part have no chunk, so they come before the n-grams to score.
    model = branches.select("part", F.lit(None).cast("long").alias("chunk"), "grams", "counts")
    rows = model.unionByName(wanted.withColumn("counts", F.lit(None).cast("binary")))
    return rows.repartition("part").sortWithinPartitions("part", "chunk").mapInArrow(run, "chunk long, part long, scores binary")


def _chunks(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``CHUNK_BYTES`` of text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [*np.flatnonzero(np.diff(sizes // CHUNK_BYTES, prepend=-1)).tolist(), batch.num_rows]
    for a, b in zip(starts, starts[1:]):
        yield batch.slice(a, b - a)


def language_scores(docs: DataFrame, training: DataFrame, keep: list[str], text_col: str = "text") -> DataFrame:
    """Adds how likely a context tree and a word model of ``training`` find each text.

    Returns the ``keep`` columns, ``n_tokens`` (words and the end), ``n_known`` (tokens
    that training has), ``train_tokens``, ``base_score`` and ``score``, the log10
    probabilities under the word model and the context tree. ``score`` divided by the
    bytes is the code length per byte. A null text counts as empty and still has its
    end. Without training texts both models are uniform: one word is as likely as
    another, one bit as the other.
    """
    spark = docs.sparkSession
    counts = training.select(text_col).mapInArrow(_gather, "word binary, gram long, n long")
    counts = saved(counts.groupBy("word", "gram").agg(F.sum("n").alias("n")), "corpus_counts")
    words = saved(counts.where("word is not null").select("word", "n"), "word_counts")
    grams = counts.where("gram is not null").select("gram", "n")
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), grams.count() // PART_GRAMS + 1)
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    below = total + ADDED * (distinct + 1)
    common = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    logs = np.log10((common["n"].to_numpy() + ADDED) / below).tolist()
    shared = spark.sparkContext.broadcast(dict(zip(common["word"].to_pylist(), logs)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = shared.value
        for batch in batches:
            for part in _chunks(batch, len(keep) + 1):
                texts, sizes, sums, rare = [], [], [], []
                for text in part.column(len(keep) + 1).to_pylist():
                    found = [*words_of(text or ""), END]
                    known = [scores.get(w) for w in found]
                    texts.append(b" ".join(found))
                    sizes.append(len(found))
                    sums.append(sum(s for s in known if s is not None))
                    rare.append([w for w, s in zip(found, known) if s is None])
                wanted = np.unique(np.concatenate([np.unique(byte_grams(texts[at : at + 500])[0]) for at in range(0, len(texts), 500)]))
                place = _part_of(wanted, parts)
                order = np.argsort(place, kind="stable")
                bounds = np.searchsorted(place[order], np.arange(1, parts, dtype=np.uint64))
                wanted = [_packed(x) if len(x) else b"" for x in np.split(wanted[order], bounds)]
                whole = zstandard.ZstdCompressor(level=1).compress(b"".join(texts))
                new = [
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(rare, pa.list_(pa.binary())),
                    pa.array([whole] + [None] * (len(texts) - 1), pa.binary()),
                    pa.array([part.column(len(keep))[0].as_py()] * len(texts), pa.int64()),
                    pa.array([wanted] + [None] * (len(texts) - 1), pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep) + 1], *new], names=names)

    added = {"n_tokens": "long", "common": "double", "rare": "array<binary>", "bytes": "binary", "chunk": "long", "wanted": "array<binary>"}
    names = [*keep, "__row", *added]
    rows = docs.select(*keep, F.monotonically_increasing_id().alias("__row"), F.col(text_col).alias("__text"))
    schema = rows.drop("__text").withColumns({name: F.lit(None).cast(kind) for name, kind in added.items()}).schema
    texts = saved(rows.mapInArrow(read, schema), "language_texts")

    # A chunk of texts asks once for each of its n-grams, and then meets their scores. Its first row holds
    # all of its texts and n-grams.
    branches = _branches(grams, parts)
    wanted = texts.where("wanted is not null").select(F.posexplode("wanted").alias("part", "grams"), "chunk").where("length(grams) > 0")
    scores = _gram_scores(_trunk(grams, branches), branches, wanted.select(F.col("part").cast("long"), "chunk", "grams"))

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        texts, found = texts.sort_by("__row"), found.sort_by("part")
        codes = np.concatenate([_unpacked(g) for g in texts["wanted"][0].as_py() if g])
        values = np.frombuffer(b"".join(found["scores"].to_pylist()), float)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        sums = []
        for text in zstandard.ZstdDecompressor().decompress(texts["bytes"][0].as_py()).split(END)[:-1]:
            # Neighbouring searches stay in the processor's cache when they come in order.
            sums.append(float(values[np.searchsorted(codes, np.sort(byte_grams([text + END])[0]))].sum()))
        return texts.select(kept).append_column("score", pa.array(sums, pa.float64()))

    kept = [*keep, "__row", "n_tokens", "common"]
    schema = texts.select(*kept).withColumn("score", F.lit(None).cast("double")).schema
    scored = texts.select(*kept, "bytes", "wanted", "chunk").groupBy("chunk").cogroup(scores.groupBy("chunk")).applyInArrow(score, schema)

    # Words that are not common: the few that each text has find their counts by a join.
    rare = texts.select("__row", F.explode("rare").alias("word")).join(words, "word", "left")
    rare = rare.groupBy("__row").agg(
        F.sum(F.log10((F.coalesce("n", F.lit(0)) + ADDED) / F.lit(below))).alias("rare_score"), F.count_if(F.col("n").isNull()).alias("unknown")
    )
    return scored.join(rare, "__row", "left").select(
        *keep,
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its log10 probability under models of nine tenths of the documents."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold("doc_id", 10) == 0
    return language_scores(docs.withColumn("held_out", held_out), docs.where(~held_out), ["doc_id", "held_out"])
