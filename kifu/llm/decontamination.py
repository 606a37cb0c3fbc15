"""Finds benchmark passages in documents by winnowed fingerprints, in DataFrame operations only.

A window of words is fingerprinted by the smallest hash among its short word runs.
Neighbouring windows mostly share that run, so a text has far fewer fingerprints than
words; yet equal windows always have equal fingerprints, so every passage as long as a
window is found. Documents that share a fingerprint with the benchmark are read again,
and the match is extended: all windows that carry a shared fingerprint are compared as a
whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.bitmap import likely_in
from kifu.llm.common import saved, table

#: Words of a passage that count as copied.
WINDOW_WORDS = 10

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: digits, letters and everything beyond ASCII, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _each_run(array: Column, n: int, make: Callable[..., Column]) -> Column:
    """What ``make`` gives for each n neighbouring entries of an array."""
    made = F.transform(array, lambda x, i: make(x, *[F.get(array, i + k) for k in range(1, n)]))
    return F.slice(made, F.lit(1), F.greatest(F.size(array) - (n - 1), F.lit(0)))


def fingerprints(tokens: Column, window: int) -> Column:
    """Per window of ``window`` words: the smallest hash of its runs of half as many words."""
    run = (window + 1) // 2
    least = window - run + 1
    runs = _each_run(tokens, run, lambda *found: F.xxhash64(F.lit(window), *found))
    return runs if least == 1 else _let(runs, lambda h: _each_run(h, least, F.least))


def windows(tokens: Column, window: int) -> Column:
    """Per window: its first word's place, its length, its fingerprint and the hash of all its words."""
    hashes = F.transform(
        _each_run(tokens, window, F.xxhash64), lambda h, i: F.struct(i.alias("start"), F.lit(window).alias("length"), h.alias("hash"))
    )
    return F.zip_with(hashes, fingerprints(tokens, window), lambda w, mark: F.struct(w["start"], w["length"], mark.alias("mark"), w["hash"]))


def _each_length(lengths: list[int], make: Callable[[Column, int], Column]) -> Column:
    """One array of what ``make`` gives for the column ``words`` and each window length."""
    return _let(F.col("words"), lambda w: F.flatten(F.array(*[make(w, n) for n in lengths])))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> tuple[DataFrame, list[int]]:
    """(length, mark, hash, items) of the distinct windows, with the sorted ids of their items; and the lengths there are.

    An item of fewer words than a window is one window of its own length.
    """
    rows = saved(items.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")), "item_words")
    length = F.least(F.size("words"), F.lit(window))
    lengths = sorted(r[0] for r in rows.select(length).distinct().collect() if r[0]) or [window]
    found = rows.select("item", length.alias("own"), F.explode_outer(_each_length(lengths, windows)).alias("w")).where("w.length = own")
    found = found.groupBy("w.length", "w.mark", "w.hash").agg(F.sort_array(F.collect_set("item")).alias("items"))
    return saved(found, "benchmark_windows"), lengths


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """(id, n_words, n_hit, spans, items) for every row of ``docs``.

    ``spans`` lists the windows of the text that the benchmark holds too, as first word
    (from 0) and length; ``n_hit`` counts the words inside them, each once. ``items`` are
    the sorted ids of the items that hold any of them. A null or wordless text has no
    hits and a wordless item gives none; an item without an id makes hits but isn't
    listed. Rows are told apart by their text, so null and repeated ids are no matter.
    Other columns are ignored. Windows are compared by two 64-bit hashes.
    """
    known, lengths = benchmark_windows(benchmark, item_id_col, item_text_col, window)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    tokens = words(F.col("text")).alias("words")
    marks = F.array_distinct(_each_length(lengths, fingerprints))
    read = rows.select("id", F.xxhash64("text").alias("short"), F.sha2("text", 256).alias("key"), tokens)
    read = saved(read.select("id", "short", "key", F.size("words").alias("n_words"), marks.alias("marks")), "document_fingerprints")

    # The benchmark's tables are files, whose size tells Spark whether to broadcast them.
    marked = read.select("short", "key", F.explode("marks").alias("mark")).join(known.select("mark").distinct(), "mark", "left_semi")
    suspects = saved(marked.select("short", "key").distinct(), "suspects")
    again = likely_in(rows.select("text"), F.xxhash64("text"), suspects, F.col("short"))
    again = again.withColumn("key", F.sha2("text", 256)).join(suspects.select("key"), "key", "left_semi")
    found = again.select("key", tokens).select("key", F.explode_outer(_each_length(lengths, windows)).alias("w"))
    found = found.select("key", "w.*").join(known, ["length", "mark", "hash"])
    # Documents mostly share whole sets of items, so each different set is put together once.
    sets = known.select(F.xxhash64("items").alias("set"), "items").groupBy("set").agg(F.first("items").alias("items"))
    spans = found.groupBy("key").agg(
        F.sort_array(F.collect_set(F.struct("start", "length"))).alias("spans"), F.sort_array(F.collect_set(F.xxhash64("items"))).alias("sets")
    )
    spans = saved(spans, "passages")
    different = spans.select("sets").distinct()
    listed = different.select("sets", F.explode("sets").alias("set")).join(sets, "set").select("sets", F.explode("items").alias("item"))
    listed = listed.groupBy("sets").agg(F.sort_array(F.collect_set("item")).alias("items"))
    hits = spans.join(listed, "sets", "left").select("key", "spans", "items")
    end = lambda s: s["start"] + s["length"]
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda at, s: F.struct(
            (at["n"] + F.greatest(end(s) - F.greatest(at["end"], s["start"]), F.lit(0))).alias("n"), F.greatest(at["end"], end(s)).alias("end")
        ),
        lambda at: at["n"],
    )
    return read.drop("marks", "short").join(hits, "key", "left").select(
        F.col("id").alias(id_col),
        F.col("n_words").cast("long").alias("n_words"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,length:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares, and a hash of those items' ids."""
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
