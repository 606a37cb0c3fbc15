"""From raw documents to packed training sequences, in stages that each keep whole results.

Each stage reads the documents that the one before it kept, applies one operator
to all of them, and its decisions take effect: low-quality and toxic documents go,
one document of each group of exact and near duplicates stays, and the rest is
packed into sequences of token ids. Documents may have any other columns, and
ids may be null or repeated: stages tell rows apart by their place in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm import exact, packing, quality, simhash, toxicity
from kifu.llm.common import saved, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = quality.train(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    scored = quality.quality_scores(docs, model, docs.columns, "__score")
    return scored.where(F.col("__score") >= quality.GOOD).drop("__score")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = toxicity.train(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
    scored = toxicity.toxicity_scores(docs, model, docs.columns, "__score")
    return scored.where(F.col("__score") < toxicity.TOXIC).drop("__score")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Adds ``__row``: the id and the row's place in the table, which stays the same each time its files are read."""
    return docs.withColumn("__row", F.struct("doc_id", F.monotonically_increasing_id().alias("place")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the row with the smallest id of equal texts, the first if several share it."""
    rows = with_row_key(docs)
    copies = exact.exact_duplicates(rows, "__row").where("not kept").select("__row")
    return rows.join(copies, "__row", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the row with the smallest id of each group, the first if several share it."""
    rows = with_row_key(docs)
    groups = simhash.near_duplicates(rows, "__row", shingle_words=3, max_bits=2)
    return rows.join(groups.where("__row <> component_id").select("__row"), "__row", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("exact_duplicates", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("packing", pack_sequences),
]


def _applied(spark: SparkSession, docs: DataFrame, tables_dir: str, stages: list) -> DataFrame:
    for name, stage in stages:
        docs = saved(stage(spark, docs, tables_dir), f"stage_{name}")
    return docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written and read back."""
    return _applied(spark, table(spark, tables_dir, "documents"), tables_dir, STAGES)


def language_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and tokens of each language and source, in the documents table and in what is left for packing.

    Languages and sources count as they are written, null as one of its own. Tokens
    are those of the texts, without the end that packing adds to each document. They are
    counted once: stages keep or drop whole documents, so the counts go through them as a column.
    """
    docs = table(spark, tables_dir, "documents")
    docs = saved(packing.token_counts(docs, ["doc_id", "text", "lang", "source"]), "counted_documents")
    counted = []
    for at, left in enumerate((docs, _applied(spark, docs, tables_dir, STAGES[:-1]))):
        groups = left.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("documents"), F.sum("tokens").alias("tokens"))
        counted.append(groups.withColumn("at", F.lit(at)))
    columns = [
        F.sum(F.when(F.col("at") == at, F.col(what)).otherwise(0)).alias(f"{what}_{when}")
        for at, when in enumerate(("before", "after")) for what in ("documents", "tokens")
    ]
    return counted[0].unionByName(counted[1]).groupBy("lang", "source").agg(*columns)
