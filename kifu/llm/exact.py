"""Exact duplicates by progressive refinement, in DataFrame operations only.

Rows are grouped by the length of their normalised text, rows of shared length
by a hash of its beginning, and only rows that still share a group have their
whole text hashed. Which groups survive is kept in a bitmap of fixed size, so
the second reading of the table picks its rows without moving any text; a row
that passes by chance merely has its text hashed as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import saved, table

#: Characters of the normalised text that the first hash covers.
PREFIX_CHARS = 256
#: Bits of the bitmap of surviving groups (1 MB), in blocks of 32,768 as Spark's bitmap functions have them.
BITMAP_BITS = 1 << 23


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _sketch(docs: DataFrame, text_col: str) -> DataFrame:
    """Adds the normalised text with its length, the hash of its beginning and its place in the bitmap."""
    return (
        docs.withColumn("__text", normalised(F.col(text_col)))
        .withColumn("__length", F.octet_length("__text"))
        .withColumn("__head", F.xxhash64(F.substring("__text", 1, PREFIX_CHARS)))
        .withColumn("__bit", F.pmod(F.xxhash64("__length", "__head"), F.lit(BITMAP_BITS)) + 1)
    )


def _survives(rows: DataFrame, bitmap: DataFrame) -> DataFrame:
    """Adds whether the row's group is marked in the bitmap."""
    at = F.bitmap_bit_position("__bit")
    byte = F.conv(F.hex(F.substring("__bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (at % 8).cast("int")) == 1
    rows = rows.withColumn("__block", F.bitmap_bucket_number("__bit"))
    return rows.join(F.broadcast(bitmap), "__block", "left").withColumn("__shared", F.coalesce(marked, F.lit(False)))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """(id, keep_id, group_size, kept) for every row, and the columns that ``keep`` names.

    Texts are equal when they are identical after each run of ASCII white space
    has become one space; a null text equals an empty one. Of equal texts the
    row with the smallest id is kept. Rows that repeat an id share its fate, and
    a row with a null id is kept only if its text has no row with an id. Other
    columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__raw"), *keep)
    sketch = saved(_sketch(docs, "__raw").drop("__raw", "__text"), "text_sizes")
    lengths = sketch.groupBy("__length").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    groups = (
        sketch.join(lengths, "__length").groupBy("__length", "__head").agg(F.count(F.lit(1)).alias("n"), F.first("__bit").alias("__bit"))
    ).where("n > 1")
    bitmap = saved(
        groups.groupBy(F.bitmap_bucket_number("__bit").alias("__block")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("__bit")).alias("__bits")
        ),
        "shared_groups",
    )
    full = _survives(_sketch(docs, "__raw"), bitmap).where("__shared").select("__id", F.sha2("__text", 256).alias("__hash"), *keep)
    full = saved(full, "full_hashes")
    first = full.groupBy("__hash").agg(F.min("__id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    compared = full.join(first, "__hash").select("__id", "keep_id", "group_size", *keep)
    alone = _survives(sketch, bitmap).where("not __shared")
    alone = alone.select("__id", F.col("__id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), *keep)
    return compared.unionByName(alone).select(
        F.col("__id").alias(id_col), "keep_id", "group_size", F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"), *keep
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays, the number of copies and the hash of its normalised text."""
    docs = table(spark, tables_dir, "documents").withColumn("text_sha256", F.sha2(normalised(F.col("text")), 256))
    return exact_duplicates(docs, keep=("text_sha256",))


#: What :func:`document_copies` returns, over the view ``documents``.
DOCUMENT_COPIES_SQL = r"""
WITH t AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER w AS keep_id,
       count(*) OVER w AS group_size,
       doc_id = min(doc_id) OVER w AS kept,
       text_sha256
FROM t WINDOW w AS (PARTITION BY text_sha256)
"""
