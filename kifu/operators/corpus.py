"""Corpus selection over a listing of raw files.

A listing has ``path, modification_time, length, content`` (the shape of
Spark's ``binaryFile`` source, with ``modificationTime`` renamed).  Roots
are searched recursively: a file belongs to a root when its path starts
with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kifu.functions import paths as P

DEFAULT_ROOTS = (P.KGS_ROOT, P.GOGOD_ROOT)


def sgf_file_scan(listing: DataFrame, roots=DEFAULT_ROOTS) -> DataFrame:
    """Every file ending in '.sgf' under a root: file_name, modification_time, length.

    Empty files are kept; no corpus rule is applied yet.
    """
    path = F.col("path")
    under = None
    for root in roots:
        cond = path.startswith(root)
        under = cond if under is None else (under | cond)
    return listing.where(under & path.endswith(P.RECORD_SUFFIX)).select(
        P.strip_scheme(path).alias("file_name"), "modification_time", "length"
    )


def containing_corpus(path: Column, kgs_root: str | None = P.KGS_ROOT, gogod_root: str | None = P.GOGOD_ROOT) -> Column:
    """The corpus whose folder a path lies under, or null.  A missing root holds nothing."""
    return F.coalesce(*[
        F.when(path.startswith(root), F.lit(name)) for name, root in (("KGS", kgs_root), ("GoGoD", gogod_root)) if root
    ], F.lit(None).cast("string"))


def accepting_corpus(path: Column, kgs_root: str | None = P.KGS_ROOT, gogod_root: str | None = P.GOGOD_ROOT) -> Column:
    """The corpus that a path lies under and whose rule keeps it, or null."""
    which = containing_corpus(path, kgs_root, gogod_root)
    return F.when(F.when(which == "KGS", P.kgs_rule(path)).otherwise(P.gogod_rule(path)), which)


def corpus_files(listing: DataFrame, kgs_root: str | None = P.KGS_ROOT,
                 gogod_root: str | None = P.GOGOD_ROOT, keep=("path",)) -> DataFrame:
    """Files each corpus accepts by its path rule, labelled, corpora united.

    KGS keeps paths with '-19-'; GoGoD drops paths with 'Non'; both need the
    '.sgf' suffix.  ``corpus`` is the root a file came from, ``dataset_name``
    follows the path ('KGS' anywhere in it).  A missing root is skipped.
    The roots are disjoint folders, so one filtering pass unites the corpora
    (and works the same on a stream).
    """
    if not (kgs_root or gogod_root):
        raise ValueError("at least one corpus root is needed")
    path = F.col("path")
    extra = [c for c in keep if c != "path"]
    return (
        listing.withColumn("corpus", accepting_corpus(path, kgs_root, gogod_root))
        .where(F.col("corpus").isNotNull())
        .select("path", "corpus", P.dataset_label(path).alias("dataset_name"), *extra)
    )
