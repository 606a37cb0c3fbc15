"""Downloaded zip archives: validity and expansion into member files.

Zip decoding is the one step Spark has no built-in for, so it runs in
Python with ``mapInPandas``: each task opens the archives of its partition
one at a time and emits one row per member, so work spreads across
archives and memory holds one archive at a time.  Everything around it
(names, paths, filters, joins) stays in the JVM.
"""

from __future__ import annotations

import io
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kifu.functions import paths as P

_BROKEN = (zipfile.BadZipFile, zlib.error, EOFError, ValueError, NotImplementedError, OSError, KeyError, RuntimeError)

MEMBERS = T.StructType([
    T.StructField("archive_path", T.StringType()),
    T.StructField("archive_time", T.TimestampType()),
    T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STATUS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("members", T.IntegerType()),
])


def _open_members(content: bytes):
    """All file members of a complete, valid zip, or None."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            infos = [i for i in zf.infolist() if not i.is_dir()]
            return [(i.filename, zf.read(i)) for i in infos]
    except _BROKEN:
        return None


def _expand_batches(batches):
    for pdf in batches:
        for path, when, content in zip(pdf["path"], pdf["modification_time"], pdf["content"]):
            members = _open_members(bytes(content)) if content is not None else None
            if not members:
                continue
            yield pd.DataFrame({
                "archive_path": [path] * len(members),
                "archive_time": [when] * len(members),
                "member": [m for m, _ in members],
                "length": [len(b) for _, b in members],
                "content": [b for _, b in members],
            })


def _status_batches(batches):
    for pdf in batches:
        valid, counts = [], []
        for content in pdf["content"]:
            members = _open_members(bytes(content)) if content is not None else None
            valid.append(members is not None)
            counts.append(len(members) if members is not None else None)
        yield pd.DataFrame({"path": pdf["path"], "valid": valid, "members": pd.array(counts, dtype="Int32")})


UNPACKED = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("archive_length", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("member", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])


def _unpack_batches(batches):
    for pdf in batches:
        for path, length, content in zip(pdf["path"], pdf["length"], pdf["content"]):
            members = _open_members(bytes(content)) if content is not None else None
            name = path.rpartition("/")[2]
            rows = [(name, length, True, m, len(b), b) for m, b in members or ()]
            yield pd.DataFrame(rows or [(name, length, members is not None, None, None, None)], columns=UNPACKED.names)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Every archive opened once: one row per file member, or a single row without one if it has none or isn't a valid zip."""
    return archives.select("path", "length", "content").mapInPandas(_unpack_batches, UNPACKED)


def archive_status(archives: DataFrame) -> DataFrame:
    """Per archive file: whether it is a complete, valid zip, and its file members."""
    return archives.select("path", "content").mapInPandas(_status_batches, STATUS)


def invalid_archives(archives: DataFrame) -> DataFrame:
    """Archive files that are not complete, valid zips, whatever their suffix."""
    status = archive_status(archives).where(~F.col("valid")).select("path")
    return archives.select("path", "length").join(status, "path", "inner").select(
        "path", P.last_segment(F.col("path")).alias("archive_name"), "length"
    )


def expand_archives(archives: DataFrame, kgs_root: str = P.KGS_ROOT, with_time: bool = False) -> DataFrame:
    """One row per file member of every valid zip, with the corpus path it gets.

    path = kgs_root + archive name without its last extension + '/' + member.
    Directory entries are skipped; members are neither filtered nor parsed.
    With ``with_time`` the archive's modification time is kept as
    ``modification_time``, so the result reads like a corpus listing.
    """
    members = archives.select("path", "modification_time", "content").mapInPandas(_expand_batches, MEMBERS)
    name = P.last_segment(F.col("archive_path"))
    extra = [F.col("archive_time").alias("modification_time")] if with_time else []
    return members.select(
        name.alias("archive_name"),
        "member",
        F.concat(F.lit(kgs_root), P.drop_extension(name), F.lit("/"), F.col("member")).alias("path"),
        "length",
        "content",
        *extra,
    )
