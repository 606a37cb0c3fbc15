"""Tables kept as numbered versions, so that jobs running at the same time lose nothing.

A version is a small file that names the folder of each part of the table. It is created
only if its number is still free. A job that finds its number taken reads the version
that got in first and applies its change to that one. Parts that a change doesn't touch
keep their folders, and older versions stay readable.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from kifu.session import local_path

#: Folder of the version files; Spark's readers pass over names that begin with an underscore.
VERSIONS = "_versions"
#: A table without parts is one of this name.
WHOLE = "all"


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def newest(spark: SparkSession, base: str) -> tuple[int, dict[str, str]]:
    """The number of the newest version and the folder of each part; 0 and none before the first."""
    fs, folder = _fs(spark, f"{base}/{VERSIONS}")
    if not fs.exists(folder):
        return 0, {}
    names = [s.getPath().getName() for s in fs.listStatus(folder)]
    number = max((int(n) for n in names if n.isdigit()), default=0)
    if not number:
        return 0, {}
    stream = fs.open(_fs(spark, f"{base}/{VERSIONS}/{number:012d}")[1])
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return number, json.loads(text)


def claim(spark: SparkSession, base: str, number: int, parts: dict[str, str]) -> bool:
    """Creates a version unless its number is taken; a reader sees all of its file or none."""
    target, draft = f"{base}/{VERSIONS}/{number:012d}", f"{base}/{VERSIONS}/.{uuid.uuid4().hex}"
    text = json.dumps(parts, sort_keys=True).encode()
    fs, path = _fs(spark, draft)
    fs.mkdirs(path.getParent())
    local = local_path(target)
    if local:
        # Linking fails if the name exists, which renaming a local file doesn't.
        with open(local_path(draft), "xb") as f:
            f.write(text)
        try:
            os.link(local_path(draft), local)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(local_path(draft))
    out = fs.create(path, False)
    out.write(text)
    out.close()
    jvm = spark.sparkContext._jvm
    kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(kind, 1)
    options[0] = kind.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(path, _fs(spark, target)[1], options)
        return True
    except Py4JJavaError as error:
        if "FileAlreadyExists" not in error.java_exception.getClass().getName():
            raise
        fs.delete(path, False)
        return False


def write_run(df: DataFrame, base: str, *partition_by: str) -> str:
    """Writes rows to a new folder of the table and returns it; no reader sees them until a version names it."""
    run = f"{base}/run={uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(run)
    return run


def update(spark: SparkSession, base: str, change: Callable[[dict[str, str]], dict[str, str]]) -> dict[str, str]:
    """Applies a change to the newest version, again if another job got in first.

    ``change`` gets the folders of all parts and returns those of the parts it has
    written anew. If it returns none, there is no new version.
    """
    while True:
        number, parts = newest(spark, base)
        changed = change(parts)
        if not changed:
            return parts
        if claim(spark, base, number + 1, parts | changed):
            return parts | changed
