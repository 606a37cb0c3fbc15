"""Folders of named files on storage: writing, listing and reading them.

Spark writes tables, not files of given names; its readers pass over empty files, list
folders in the driver and put only a few dozen small files into a task. Here all steps
run in Python inside the tasks, one file at a time, on any storage that Arrow's file
systems reach, so a corpus of millions of small files takes thousands of files a task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as storage
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.session import fresh_work_path, local_path

ENTRIES = "path string, is_folder boolean, modification_time timestamp, length long"
#: Files and bytes that one task reads, roughly, and bytes of content that it holds at once.
TASK_FILES, TASK_BYTES, HELD_BYTES = 5_000, 128 << 20, 16 << 20


def _open(folder: str) -> tuple[storage.FileSystem, str]:
    fs, base = storage.FileSystem.from_uri(local_path(folder) or folder)
    return fs, base.rstrip("/")


def _saved(df: DataFrame, name: str) -> DataFrame:
    path = fresh_work_path(df.sparkSession, "folders", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_files(files: DataFrame, folder: str) -> DataFrame:
    """Writes each row's ``content`` under the folder at its relative ``path``; returns all other columns.

    A file that lies there already stays as it is. Files appear whole or not at all, so a
    task that is repeated, or another job writing the same files, does no harm. A row
    with a null path writes nothing; null content gives an empty file. A path that leads
    out of the folder fails the job.
    """
    kept = [c for c in files.columns if c != "content"]
    at = kept.index("path")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open(folder)
        made: set[str] = set()
        for batch in batches:
            for path, content in zip(batch.column(at), batch.column(len(kept))):
                if not path.is_valid:
                    continue
                name = path.as_py()
                if ".." in name.split("/") or name.startswith("/"):
                    raise ValueError(f"{name!r} leads out of the folder")
                target = f"{base}/{name}"
                if fs.get_file_info(target).type != storage.FileType.NotFound:
                    continue
                parent = target.rpartition("/")[0]
                if parent not in made:
                    fs.create_dir(parent, recursive=True)
                    made.add(parent)
                draft = f"{parent}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(draft) as out:
                    if content.is_valid:
                        out.write(content.as_buffer())
                fs.move(draft, target)
            yield batch.select(range(len(kept)))

    return _saved(files.select(*kept, "content").mapInArrow(run, files.select(*kept).schema), "written")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modification_time, length) of every file below the folder, empty ones too; paths are relative to it.

    Tasks list the subfolders of one level at a time. Names that begin with a dot or an
    underscore are hidden, as Spark's readers have it. A missing folder has no files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open(folder)
        for batch in batches:
            for parent in batch.column(0).to_pylist():
                found = fs.get_file_info(storage.FileSelector(f"{base}/{parent}".rstrip("/"), allow_not_found=True))
                found = [i for i in found if not i.base_name.startswith((".", "_"))]
                folders = [i.type == storage.FileType.Directory for i in found]
                yield pa.RecordBatch.from_arrays([
                    pa.array([f"{parent}/{i.base_name}".lstrip("/") for i in found], pa.string()),
                    pa.array(folders, pa.bool_()),
                    pa.array([i.mtime for i in found], pa.timestamp("us", "UTC")),
                    pa.array([None if f else i.size for f, i in zip(folders, found)], pa.int64()),
                ], names=["path", "is_folder", "modification_time", "length"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    level = _saved(spark.createDataFrame([("",)], "path string").mapInArrow(run, ENTRIES), "listing")
    files = level.where("not is_folder")
    while not level.where("is_folder").isEmpty():
        level = _saved(level.where("is_folder").select("path").repartition(tasks).mapInArrow(run, ENTRIES), "listing")
        files = files.unionByName(level.where("not is_folder"))
    return files.drop("is_folder")


def read_files(spark: SparkSession, folder: str, named_root: str | None = None) -> DataFrame:
    """Every file below the folder with its content, empty ones too, as a listing of raw files.

    Paths begin with ``named_root`` where given, so that rules on whole paths judge the
    files by the place they are known under, wherever the folder lies.
    """
    if named_root is None:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        named_root = fs.makeQualified(path).toString().rstrip("/") + "/"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open(folder)
        for batch in batches:
            contents, held = [], 0
            for row, path in enumerate(batch.column(0).to_pylist(), 1):
                with fs.open_input_stream(f"{base}/{path}") as file:
                    contents.append(file.read())
                held += len(contents[-1])
                if held >= HELD_BYTES or row == batch.num_rows:
                    part = batch.slice(row - len(contents), len(contents))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())], names=[*batch.schema.names, "content"])
                    contents, held = [], 0

    listed = list_files(spark, folder)
    files, size = listed.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    tasks = max(min(files, spark.sparkContext.defaultParallelism), files // TASK_FILES, size // TASK_BYTES, 1)
    read = listed.repartition(tasks).mapInArrow(run, "path string, modification_time timestamp, length long, content binary")
    return read.withColumn("path", F.concat(F.lit(named_root), "path"))
