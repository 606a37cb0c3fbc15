"""Closing every open hour when a finite input ends.

Spark's event-time windows close only when the watermark passes them, and
the watermark only moves with new data, so the last hours of a finite
replay would never be emitted.  A stream built with ``with_end_of_input``
is united with a small *control* stream; ``signal_end_of_input`` drops one
marker row, dated far in the future, into the control folder.  Once the
marker is read the watermark passes every real hour, and Spark emits them
all, once.  The marker's own hour never closes, so it never appears in
any output.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Event time of the end-of-input marker: later than any real record.
END_OF_INPUT = _dt.datetime(2200, 1, 1)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def ensure_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def has_data_files(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(
        not s.getPath().getName().startswith(("_", ".")) and s.isFile() for s in fs.listStatus(p)
    )


def control_stream(spark: SparkSession, control_dir: str, schema: T.StructType) -> DataFrame:
    ensure_folder(spark, control_dir)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(control_dir)


def _nullable(stream: DataFrame) -> DataFrame:
    """The stream with every string column nullable.

    Spark replaces a source without new data in a micro-batch by an empty
    relation, so a union's nullability can change from batch to batch, and a
    stateful step keyed on it would see two key schemas.  ``nullif`` with a
    character that never starts a name keeps the values and makes the column
    nullable in every batch.
    """
    cols = [
        F.nullif(F.col(f.name), F.lit("\u0000")).alias(f.name)
        if isinstance(f.dataType, T.StringType) and not f.nullable else F.col(f.name)
        for f in stream.schema.fields
    ]
    return stream.select(*cols)


def with_end_of_input(stream: DataFrame, control_dir: str) -> DataFrame:
    """The stream united with its control stream of end-of-input markers."""
    data = _nullable(stream)
    return data.unionByName(control_stream(stream.sparkSession, control_dir, data.schema))


def signal_end_of_input(spark: SparkSession, control_dir: str, schema: T.StructType | str,
                        time_col: str = "event_time") -> None:
    """Write the end-of-input marker (all columns null but the event time).

    The marker is written twice, as two files read in two micro-batches: the
    first moves the watermark, the second evicts the hours it closed even
    where Spark's empty micro-batches are switched off.
    """
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    row = tuple(END_OF_INPUT if f.name == time_col else None for f in schema.fields)
    for _ in range(2):
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(control_dir)


def run_to_end(spark: SparkSession, run: Callable[[], None], controls: list[str], schema: T.StructType | str, finish: bool) -> None:
    """Run a query on what has arrived; with ``finish`` also declare its input ended and close every hour."""
    run()
    waiting = [c for c in controls if not has_data_files(spark, c)] if finish else []
    for control in waiting:
        signal_end_of_input(spark, control, schema)
    if waiting:
        run()
