"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from kifu.session import fresh_work_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of a tables folder."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once under the shared checkpoint folder and read back.

    Later steps read the files, so they neither repeat the work nor depend on
    executors that may be lost.
    """
    path = fresh_work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(id_col: str | Column, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo ``folds`` (0 is held out)."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def map_column(
    df: DataFrame, col: str, make: Callable[[], Callable[[pa.Array], dict]], keep: list[str], added: str
) -> DataFrame:
    """Adds columns that a function makes from one column of each Arrow batch.

    ``make`` runs once in each task and returns the function, which turns the Arrow
    array into a dict of equally long lists or Arrow arrays. ``keep`` names the
    columns that pass through; ``added`` describes the new ones.
    """
    more = _parse_datatype_string(added)
    types = [(f.name, f.type) for f in to_arrow_schema(more)]
    names = [*keep, *(n for n, _ in types)]
    columns = df.select(*keep, *([] if col in keep else [col]))
    at = keep.index(col) if col in keep else len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fn = make()
        for batch in batches:
            made = fn(batch.column(at))
            new = [made[n] if isinstance(made[n], pa.Array) else pa.array(made[n], t) for n, t in types]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *new], names=names)

    schema = StructType([*df.select(*keep).schema.fields, *more.fields])
    return columns.mapInArrow(run, schema)


def map_texts(
    df: DataFrame, text_col: str, make: Callable[[], Callable[[list], dict]], keep: list[str], added: str
) -> DataFrame:
    """:func:`map_column` for a function of a list of texts, in which null ones are ""."""

    def make_for_column():
        fn = make()
        return lambda column: fn([t or "" for t in column.to_pylist()])

    return map_column(df, text_col, make_for_column, keep, added)
