"""Raw SGF files into game records, and the files that cannot be read.

One projection per file, all in the JVM: decode the bytes as ISO-8859-1,
strip a byte-order mark and leading blanks, tokenise, count main-line moves
and read the first result.  Unparsable files are set aside with a reason
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kifu.functions import paths as P
from kifu.functions import sgf


def parse_files(files: DataFrame, *keep: str) -> DataFrame:
    """Per file: path, length, reason (null when parsable), game_length, winner, event_time."""
    text = sgf.record_text(F.col("content"))
    decoded = files.select("path", "length", "modification_time", *keep, text.alias("_text"))
    tokens = decoded.select(
        "path", "length", "modification_time", *keep,
        sgf.unparsable_reason(F.col("_text")).alias("reason"),
        sgf.token_names(F.col("_text")).alias("_names"),
        sgf.token_first_chars(F.col("_text")).alias("_firsts"),
    )
    main = sgf.main_line(F.col("_names"))
    return tokens.select(
        "path", "length", *keep, "reason",
        sgf.move_count(main).alias("game_length"),
        sgf.result_winner(main, F.col("_firsts")).alias("winner"),
        F.date_trunc("second", "modification_time").alias("event_time"),
    )


def games_from_parsed(parsed: DataFrame) -> DataFrame:
    """Game records of the parsable files."""
    path = F.col("path")
    return parsed.where(F.col("reason").isNull()).select(
        P.strip_scheme(path).alias("file_name"),
        P.dataset_label(path).alias("dataset_name"),
        "game_length", "winner", "event_time",
    )


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "length", "reason")


def extract_games(files: DataFrame) -> DataFrame:
    """One game record per parsable file."""
    return games_from_parsed(parse_files(files))


def unparsable_records(files: DataFrame) -> DataFrame:
    """Files that are not a readable SGF game tree, with the reason."""
    return rejects_from_parsed(parse_files(files))
