"""What every player won and lost, from raw SGF files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kifu.functions import sgf


def player_records(files: DataFrame) -> DataFrame:
    """Games, wins, losses and undecided games per dataset and player, both colours together.

    ``files`` has dataset_name and content. Unparsable files are left out; a side
    without a name counts for nobody. Each task first counts for itself, so a
    player of very many games costs one row per task.
    """
    text = files.select("dataset_name", "content", sgf.record_text(F.col("content")).alias("text"))
    tokens = text.where(sgf.unparsable_reason(F.col("text")).isNull()).select(
        "dataset_name", "content",
        sgf.main_line(sgf.token_names(F.col("text"))).alias("main"), sgf.token_values(F.col("text")).alias("values"),
    )
    main, values = F.col("main"), F.col("values")
    black, white = (sgf.own_charset(sgf.main_value(main, values, p), F.col("content")) for p in ("PB", "PW"))
    games = tokens.select("dataset_name", sgf.result_winner(main, values).alias("winner"), black.alias("black"), white.alias("white"))
    sides = games.select("dataset_name", "winner", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(side).alias("player")) for side in ("black", "white")
    ])))
    undecided = F.col("winner") == "none"
    return sides.where("player <> ''").groupBy("dataset_name", "player").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("winner") == F.col("side")).alias("wins"),
        F.count_if(~undecided & (F.col("winner") != F.col("side"))).alias("losses"),
        F.count_if(undecided).alias("undecided"),
    )
