"""How often each opening was played, and who won, from raw SGF files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kifu.functions import sgf

#: Moves of the longest opening.
LONGEST = 10
#: Lines of the board in both directions, as SGF names them.
LINES = "abcdefghijklmnopqrs"


def _moves(main: Column, values: Column) -> Column:
    """The first main-line moves up to the first that is no point, joined by spaces.

    Colours are 1 and 2, columns small letters and rows capitals, so that each can be
    translated by itself; a pass is '--'.
    """
    named = F.arrays_zip(main.alias("name"), F.slice(values, F.lit(1), F.size(main)).alias("value"))
    first = F.slice(F.filter(named, lambda t: t["name"].isin("B", "W")), 1, LONGEST)

    def move(t: Column) -> Column:
        point = F.regexp_replace(t["value"], r"\\?\s|\\(\S)", "$1")
        written = (
            F.when(point.rlike("^[a-s]{2}$"), F.concat(F.substring(point, 1, 1), F.upper(F.substring(point, 2, 1))))
            .when(point.isin("", "tt"), "--").otherwise("?")
        )
        return F.concat(F.translate(t["name"], "BW", "12"), written)

    return F.rtrim(F.regexp_extract(F.array_join(F.transform(first, move), " "), "^(?:[12](?:--|[a-s][A-S])(?: |$))*", 0))


def _least_form(*lines: Column) -> Column:
    """The first of the forms that mirroring gives the moves, as in 'Bpd Wdp'; ``lines`` are the moves with and without x and y swapped."""
    ways = (LINES, LINES[::-1])
    return F.least(*[F.translate(line, LINES + LINES.upper() + "12", x + y + "BW") for line in lines for x in ways for y in ways])


def opening_book(files: DataFrame) -> DataFrame:
    """Games and winners per dataset and opening of one to ten moves.

    ``files`` has dataset_name and content. Unparsable files, handicap and set-up
    games, and boards other than 19 by 19 are left out. Openings that turning or
    mirroring the board makes equal are one, written in the first of their forms.
    All moves take three characters, so the first form of a game's ten moves also
    begins with the first form of each shorter opening. Each task first counts for
    itself, so an opening that most games share costs one row per task.
    """
    text = files.select("dataset_name", sgf.record_text(F.col("content")).alias("text"))
    tokens = text.where(sgf.unparsable_reason(F.col("text")).isNull()).select(
        "dataset_name", sgf.main_line(sgf.token_names(F.col("text"))).alias("main"), sgf.token_values(F.col("text")).alias("values")
    )
    main, values = F.col("main"), F.col("values")
    size = F.regexp_replace(F.coalesce(sgf.main_value(main, values, "SZ"), F.lit("19")), r"\s+", "")
    even = (size == "19") & ~F.arrays_overlap(main, F.array(*map(F.lit, ("AB", "AW", "AE"))))
    # Games that do not count get no moves instead of a filter, which Spark would push below the tokens and so read each file again.
    games = tokens.select("dataset_name", sgf.result_winner(main, values).alias("winner"), F.when(even, _moves(main, values)).alias("line"))
    games = games.select("dataset_name", "winner", "line", F.regexp_replace("line", "([a-s])([A-S])", "$2$1").alias("swapped"))
    games = games.select("dataset_name", "winner", _least_form(F.col("line"), F.col("swapped")).alias("line"))
    lengths = F.slice(F.array(*map(F.lit, range(1, LONGEST + 1))), F.lit(1), ((F.length("line") + 1) / 4).cast("int"))
    openings = games.select("dataset_name", "winner", "line", F.explode(lengths).alias("moves"))
    return openings.groupBy("dataset_name", F.expr("substring(line, 1, 4 * moves - 1)").alias("opening"), "moves").agg(
        F.count(F.lit(1)).alias("games"), *(F.count_if(F.col("winner") == w).alias(w) for w in ("black", "white", "none"))
    )
