"""Player records, the merged game table and judged forecasts, beside plain Python or SQL."""

import datetime as dt

from kifu.operators import forecast
from kifu.operators.players import player_records
from kifu.plans import corpus_jobs, game_log_jobs, game_log_sql
from tests.duck import assert_same


def test_player_records(spark):
    # Games made up for the test.
    games = [
        "(;PB[Ann]PW[Bo\\]b]RE[B+R];B[aa])".encode(),
        "(;PB[Ann]PW[Ann]RE[W+1];PB[Late])".encode(),
        "(;C[PB[x\\]]PB[]PW[José]RE[0];B[aa](;W[bb])(;PB[Branch]))".encode(),
        "(;PW[José][second]RE[w+2];B[aa])".encode("latin-1"),
        b"(;PB[Broken]",
        b"",
    ]
    files = spark.createDataFrame([("KGS", g) for g in games], "dataset_name string, content binary")
    found = {tuple(r)[1:] for r in player_records(files).collect()}
    assert found == {("Ann", 3, 2, 1, 0), ("Bo]b", 1, 0, 1, 0), ("José", 2, 1, 0, 1)}


def test_every_named_side_counts_once(spark, data_dir):
    rows = corpus_jobs.player_records(spark, f"{data_dir}/sf0.001").collect()
    assert rows and all(r["games"] == r["wins"] + r["losses"] + r["undecided"] and r["player"] for r in rows)
    assert len({(r["dataset_name"], r["player"]) for r in rows}) == len(rows)


def test_merged_table_matches_sql(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert_same(game_log_jobs.merge_game_log(spark, tables), game_log_sql.CURRENT_GAMES, tables)


def test_merging_in_parts_and_again_changes_nothing(spark, tmp_path):
    at = dt.datetime(2019, 11, 5)
    log = [
        ("a", "KGS", 10, "black", at, at), ("a", "GoGoD", 12, None, at, at + dt.timedelta(hours=1)),
        ("a", "KGS", -1, "white", at, at + dt.timedelta(hours=2)), ("b", "", 5, "white", at, at), ("b", "", 7, "white", at, at),
    ]
    schema = "file_name string, dataset_name string, game_length int, winner string, event_time timestamp, received_at timestamp"
    parts = [log[1:4], log[:1] + log[4:], log]
    for i, rows in enumerate(parts):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{i}/game_log.parquet")
    for i, _ in enumerate(parts):
        table = game_log_jobs.merge_game_log(spark, f"{tmp_path}/{i}", table_dir=f"{tmp_path}/table")
    found = {(r["file_name"], r["dataset_name"], r["game_length"], r["winner"]) for r in table.collect()}
    assert found == {("a", "GoGoD", 12, "none"), ("b", "", 7, "white")}


def test_judged_forecasts(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    assert_same(game_log_jobs.forecast_backtest(spark, tables), game_log_sql.FORECAST_BACKTEST, tables)


def test_hours_without_games_judge_nothing(spark):
    hour = lambda h: dt.datetime(2019, 11, 5, h)
    rows = [(hour(h), hour(h + 1), "KGS", n, total, 0, 9, black, n - black, 0) for h, n, total, black in [(1, 2, 21, 1), (2, 1, 30, 1), (4, 1, 5, 0)]]
    partials = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, dataset_name string, n long, length_sum long, "
                                     "length_min long, length_max long, black long, white long, none long")
    found = {(r["forecast_start"], r["stat"]): (r["predicted"], r["observed"], r["error"]) for r in forecast.judged_forecasts(partials).collect()}
    assert found == {(hour(2), "mean"): (10, 30, 20), (hour(2), "black"): (0.5, 1, 0.5), (hour(2), "white"): (0.5, 0, 0.5), (hour(2), "none"): (0, 0, 0)}
