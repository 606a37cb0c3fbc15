"""Intake of raw files and game records from landing folders built by the test."""

import datetime as dt
import os
import tempfile

from kifu import schema as S
from kifu.streaming import jobs

KGS, GOGOD = "file:/srv/go/data/KGS/", "file:/srv/go/data/GoGoD/"
START = dt.datetime(2019, 11, 1)


def _land(spark, folder, schema, rows):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _file(path, minute, content):
    return path, START + dt.timedelta(minutes=minute), len(content), bytearray(content)


def test_every_file_ends_in_one_place_across_a_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    # Made-up records, some of them deliberately broken.
    _land(spark, landing, S.FILES, [
        _file(KGS + "KGS-2019_11-19-1-/a.sgf", 5, b"(;RE[B+R];B[aa];W[bb])"),
        _file(KGS + "KGS-2019_11-13-1-/small.sgf", 6, b"(;B[aa])"),
        _file(KGS + "KGS-2019_11-19-1-/open.sgf", 7, b"(;B[aa"),
        _file("file:/srv/go/data/other/x.sgf", 8, b"(;B[aa])"),
    ])
    first = jobs.file_intake(spark, landing, work, state_partitions=2)
    assert first.hourly_account().collect() == []
    _land(spark, landing, S.FILES, [
        _file(GOGOD + "KGS-guests/b.sgf", 50, b"(;RE[W+1];B[aa])"),
        _file(GOGOD + "Non19x19/c.sgf", 70, b""),
        _file(GOGOD + "2019/empty.sgf", 71, b""),
    ])
    intake = jobs.file_intake(spark, landing, work, state_partitions=2)
    for _ in range(2):
        account = {(r.window_start.hour, r.corpus): (r.files, r.skipped, r.quarantined, r.games)
                   for r in intake.hourly_account(finish=True).collect()}
        assert account == {(0, "KGS"): (3, 1, 1, 1), (0, "GoGoD"): (1, 0, 0, 1), (1, "GoGoD"): (2, 1, 1, 0)}
        assert sorted((r.file_name, r.dataset_name, r.game_length, r.winner) for r in intake.games().collect()) == [
            ("/srv/go/data/GoGoD/KGS-guests/b.sgf", "KGS", 1, "white"),
            ("/srv/go/data/KGS/KGS-2019_11-19-1-/a.sgf", "KGS", 2, "black"),
        ]
        assert sorted((r.path, r.reason) for r in intake.quarantine().collect()) == [
            (GOGOD + "2019/empty.sgf", "empty"), (KGS + "KGS-2019_11-19-1-/open.sgf", "open_value"),
        ]


def test_game_records_and_their_quarantine_come_from_one_reading(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, work = os.path.join(base, "landing"), os.path.join(base, "work")
    # Made-up deliveries: two valid ones, one of them without a dataset name, and two invalid ones.
    rows = [("/a", "KGS ", 10, "black", START, START), ("/b", "", 0, None, START, START),
            ("/c", None, 10, "white", START, START), ("/d", "KGS", -1, "odd", START, START)]
    _land(spark, landing, S.GAME_LOG, rows)
    jobs.load_game_log_stream(spark, landing, work)
    intake = jobs.load_game_log_stream(spark, landing, work)
    assert sorted(tuple(r)[:4] for r in intake.games().collect()) == [("/a", "KGS ", 10, "black"), ("/b", "", 0, "none")]
    assert sorted(tuple(r) for r in intake.quarantine().collect()) == [
        (*rows[2], "null_dataset"), (*rows[3], "negative_length"),
    ]
