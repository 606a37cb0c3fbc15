"""Streaming jobs on small landing folders built by the test.

The landing files are written one per micro-batch with increasing
modification times, so the file source replays them in order.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from kifu.streaming import jobs as J
from kifu.streaming.open_hours import open_hours

H0 = dt.datetime(2019, 11, 1)


def _at(h, m, s=0):
    return H0 + dt.timedelta(hours=h, minutes=m, seconds=s)


def _landing(batches):
    """Write each batch of (event_time, game_length) rows as its own file."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        table = pa.table({
            "file_name": pa.array([f"/x/{i}-{j}.sgf" for j in range(len(rows))], pa.string()),
            "dataset_name": pa.array(["KGS"] * len(rows), pa.string()),
            "game_length": pa.array([g for _, g in rows], pa.int32()),
            "winner": pa.array(["black"] * len(rows), pa.string()),
            "event_time": pa.array([t for t, _ in rows], pa.timestamp("us", tz="UTC")),
            "received_at": pa.array([t for t, _ in rows], pa.timestamp("us", tz="UTC")),
        })
        path = os.path.join(landing, f"{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return landing, os.path.join(folder, "work")


# Disorder within the delay, a row behind the watermark whose hour is still
# open, and a row for a closed hour (dropped).
DISORDER = [
    [(_at(0, 10), 100), (_at(0, 59, 59), 101)],
    [(_at(1, 0), 200), (_at(1, 0, 30), 201)],
    [(_at(0, 30), 50)],
    [(_at(1, 30), 300)],
    [(_at(1, 31), 301)],
    [(_at(0, 20), 999), (_at(1, 5), 10)],
    [(_at(2, 10), 7)],
]


def _stats(df):
    return {(r.window_start.hour, r.stat): r.value for r in df.collect()}


def test_disorder_late_rows_and_flush(spark):
    landing, work = _landing(DISORDER)
    pipe = J.game_log_pipeline(spark, landing, work_dir=work, state_partitions=2)
    stats = _stats(pipe.length_analysis(finish=True))
    assert (stats[(0, "count")], stats[(0, "mean")]) == (3, 83)
    assert (stats[(1, "count")], stats[(1, "mean")]) == (5, 202)
    assert (stats[(2, "count")], stats[(2, "mean")]) == (1, 7)
    late = J.late_rows(pipe).collect()
    assert [(r.window_start.hour, r.dropped, r.counted) for r in late] == [(0, 1, 3)]
    forecasts = sorted((r.forecast_start.hour, r.predicted_mean) for r in pipe.mean_forecast(finish=True).collect())
    assert forecasts == [(1, 83), (2, 157), (3, 141)]


def test_row_for_an_hour_closed_by_the_previous_batch_is_dropped(spark):
    # Without a spacer batch, the row for hour 0 arrives in the batch right
    # after the one that moved the watermark past 01:00.
    batches = [b for i, b in enumerate(DISORDER) if i != 4]
    landing, work = _landing(batches)
    pipe = J.game_log_pipeline(spark, landing, work_dir=work, state_partitions=2)
    stats = _stats(pipe.length_analysis(finish=True))
    assert stats[(0, "count")] == 3
    assert stats[(1, "count")] == 4


def test_restart_continues_without_repeats(spark):
    landing, work = _landing(DISORDER[:3])
    pipe = J.game_log_pipeline(spark, landing, work_dir=work, state_partitions=2)
    first = pipe.length_analysis(finish=False).collect()
    assert first == []  # no hour has closed yet
    rest, _ = _landing(DISORDER[3:])
    for i, name in enumerate(sorted(os.listdir(rest))):
        target = os.path.join(landing, f"{i + 3:04d}.parquet")
        os.link(os.path.join(rest, name), target)
        os.utime(target, (1_600_000_003 + i, 1_600_000_003 + i))
    stats = _stats(pipe.length_analysis(finish=True))
    assert (stats[(0, "count")], stats[(1, "count")], stats[(2, "count")]) == (3, 5, 1)


def test_open_hours_take_later_rows_and_each_baseline_gives_its_own_rows(spark):
    landing, work = _landing(DISORDER[:2])
    pipe = J.game_log_pipeline(spark, landing, work_dir=work, state_partitions=2)
    assert pipe.length_analysis().collect() == []
    rest, _ = _landing([[(_at(1, 40), 7)], [(_at(2, 30), 8)], [(_at(2, 31), 8)]])
    for i, name in enumerate(sorted(os.listdir(rest))):
        target = os.path.join(landing, f"{i + 2:04d}.parquet")
        os.link(os.path.join(rest, name), target)
        os.utime(target, (1_600_000_002 + i, 1_600_000_002 + i))
    stats = _stats(pipe.length_analysis())
    assert (stats[(0, "count")], stats[(1, "count")]) == (2, 3)
    for value in (10, 99):
        baseline = spark.createDataFrame([("KGS", "count", value)], "dataset_name string, stat string, value bigint")
        assert {r.batch_value for r in pipe.length_comparison(baseline).collect()} == {value}


def _landing_two(batches):
    """Each batch: list of (dataset, event_time) rows, one file per batch."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        table = pa.table({
            "file_name": pa.array([f"/x/{i}-{j}.sgf" for j in range(len(rows))], pa.string()),
            "dataset_name": pa.array([d for d, _ in rows], pa.string()),
            "game_length": pa.array([10] * len(rows), pa.int32()),
            "winner": pa.array(["white"] * len(rows), pa.string()),
            "event_time": pa.array([t for _, t in rows], pa.timestamp("us", tz="UTC")),
            "received_at": pa.array([t for _, t in rows], pa.timestamp("us", tz="UTC")),
        })
        path = os.path.join(landing, f"{i:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return landing, os.path.join(folder, "work")


def test_united_corpora_follow_the_slower_watermark(spark):
    batches = [
        [("KGS", _at(0, 10)), ("GoGoD", _at(0, 10))],
        [("KGS", _at(3, 0)), ("GoGoD", _at(0, 20))],
        [("KGS", _at(0, 30))],  # behind KGS's own watermark, not the united one
        [("GoGoD", _at(3, 30))],
        [("GoGoD", _at(3, 40))],
        [("KGS", _at(0, 40))],  # now both watermarks are past hour 0: dropped
    ]
    landing, work = _landing_two(batches)
    got = {(r.dataset_name, r.window_start.hour): r.n
           for r in J.union_corpora_counts(spark, landing, work_dir=work, state_partitions=2, finish=True).collect()}
    assert got == {("KGS", 0): 2, ("GoGoD", 0): 2, ("KGS", 3): 1, ("GoGoD", 3): 2}


def test_open_hours_are_read_while_the_stream_goes_on(spark):
    landing, work = _landing(DISORDER)
    pipe = J.game_log_pipeline(spark, landing, work_dir=work, state_partitions=2)
    pipe.run_partials()
    got = {(r.batch_id, r.window_start.hour): (r.n, r.length_min, r.length_max, r.mean, r.black, r.white, r.none)
           for r in open_hours(pipe, history=True).collect() if r.batch_id < len(DISORDER)}
    counts = {key: value[0] for key, value in got.items()}
    assert counts == {(0, 0): 2, (1, 0): 2, (1, 1): 2, (2, 0): 3, (2, 1): 2, (3, 1): 3, (4, 1): 4, (5, 1): 5, (6, 2): 1}
    assert got[(5, 1)] == (5, 10, 301, 202, 5, 0, 0)
    assert [(r.window_start.hour, r.n) for r in open_hours(pipe).collect()] == [(2, 1)]
    stats = _stats(pipe.length_analysis(finish=True))
    assert (stats[(1, "count")], stats[(2, "count")]) == (5, 1)
    assert open_hours(pipe).collect() == []
