"""Physical plans of the batch jobs: scans, pushdown, joins and where Python runs."""

import re

import pytest

from kifu.operators import extract
from kifu.plans import corpus_jobs as cj
from kifu.plans import game_log_jobs as gl


def _plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", [gl.length_stats, gl.win_shares, gl.hourly_partials, gl.forecast_mean])
def test_one_pruned_scan_with_pushed_filters(spark, data_dir, capsys, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"), capsys)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "GreaterThanOrEqual(game_length,0)" in plan
    assert "received_at" not in plan.split("ReadSchema:")[1].splitlines()[0]
    assert "Python" not in plan and "Pandas" not in plan


def test_extraction_stays_in_the_jvm(spark, data_dir, capsys):
    plan = _plan(extract.extract_games(cj.read_listing(spark, f"{data_dir}/sf0.001")), capsys)
    assert "Python" not in plan and "Pandas" not in plan
    assert "length:" not in plan.split("ReadSchema:")[1].splitlines()[0]


def test_baseline_is_the_broadcast_side(spark, data_dir, capsys):
    plan = _plan(gl.compare_lengths(spark, f"{data_dir}/sf0.001"), capsys)
    assert "BroadcastHashJoin" in plan and "BuildRight" in plan
    assert "SortMergeJoin" not in plan


def test_sampling_reads_file_bytes_once_and_never_shuffles_them(spark, data_dir, capsys):
    nodes = _plan(cj.kept_files(cj.read_listing(spark, f"{data_dir}/sf0.001"), 0.5), capsys).split("\n\n")
    reads = [n for n in nodes if "Scan parquet" in n and "content:" in n]
    shuffles = [n for n in nodes if ") Exchange" in n.split("\n")[0]]
    assert len(reads) == 1 and shuffles
    assert not any("content#" in n for n in shuffles)
