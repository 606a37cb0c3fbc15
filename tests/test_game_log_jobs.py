import pytest

from kifu.plans import corpus_jobs as cj
from kifu.plans import corpus_sql as cj_sql
from kifu.plans import game_log_jobs as gl
from kifu.plans import game_log_sql as sql
from kifu.sources.baseline import BaselineError
from tests.duck import assert_same

CASES = [
    ("game_table_text", gl.game_table_text, sql.GAME_TABLE_TEXT),
    ("outcome_counts", gl.outcome_counts, sql.OUTCOME_COUNTS),
    ("baseline_lengths_read", gl.length_baseline, sql.LENGTH_BASELINE),
    ("baseline_shares_read", gl.share_baseline, sql.SHARE_BASELINE),
    ("report_text_roundtrip", gl.report_text_roundtrip, sql.LENGTH_STATS),
    ("hourly_partials", gl.hourly_partials, sql.HOURLY_PARTIALS),
    ("hourly_length_stats", gl.hourly_length_stats, sql.HOURLY_LENGTH_STATS),
    ("hourly_win_shares", gl.hourly_win_shares, sql.HOURLY_WIN_SHARES),
    ("hourly_outcome_counts", gl.hourly_outcome_counts, sql.HOURLY_OUTCOME_COUNTS),
    ("compare_lengths", gl.compare_lengths, sql.COMPARE_LENGTHS),
    ("compare_shares", gl.compare_shares, sql.COMPARE_SHARES),
    ("forecast_mean", gl.forecast_mean, sql.FORECAST_MEAN),
    ("forecast_shares", gl.forecast_shares, sql.FORECAST_SHARES),
    ("report_lines", gl.report_lines, sql.REPORT_LINES),
    ("game_log_rejects", gl.game_log_rejects, sql.GAME_LOG_REJECTS),
    ("game_log_load", gl.game_log_load, sql.GAME_LOG_LOAD),
    ("sgf_file_scan", cj.sgf_file_scan, cj_sql.SGF_FILE_SCAN),
    ("corpus_path_filter", cj.corpus_path_filter, cj_sql.CORPUS_PATH_FILTER),
]
ORDERED = [
    ("length_stats", gl.length_stats, sql.LENGTH_STATS),
    ("win_shares", gl.win_shares, sql.WIN_SHARES),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, reference):
    tables = f"{data_dir}/{scale}"
    assert_same(job(spark, tables), reference, tables)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,reference", ORDERED, ids=[c[0] for c in ORDERED])
def test_sorted_reports(spark, data_dir, scale, name, job, reference):
    tables = f"{data_dir}/{scale}"
    assert_same(job(spark, tables), reference, tables, ordered=True)


def test_hourly_counts_sum_to_batch_count(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    hourly = {(r.dataset_name): 0 for r in gl.length_stats(spark, tables).collect()}
    for r in gl.hourly_partials(spark, tables).collect():
        hourly[r.dataset_name] += r.n
    counts = {r.dataset_name: r.value for r in gl.length_stats(spark, tables).collect() if r.stat == "count"}
    assert hourly == counts


def test_last_forecast_equals_batch_mean(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    means = {r.dataset_name: r.value for r in gl.length_stats(spark, tables).collect() if r.stat == "mean"}
    last = {}
    for r in gl.forecast_mean(spark, tables).orderBy("forecast_start").collect():
        last[r.dataset_name] = r.predicted_mean
    assert last == {k: means[k] for k in last}
    assert set(last) == {"KGS", "GoGoD"}


def _lines(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def test_baseline_rejects_bad_input(spark):
    from kifu.sources import baseline as B

    # Made-up report lines for the test.
    with pytest.raises(BaselineError):
        B.parse_length_baseline(_lines(spark, []))
    with pytest.raises(BaselineError):
        B.parse_length_baseline(_lines(spark, ["", "  \r"]))
    with pytest.raises(BaselineError):
        B.parse_length_baseline(_lines(spark, ["(KGS,count,1)", "(KGS,count,2)"]))
    with pytest.raises(BaselineError):
        B.parse_length_baseline(_lines(spark, ["(KGS,count,1.5)"]))
    with pytest.raises(BaselineError):
        B.parse_share_baseline(_lines(spark, ["(KGS,black)"]))
    ok = B.parse_share_baseline(_lines(spark, [" (KGS,none,1.0E-4)\r", "(GoGoD ,black,0.5)"])).collect()
    assert {(r.dataset_name, r.winner) for r in ok} == {("KGS", "none"), ("GoGoD ", "black")}
