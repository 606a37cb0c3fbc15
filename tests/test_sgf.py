import pytest
from pyspark.sql import functions as F

from kifu.operators import extract
from kifu.plans import corpus_jobs
from tests import plain_sgf as R

# Small records written for the test, with the move count and winner the
# extraction must find (None for the reason of an unparsable one).
CASES = [
    ("(;GM[1]RE[B+R];B[pd];W[dp];B[])", 3, "black"),
    ("(;RE[w+0.5]AB[dd][pp]PB[x]PW[y];W[qd]BL[3];B[dc])", 2, "white"),
    ("(;C[a \\] ;B[aa\\] RE[W+1\\] :)]RE[Void];B[aa])", 1, "none"),
    ("(;RE[B+1];B[aa](;W[bb];B[cc](;W[dd])(;W[ee]))(;W[ff];B[gg]))", 4, "black"),
    ("(;SZ[19])", 0, "none"),
    ("(;RE[];B[aa])", 1, "none"),
    ("(;RE[0];C[x]B[aa]\n;W [tt])", 2, "none"),
    ("(;C[" + "ab\\]" * 30000 + "]RE[W+T];B[aa])", 1, "white"),
    ("ï»¿\n  (;RE[ b+1];B[aa])", 1, "none"),
    ("(;B[aa])(;W[bb];B[cc])", 1, "none"),
]
BAD = [
    ("", "empty"), ("  \r\n", "empty"), ("hello", "no_game"), ("( x;B[aa])", "no_game"),
    ("(;B[aa", "open_value"), ("(;B[aa];W[bb]", "open_tree"), ("(;C[(]B[aa]", "open_tree"),
    ("(;B[aa])(;W[", None),
]


def _frame(spark, texts):
    rows = [(f"file:/x/{i}.sgf", len(t), t.encode("latin-1")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "path string, length bigint, content binary").withColumn(
        "modification_time", F.current_timestamp()
    )


def test_moves_and_winner(spark):
    df = _frame(spark, [c for c, _, _ in CASES])
    got = {r.path: r for r in extract.parse_files(df).collect()}
    for i, (text, moves, winner) in enumerate(CASES):
        r = got[f"file:/x/{i}.sgf"]
        assert r.reason is None, text[:30]
        assert (r.game_length, r.winner) == (moves, winner), text[:30]
        assert R.game(R.strip_leading(text)) == (moves, winner)


def test_unparsable_reasons(spark):
    df = _frame(spark, [t for t, _ in BAD])
    got = {r.path: r.reason for r in extract.parse_files(df).collect()}
    for i, (text, reason) in enumerate(BAD):
        assert got[f"file:/x/{i}.sgf"] == reason, text
        assert R.unparsable_reason(R.strip_leading(text)) == reason


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_extraction_matches_plain_reader(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    listing = corpus_jobs.read_listing(spark, tables)
    parsed = extract.parse_files(listing).select("path", "reason", "game_length", "winner")
    got = {r.path: (r.reason, r.game_length, r.winner) for r in parsed.collect()}
    raw = listing.select("path", "content").collect()
    assert len(got) == len(raw)
    for r in raw:
        text = R.strip_leading(bytes(r.content).decode("latin-1"))
        reason = R.unparsable_reason(text)
        want = (reason, *R.game(text)) if reason is None else (reason,)
        have = got[r.path] if reason is None else got[r.path][:1]
        assert have == want, r.path


def test_extraction_sets_unreadable_files_apart(spark, tmp_path, data_dir):
    tables = f"{data_dir}/odd"
    games = corpus_jobs.sgf_extract(spark, tables, str(tmp_path))
    apart = spark.read.parquet(f"{tmp_path}/run-*/rejected=true").select("path", "length", "reason")
    want = corpus_jobs.sgf_unparsable_records(spark, tables)
    assert want.count() and sorted(apart.collect()) == sorted(want.collect())
    assert games.count() + apart.count() == corpus_jobs.read_listing(spark, tables).count()


def test_offline_reports_read_one_row_group_on_all_cores(spark, tmp_path, monkeypatch):
    texts = _frame(spark, [c for c, _, _ in CASES]).withColumn("path", F.concat(F.lit("file:/srv/go/data/KGS/x-19-"), F.substring("path", 7, 99)))
    texts.coalesce(1).write.parquet(f"{tmp_path}/sgf_files.parquet")
    tasks, parse = [], extract.parse_files
    monkeypatch.setattr(extract, "parse_files", lambda files: tasks.append(files.rdd.getNumPartitions()) or parse(files))
    reports = corpus_jobs.offline_reports(spark, str(tmp_path), reports_dir=f"{tmp_path}/reports")
    assert reports.where("label = 'count'").first()["value"] == len(CASES)
    assert tasks[0] >= spark.sparkContext.defaultParallelism
