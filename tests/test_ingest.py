"""Versioned tables, folders of files, and ingests into the corpus, with made-up archives and pages."""

import datetime as dt
import io
import zipfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from kifu import schema as S
from kifu import versions
from kifu.plans import game_log_jobs, ingest_jobs
from kifu.sources import folders

NOW = dt.datetime(2019, 11, 3, 12)


def zipped(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


GAME = b"(;RE[B+R];B[aa];W[bb])"
# Made-up downloads: two good zips, one without files, one cut off, one that was ingested before.
ARCHIVES = {
    "KGS-2019_10-19-1-.zip": zipped({"a/": b"", "a/1.sgf": GAME, "a/extra/2.sgf": b"(;RE[W+2];B[aa])", "readme.txt": b"hello", "empty.sgf": b""}),
    "KGS-2019_10-19-2-.zip": zipped({"b.sgf": GAME, "open.sgf": b"(;B[aa"}),
    "KGS-2019_10-19-3-.zip": zipped({}),
    "KGS-2019_10-19-4-.zip": zipped({"c.sgf": GAME})[:40],
    "KGS-2019_10-19-5-.zip": zipped({"d.sgf": GAME}),
}
MISSING = "KGS-2019_10-19-6-.zip"


@pytest.fixture
def tables(spark, tmp_path):
    page = "\n".join(f'<a href="https://u-go.net/gamerecords/{name}">{name}</a>' for name in [*ARCHIVES, MISSING])
    found = {
        "index_pages": ([(1, "https://u-go.net/", page)], S.INDEX_PAGES),
        "ingested_archives": ([("KGS-2019_10-19-5-.zip", NOW, 1), ("KGS-2019_10-19-5-.zip", NOW, 1), ("old.zip", NOW, None)], S.INGEST_LOG),
        "sgf_archives": ([(f"file:/srv/raw/{n}", NOW, len(b), b) for n, b in ARCHIVES.items()], S.FILES),
    }
    for name, (rows, schema) in found.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/tables/{name}.parquet")
    return f"{tmp_path}/tables"


def test_archive_links_and_what_is_pending(spark, tables):
    names = sorted(r.file_name for r in ingest_jobs.archive_file_names(spark, tables).collect())
    assert names == sorted([*ARCHIVES, MISSING])
    assert sorted(map(tuple, ingest_jobs.pending_archives(spark, tables).collect())) == [(n, 1) for n in names if "-5-" not in n]
    assert [r.archive_name for r in ingest_jobs.pending_not_downloaded(spark, tables).collect()] == [MISSING]


def test_ingest_leaves_member_files_and_a_log(spark, tables):
    rows = {r.path: (r.archive_name, r.member, r.length, bytes(r.content)) for r in ingest_jobs.archive_ingest(spark, tables).collect()}
    root = "file:/srv/go/data/KGS/KGS-2019_10-19-"
    first, second = "KGS-2019_10-19-1-.zip", "KGS-2019_10-19-2-.zip"
    assert rows == {
        f"{root}1-/a/1.sgf": (first, "a/1.sgf", 22, GAME),
        f"{root}1-/a/extra/2.sgf": (first, "a/extra/2.sgf", 16, b"(;RE[W+2];B[aa])"),
        f"{root}1-/readme.txt": (first, "readme.txt", 5, b"hello"),
        f"{root}1-/empty.sgf": (first, "empty.sgf", 0, b""),
        f"{root}2-/b.sgf": (second, "b.sgf", 22, GAME),
        f"{root}2-/open.sgf": (second, "open.sgf", 6, b"(;B[aa"),
    }
    log = {r.archive_name: r.members for r in ingest_jobs.ingest_log_merge(spark, tables).collect()}
    assert log == {first: 4, second: 2, "KGS-2019_10-19-3-.zip": 0, "KGS-2019_10-19-5-.zip": 1, "old.zip": None}


def test_archives_straight_to_games(spark, tables):
    games = sorted((r.file_name.rpartition("/")[2], r.game_length, r.winner) for r in ingest_jobs.archive_to_game_table(spark, tables).collect())
    assert games == [("1.sgf", 2, "black"), ("2.sgf", 1, "white"), ("b.sgf", 2, "black"), ("d.sgf", 2, "black")]
    report = {(r.dataset_name, r.stat): r.value for r in ingest_jobs.archive_length_report(spark, tables).collect()}
    assert report == {("KGS", "count"): 4, ("KGS", "max"): 2, ("KGS", "min"): 1, ("KGS", "mean"): 1}


def test_ingests_at_the_same_time_lose_nothing(spark, tables, tmp_path):
    archives = spark.read.schema(S.FILES).parquet(f"{tables}/sgf_archives.parquet")
    offers = [archives.where("path like '%-1-%' or path like '%-2-%'"), archives.where("path not like '%-1-%'"), None]
    with ThreadPoolExecutor(3) as pool:
        runs = [pool.submit(ingest_jobs.ingest_archives, spark, tables, f"{tmp_path}/KGS", f"{tmp_path}/log", a) for a in offers]
        assert sum(r.result().count() for r in runs) >= 6

    def state():
        return sorted(map(tuple, ingest_jobs.logged_files(spark, tables, f"{tmp_path}/KGS", f"{tmp_path}/log").collect()))

    want = [("KGS-2019_10-19-1-.zip", 4, 4), ("KGS-2019_10-19-2-.zip", 2, 2), ("KGS-2019_10-19-3-.zip", 0, 0),
            ("KGS-2019_10-19-5-.zip", 1, 0), ("old.zip", None, 0)]
    assert state() == want
    version = versions.newest(spark, f"{tmp_path}/log")
    assert not ingest_jobs.ingest_archives(spark, tables, f"{tmp_path}/KGS", f"{tmp_path}/log").count()
    assert state() == want and versions.newest(spark, f"{tmp_path}/log") == version


def test_refresh_reports_on_old_and_new_files(spark, tables, tmp_path):
    lying = tmp_path / "data" / "KGS" / "KGS-2019_10-19-1-" / "a"
    lying.mkdir(parents=True)
    (lying / "1.sgf").write_bytes(b"(;RE[0];B[aa];W[bb];B[cc];W[dd])")

    def refresh():
        rows = ingest_jobs.refresh_corpus(spark, tables, f"{tmp_path}/data", f"{tmp_path}/log").collect()
        return {(r.dataset_name, r.label): r.value if r.report == "lengths" else round(r.share, 3) for r in rows}

    want = {("KGS", "count"): 3, ("KGS", "max"): 4, ("KGS", "min"): 1, ("KGS", "mean"): 2,
            ("KGS", "black"): 0.333, ("KGS", "white"): 0.333, ("KGS", "none"): 0.333}
    assert refresh() == want
    files = folders.list_files(spark, f"{tmp_path}/data").count()
    assert refresh() == want and folders.list_files(spark, f"{tmp_path}/data").count() == files == 6


def test_files_keep_to_their_folder(spark, tmp_path):
    rows = [("a/b.txt", b"new", 1), ("c d.txt", None, 2), (None, b"x", 3)]
    files = spark.createDataFrame(rows, "path string, content binary, n int")
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "b.txt").write_bytes(b"old")
    assert sorted(r.n for r in folders.write_files(files, str(tmp_path)).collect()) == [1, 2, 3]
    assert {r.path: bytes(r.content) for r in folders.read_files(spark, str(tmp_path), "x:/").collect()} == {"x:/a/b.txt": b"old", "x:/c d.txt": b""}
    assert not folders.read_files(spark, f"{tmp_path}/none").count()
    with pytest.raises(Exception, match="leads out of the folder"):
        folders.write_files(spark.createDataFrame([("../x", b"")], "path string, content binary"), str(tmp_path))


def test_many_small_files_share_few_tasks(spark, tmp_path):
    # Made-up files in two folders, some of them empty.
    want = {f"{n % 2}/{n}.sgf": b"(;B[aa])" * (n % 7) for n in range(600)}
    for path, content in want.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    read = folders.read_files(spark, str(tmp_path), "")
    assert {r.path: bytes(r.content) for r in read.where("length = octet_length(content)").collect()} == want
    assert read.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_a_taken_version_is_not_replaced(spark, tmp_path):
    base = str(tmp_path)
    assert versions.newest(spark, base) == (0, {})
    assert versions.claim(spark, base, 1, {"a": "x"}) and not versions.claim(spark, base, 1, {"a": "y"})
    seen = []

    def change(parts):
        if not seen:
            assert versions.claim(spark, base, 2, parts | {"b": "other"})
        seen.append(parts)
        return {"a": "z"}

    assert versions.update(spark, base, change) == {"a": "z", "b": "other"}
    assert len(seen) == 2 and versions.newest(spark, base) == (3, {"a": "z", "b": "other"})


def test_merging_deliveries_rewrites_only_their_parts(spark, tmp_path):
    def deliver(name, rows):
        spark.createDataFrame(rows, S.GAME_LOG).write.parquet(f"{tmp_path}/{name}/game_log.parquet")
        return {r.file_name: r.game_length for r in game_log_jobs.merge_game_log(spark, f"{tmp_path}/{name}", f"{tmp_path}/table").collect()}

    # Made-up deliveries: many games, then a correction of one that also changes its dataset.
    games = [(f"/{i}.sgf", "KGS", i, "black", NOW, NOW) for i in range(200)]
    assert deliver("first", games) == {f"/{i}.sgf": i for i in range(200)}
    before = versions.newest(spark, f"{tmp_path}/table")[1]
    later = NOW + dt.timedelta(hours=1)
    assert deliver("second", [("/7.sgf", "GoGoD ", 300, "x", NOW, later), ("/8.sgf", None, 1, "x", NOW, later)])["/7.sgf"] == 300
    after = versions.newest(spark, f"{tmp_path}/table")[1]
    assert len(before) > 50 and sum(before[k] != after[k] for k in before) == 1
