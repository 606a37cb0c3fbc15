"""Reading a corpus folder on storage with Spark's binaryFile source."""

import os
import tempfile

from kifu.operators import corpus, extract
from kifu.plans.corpus_jobs import read_corpus_directory


def test_directory_scan_and_extract(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up corpus files: relative path -> content.
    files = {
        "KGS/KGS-2019_04-19-1255-/a.sgf": b"(;RE[B+R];B[aa];W[bb])",
        "KGS/KGS-2019_04-19-1255-/sub/b.sgf": b"(;RE[W+1];B[aa])",
        "KGS/other/c.sgf": b"(;B[aa])",
        "KGS/KGS-2019_04-19-1255-/d.SGF": b"(;B[aa])",
        "GoGoD/1990/e.sgf": b"(;RE[0];B[aa];W[bb];B[cc])",
        "GoGoD/Non19x19/f.sgf": b"(;B[aa])",
    }
    for rel, data in files.items():
        path = os.path.join(base, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    listing = read_corpus_directory(spark, base)
    kept = corpus.corpus_files(
        listing, f"file:{base}/KGS/", f"file:{base}/GoGoD/", keep=("path", "modification_time", "length", "content")
    )
    games = {r.file_name[len(base) + 1:]: (r.game_length, r.winner) for r in extract.extract_games(kept).collect()}
    assert games == {
        "KGS/KGS-2019_04-19-1255-/a.sgf": (2, "black"),
        "KGS/KGS-2019_04-19-1255-/sub/b.sgf": (1, "white"),
        "GoGoD/1990/e.sgf": (3, "none"),
    }


def test_raw_file_stream(spark):
    from kifu.streaming import jobs

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    corpus_root = os.path.join(base, "data")
    # Made-up records: (relative path, content, minutes after 2019-11-01 00:00 UTC).
    files = [
        ("KGS/KGS-2019_11-19-1-/a.sgf", b"(;RE[B+R];B[aa];W[bb])", 5),
        ("KGS/KGS-2019_11-19-1-/b.sgf", b"(;RE[W+1];B[aa];W[bb];B[cc];W[dd])", 50),
        ("GoGoD/2019/c.sgf", b"(;RE[B+2];B[aa])", 70),
        ("GoGoD/Non19x19/d.sgf", b"(;B[aa])", 80),
        ("KGS/KGS-2019_11-19-1-/e.sgf", b"(;B[aa", 90),
    ]
    start = 1572566400  # 2019-11-01 00:00:00 UTC
    for rel, data, minute in files:
        path = os.path.join(corpus_root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
        os.utime(path, (start + 60 * minute, start + 60 * minute))
    pipe = jobs.file_pipeline(
        spark, f"file:{corpus_root}", files_per_trigger=2, work_dir=os.path.join(base, "work"),
        kgs_root=f"file:{corpus_root}/KGS/", gogod_root=f"file:{corpus_root}/GoGoD/", raw_files=True,
    )
    got = {(r.window_start.hour, r.dataset_name, r.stat): r.value for r in pipe.length_analysis(finish=True).collect()}
    assert got == {
        (0, "KGS", "count"): 2, (0, "KGS", "max"): 4, (0, "KGS", "mean"): 3, (0, "KGS", "min"): 2,
        (1, "GoGoD", "count"): 1, (1, "GoGoD", "max"): 1, (1, "GoGoD", "mean"): 1, (1, "GoGoD", "min"): 1,
    }


def test_sampled_raw_file_stream(spark):
    from pyspark.sql import functions as F

    from kifu.streaming import jobs

    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    corpus_root = os.path.join(base, "data")
    start = 1572566400  # 2019-11-01 00:00:00 UTC
    # Made-up records: ten KGS and six GoGoD games over three hours.
    names = [f"KGS/KGS-2019_11-19-1-/{i}.sgf" for i in range(10)] + [f"GoGoD/2019/{i}.sgf" for i in range(6)]
    for i, rel in enumerate(names):
        path = os.path.join(corpus_root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"(;RE[B+R];B[aa])")
        os.utime(path, (start + 600 * i, start + 600 * i))
    kgs, gogod = f"file:{corpus_root}/KGS/", f"file:{corpus_root}/GoGoD/"
    sample = jobs.stream_sample(read_corpus_directory(spark, f"file:{corpus_root}"), 0.5, 69, kgs, gogod)
    pipe = jobs.file_pipeline(spark, f"file:{corpus_root}", sample=sample, files_per_trigger=4,
                              work_dir=os.path.join(base, "work"), kgs_root=kgs, gogod_root=gogod, raw_files=True)
    counts = pipe.length_analysis(finish=True).where(F.col("stat") == "count").groupBy("dataset_name").agg(F.sum("value")).collect()
    assert {r[0]: r[1] for r in counts} == {"KGS": 5, "GoGoD": 3}
    assert jobs.stream_sample(read_corpus_directory(spark, f"file:{corpus_root}"), 1.0) is None
