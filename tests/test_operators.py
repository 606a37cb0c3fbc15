import datetime as dt
import io
import math
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from kifu.functions.text import float32_text
from kifu.operators import corpus, ingest, sampling
from kifu.sources import archives as A

ROOT = "file:/srv/go/data/"


def _listing(spark, paths):
    rows = [(p, dt.datetime(2019, 11, 1), 1, b"(;)") for p in paths]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")


def test_corpus_path_rules(spark):
    # Made-up corpus paths: (path, kept, dataset).
    cases = [
        ("KGS/KGS-2019_04-19-1255-/a.sgf", "KGS"),
        ("KGS/other/a.sgf", None),
        ("KGS/other/2019-04-19-1.sgf", "KGS"),
        ("KGS/x-19-/a.SGF", None),
        ("KGS/x-19-/a.sgf.bak", None),
        ("GoGoD/1990/a.sgf", "GoGoD"),
        ("GoGoD/Non19x19/a.sgf", None),
        ("GoGoD/1990/KGS-match.sgf", "KGS"),
        ("elsewhere/KGS-19-/a.sgf", None),
    ]
    got = {r.path: r.dataset_name for r in corpus.corpus_files(_listing(spark, [ROOT + p for p, _ in cases])).collect()}
    assert got == {ROOT + p: d for p, d in cases if d is not None}
    scan = {r.file_name for r in corpus.sgf_file_scan(_listing(spark, [ROOT + p for p, _ in cases])).collect()}
    assert scan == {"/srv/go/data/" + p for p, _ in cases if p.endswith(".sgf") and not p.startswith("elsewhere")}


@pytest.mark.parametrize("n,fraction,k", [(250, 0.01, 2), (99, 0.01, 0), (100, 0.29, 28), (7, 1.0, 7), (5000, 0.37, 1850)])
def test_exact_sample_size(spark, n, fraction, k):
    df = spark.createDataFrame([(f"p{i}", "KGS" if i % 3 else "GoGoD") for i in range(n)], "path string, corpus string")
    sizes = {r.corpus: r.c for r in df.groupBy("corpus").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = sampling.exact_sample(df, fraction, 42)
    counts = {r.corpus: r.c for r in got.groupBy("corpus").agg(F.count(F.lit(1)).alias("c")).collect()}
    for c, size in sizes.items():
        assert counts.get(c, 0) == math.floor(fraction * size)
    assert got.select("path").distinct().count() == got.count()
    assert sum(sizes.values()) == n and (k == math.floor(fraction * n))


def test_exact_sample_is_repeatable_and_partition_free(spark):
    df = spark.createDataFrame([(f"p{i}", "KGS") for i in range(3000)], "path string, corpus string")
    a = {r.path for r in sampling.exact_sample(df, 0.1, 7).collect()}
    b = {r.path for r in sampling.exact_sample(df.repartition(13).orderBy(F.rand(3)), 0.1, 7).collect()}
    c = {r.path for r in sampling.exact_sample(df, 0.1, 8).collect()}
    assert a == b and len(a) == 300 and a != c


@pytest.mark.parametrize("fraction", [0, 1.01, -0.5])
def test_fraction_outside_range_fails(spark, fraction):
    with pytest.raises(ValueError):
        sampling.check_fraction(fraction)


def test_archive_links(spark):
    # Made-up index page lines and the links each must give.
    lines = [
        ('<a href="https://example.org/a-19-.zip">zip</a>', ["https://example.org/a-19-.zip"]),
        ('<a href="https://example.org/a.tar.gz">tar</a>', []),
        ('<a href="/a.zip">zip</a>', []),
        ('<a href="https://example.org/b.zip">z</a> <a href="https://example.org/b.tar.gz">t</a>',
         ["https://example.org/b.zip", "https://example.org/b.tar.gz"]),
        ('<a HREF="https://example.org/c.zip">zip</a>', []),
        ('  <a href="FTP://m.example.org/d.zip?x=1#f">m</a>, ', ["FTP://m.example.org/d.zip?x=1#f"]),
    ]
    html = "\r\n".join(l for l, _ in lines) + "\n<!-- http://x.example.org/e.zip -->\r"
    pages = spark.createDataFrame([(1, "u", html)], "page_id bigint, url string, html string")
    got = [(r.link_no, r.url) for r in ingest.archive_links(pages).orderBy("link_no").collect()]
    want = [u for _, us in lines for u in us]
    assert got == list(enumerate(want, 1))
    names = {r.url: (r.file_name, r.base_name) for r in ingest.archive_file_names(ingest.archive_links(pages)).collect()}
    assert names["FTP://m.example.org/d.zip?x=1#f"] == ("d.zip", "d")
    assert names["https://example.org/b.tar.gz"] == ("b.tar.gz", "b.tar")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members:
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def test_archive_expand_and_invalid(spark):
    good = _zip([("A-19-1-/", b""), ("A-19-1-/x.sgf", b"(;B[aa])"), ("A-19-1-/extra/y.sgf", b"(;W[bb])"),
                 ("A-19-1-/readme.txt", b"hi")])
    cut = good[: len(good) // 2]
    rows = [("file:/raw/A-19-1-.zip", dt.datetime(2019, 11, 2), len(good), good),
            ("file:/raw/B-19-2-.zip", dt.datetime(2019, 11, 2), len(cut), cut),
            ("file:/raw/A-19-1-.tar.gz", dt.datetime(2019, 11, 2), 3, b"\x1f\x8b\x08"),
            ("file:/raw/empty.zip", dt.datetime(2019, 11, 2), 0, _zip([]))]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    got = {(r.member, r.path, bytes(r.content)) for r in A.expand_archives(df).collect()}
    assert got == {
        ("A-19-1-/x.sgf", "file:/srv/go/data/KGS/A-19-1-/A-19-1-/x.sgf", b"(;B[aa])"),
        ("A-19-1-/extra/y.sgf", "file:/srv/go/data/KGS/A-19-1-/A-19-1-/extra/y.sgf", b"(;W[bb])"),
        ("A-19-1-/readme.txt", "file:/srv/go/data/KGS/A-19-1-/A-19-1-/readme.txt", b"hi"),
    }
    bad = {r.archive_name for r in A.invalid_archives(df).collect()}
    assert bad == {"B-19-2-.zip", "A-19-1-.tar.gz"}


def _shortest(x):
    f = np.float32(x)
    if f == 0:
        return "0.0"
    if 1e-3 <= abs(f) < 1e7:
        s = np.format_float_positional(f, unique=True, trim="-")
        return s if "." in s else s + ".0"
    m, e = np.format_float_scientific(f, unique=True, trim="-", exp_digits=1).split("e")
    return (m if "." in m else m + ".0") + "E" + str(int(e))


def test_float32_text(spark):
    values = [0.5720165, 1e-4, 0.04, 0.0, 1.0, 0.012345679, 0.020725388, 2.5e-05, 123.456, 1e7, 0.001]
    values += [k / n for n in range(1, 60) for k in range(0, n + 1)]
    df = spark.createDataFrame([(float(v),) for v in values], "x float")
    for r in df.select("x", float32_text(F.col("x")).alias("s")).collect():
        assert r.s == _shortest(r.x), r.x
        assert np.float32(float(r.s)) == np.float32(r.x)


def test_exact_sample_gives_every_row_a_fair_chance(spark):
    from collections import Counter

    df = spark.createDataFrame([(f"p{i}", "KGS") for i in range(400)], "path string, corpus string").cache()
    seen = Counter()
    for seed in range(40):
        seen.update(r.path for r in sampling.exact_sample(df, 0.5, seed).collect())
    counts = [seen.get(f"p{i}", 0) for i in range(400)]
    assert sum(counts) == 40 * 200
    # Each row is chosen about 20 times in 40 draws; none is never or always chosen.
    assert min(counts) >= 5 and max(counts) <= 35
