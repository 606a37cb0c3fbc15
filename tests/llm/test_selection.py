"""Clusters, benchmark passages and importance resampling against plain versions, on small tables with odd rows."""

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from kifu.llm import clustering, decontamination, resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_clusters(vectors, k, rounds, dims, scale):
    """(id, cluster, distance) by comparing every vector with every centroid."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in vectors
            if v and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0] if r[0] is not None else ''}".encode()).hexdigest(), r[1]))[:k]
    centroids = [v for _, v in start]
    for turn in range(rounds + 1):
        found = []
        for i, v in kept:
            found.append((i, *min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))[::-1]))
        if turn < rounds:
            for n in range(len(centroids)):
                own = [v for (_, v), f in zip(kept, found) if f[1] == n]
                if own:
                    centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    return found, centroids


@pytest.mark.parametrize("k, n, scale", [(16, 400, 64), (5, 300, 3), (1, 30, 64), (16, 7, 64)])
def test_clusters_match_full_comparison(spark, k, n, scale):
    rng = np.random.default_rng(k + n)
    centres = rng.normal(0, 1, (9, 6))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.3, 6)).tolist()) for i in range(n)]
    rows += [(5, rows[5][1]), (None, rows[6][1]), (900, None), (901, []), (902, [1.0] * 5), (903, [None] + [1.0] * 5), (904, [math.nan] * 6),
             (905, [math.inf] * 6), (906, [0.0] * 6), (907, [0.0] * 6)]
    vectors = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    members, centroids = clustering.cluster_vectors(vectors, clusters=k, dims=6, scale=scale)
    want, last = plain_clusters(rows, k, 3, 6, scale)
    assert sorted(map(tuple, members.collect()), key=str) == sorted(want, key=str)
    found = sorted(centroids.collect())
    assert [r["centroid"] for r in found] == last
    assert [r["inertia"] for r in found] == [sum(d for _, c, d in want if c == n) for n in range(len(last))]
    assert sum(r["size"] for r in found) == len(want)


def test_no_vectors_give_no_clusters(spark):
    members, centroids = clustering.cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert members.columns == ["vec_id", "cluster", "distance"] and not members.count() and not centroids.count()


def plain_passages(text, items, window):
    """(n_words, hit words, items) by comparing every window of every item."""
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        theirs = plain_words(body)
        n = min(window, len(theirs))
        spans = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i : i + n]) in spans:
                hit.update(range(i, i + n))
                found.add(item)
    return len(words), len(hit), sorted(str(i) for i in found if i is not None)


def test_passages_match_full_comparison(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["la", "Le", "li", "é", "42", "日本", "É"]

    def text(n):
        return " ".join(rng.choice(vocabulary, n))

    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(9, 40, 12))]
    items += [(20, "la li le é"), (21, "LA"), (22, ""), (23, None), (None, text(12)), (3, text(11)), (24, items[0][1])]
    texts = [text(60) for _ in range(40)]
    texts += [text(8) + "; " + body.upper().replace("É", "é") + " !" + text(5) for _, body in items[:10]]
    texts += [None, "", "...", "li", "le le " * 4000 + items[1][1], texts[-1], texts[-1]]
    for offered in (items, items[:12], items[22:23], []):
        bench = spark.createDataFrame(offered, "item_id int, text string")
        docs = spark.createDataFrame([(i % 50 or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
        got = decontamination.find_passages(docs, bench).collect()
        want = [(i % 50 or None, *plain_passages(t, offered, 10)) for i, t in enumerate(texts)]
        assert sorted(((r["doc_id"], r["n_words"], r["n_hit"], r["items"]) for r in got), key=str) == sorted(want, key=str)
    assert not decontamination.find_passages(docs.limit(0), bench).count()


def test_equal_windows_share_their_fingerprint(spark):
    words = [str(i) for i in range(30)]
    frame = spark.createDataFrame([(words, words[7:17])], "a array<string>, b array<string>")
    for n in range(1, 11):
        a, b = frame.select(decontamination.fingerprints(frame["a"], n), decontamination.fingerprints(frame["b"], n)).first()
        assert len(a) == 31 - n and b == a[7 : 7 + len(b)] and len(b) == 11 - n


def plain_features(text):
    words = plain_words(text)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_resampling_matches_plain_version(spark):
    rng = np.random.default_rng(8)
    vocabulary = ["one", "Two", "three3", "é", "É", "日本", "x"]
    texts = [", ".join(rng.choice(vocabulary, int(n))) for n in rng.integers(0, 60, 300)]
    texts += [None, "", "?", "One", "one two", "a-b-c", "word " * 30_000, texts[0]]
    target = [" ".join(rng.choice(vocabulary[:3], 30)) for _ in range(5)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")

    def counts(bodies):
        found = np.zeros(10_000, int)
        for body in bodies:
            for feature in plain_features(body):
                found[zlib.crc32(feature.encode()) % 10_000] += 1
        return found.tolist()

    s, t = counts(texts), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    want = {}
    for i, text in enumerate(texts):
        features = plain_features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in features)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i, text in enumerate(texts) if len(plain_words(text)) >= 20), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[: len(able) * 20 // 100], 1):
        want[i][3] = rank
    got = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=20)
    assert {r[0]: list(r[1:]) for r in got.collect()} == want
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_resampling_of_odd_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "w " * 25), (1, "w " * 25), (1, "w " * 25), (2, None)], "doc_id long, text string")
    found = resampling.resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    assert not resampling.resample(docs.limit(0), docs).count()
