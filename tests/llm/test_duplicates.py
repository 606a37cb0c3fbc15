"""Exact and near duplicates against brute force, on small tables with odd rows."""

import hashlib

import duckdb
import numpy as np
import pytest

from kifu.llm import embeddings, exact, simhash
from kifu.llm.components import connected_components

DOCS = "doc_id long, text string, component_id string"  # a column whose name clashes with a result's
SCHEMA_VECTORS = "vec_id long, embedding array<float>, kept string"


def brute_components(n, linked):
    parts = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(parts[a], parts[b])
            if parts[a] != least or parts[b] != least:
                parts[a] = parts[b] = least
                changed = True
    return parts


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 130)] + [(200, 200), (None, 5), (300, 301), (301, 300)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 1 for i in range(1, 41)} | {k: 100 for k in range(100, 130)} | {200: 200, 300: 300, 301: 300}


def test_exact_duplicates_match_sql(spark):
    rng = np.random.default_rng(3)
    texts = ["same  text", "same\ttext", "same text ", None, "", " ", "x" * 300 + "a", "x" * 300 + "b", "y" * 50_000]
    rows = [(i, texts[k], "x") for i, k in enumerate(rng.integers(0, len(texts), 60).tolist())]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(map(tuple, exact.exact_duplicates(docs).collect()))
    duckdb.register("documents", docs.select("doc_id", "text").toPandas())
    want = duckdb.sql(f"SELECT doc_id, keep_id, group_size, kept FROM ({exact.DOCUMENT_COPIES_SQL})").fetchall()
    assert found == sorted(want)
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_every_row_has_one_result_whatever_its_id(spark, tmp_path):
    rows = [(None, "a  b"), (1, "a b"), (1, "c"), (2, None), (3, "a b"), (3, "a b")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = exact.document_copies(spark, str(tmp_path)).collect()
    digest = {t: hashlib.sha256(t.encode()).hexdigest() for t in ("a b", "c", "")}
    assert sorted(map(tuple, found), key=str) == sorted([
        (None, 1, 4, False, digest["a b"]), (1, 1, 4, True, digest["a b"]), (1, 1, 1, True, digest["c"]),
        (2, 2, 1, True, digest[""]), (3, 1, 4, False, digest["a b"]), (3, 1, 4, False, digest["a b"]),
    ], key=str)


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 24, 500, dtype=np.uint32)
    near = words ^ (np.uint32(1) << rng.integers(0, 24, 500, dtype=np.uint32))
    for a, b in zip(simhash.codeword_indices(words).tolist(), simhash.codeword_indices(near).tolist()):
        assert set(a) & set(b)


@pytest.mark.parametrize("crowd", [3, 400])
def test_fingerprint_links_join_all_within_two_bits(spark, crowd):
    rng = np.random.default_rng(crowd)
    near = [7] + [7 ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (crowd, 2))]
    prints = sorted({*near, *rng.integers(0, 1 << 62, 200).tolist(), 0, -1})
    linked = [(i, j) for i in range(len(prints)) for j in range(i) if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    at = {p: i for i, p in enumerate(prints)}
    found = [(at[a], at[b]) for a, b in links.collect()]
    assert set(found) <= {x for a, b in linked for x in ((a, b), (b, a))}
    assert brute_components(len(prints), found) == brute_components(len(prints), linked)


def test_near_duplicates_with_odd_rows(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [(5, " ".join(words), "a"), (3, " ".join(words).upper(), "b"), (9, None, "c"), (8, " \n", "d"), (4, "lone words", "e"), (None, "LONE\twords", None)]
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {5: 3, 3: 3, 9: 8, 8: 8, 4: 4, None: 4}
    assert simhash.fingerprint("") == 0
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_embeddings_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 60)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 16))
    x = np.float32(centres[rng.integers(0, 12, 200)] + rng.normal(size=(200, 16)) * 0.28)
    rows = [(i, v, "x") for i, v in enumerate(x.tolist())]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    parts = brute_components(200, list(zip(*(a.tolist() for a in np.nonzero(near)))))
    found = sorted(map(tuple, embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA_VECTORS)).collect()))
    want = [(i, int(near[i].sum()), parts[i], parts[i] == i) for i in range(200)]
    assert found == want + [(1000 + i, 0, 1000 + i, True) for i in range(len(odd))]
    assert near.sum() > 100


def test_vectors_that_repeat_an_id_are_vectors_of_their_own(spark):
    rows = [(7, [1.0, 0.0], "x"), (7, [1.0, 0.0], "x"), (9, [1.0, 0.1], None), (9, [0.0, 1.0], None), (None, [1.0, 0.0], None)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA_VECTORS)).collect()
    assert sorted(map(tuple, found), key=str) == [(7, 2, 7, True), (7, 2, 7, True), (9, 0, 9, True), (9, 2, 7, False), (None, 0, None, True)]
