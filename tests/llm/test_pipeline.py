"""The corpus pipeline on small tables made up for the test."""

import zlib

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, score string, __place long, lang string, source string"  # columns whose names clash with those of results


def sentence(rng):
    syllables = ["ba", "do", "ke", "li", "mu", "ra", "so", "ti"]
    return " ".join("".join(rng.choice(syllables, 3)) for _ in range(40)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good documents, poor ones (id % 5 = 1), toxic ones (id % 5 = 2), and copies with null and repeated ids."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(500):
        text = sentence(rng)
        rows.append((i, text.replace(" ", "## ") if i % 5 == 1 else f"{text} You are a scoundrel. {text}" if i % 5 == 2 else text))
    good = [t for i, t in rows if i % 5 == 0]
    rows += [(5, good[1]), (None, good[2]), (2000, good[2].replace(" ", "  ")), (2001, good[3].upper()), (15, "Another text with the id of a copy. " + good[4])]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "x", 1, None if i is None else "en", "web" if t in good else "b") for i, t in rows], SCHEMA)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 5 != 1), int(i % 5 == 2)) for i in range(500)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").coalesce(1).write.parquet(f"{folder}/labels.parquet")
    return folder, rows


def test_stages_keep_one_of_each_text_and_all_columns(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns
        docs = corpus_pipeline.saved(docs, name)
        kept[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]
    held = {i for i in range(500) if zlib.crc32(str(i).encode()) % 5 == 0}
    for name, label in (("quality", 1), ("toxicity", 2)):
        left = {i for i, _ in kept[name]}
        assert np.mean([(i in left) != (i % 5 == label) for i in held if i % 5 in (0, label)]) > 0.95
    spaced = [" ".join(t.split()) for _, t in kept["exact_duplicates"]]
    assert sorted(spaced) == sorted({" ".join(t.split()) for _, t in kept["toxicity"]})
    folded = [" ".join(t.lower().split()) for _, t in kept["near_duplicates"]]
    assert len(folded) == len(set(folded)) and set(folded) == {t.lower() for t in spaced}
    assert sum(i == 15 for i, _ in kept["near_duplicates"]) == 2


def test_run_packs_what_the_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables[0]).toPandas()
    assert len(packed) > 250
    by_place = packed.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert (by_place["length"].cumsum() - packed["length"] == packed["offset"]).all() and by_place["length"].sum().max() <= 4096


def test_balance_counts_every_document_and_those_left(spark, tables):
    folder, rows = tables
    found = {(r["lang"], r["source"]): r for r in corpus_pipeline.language_balance(spark, folder).collect()}
    assert set(found) == {("en", "web"), ("en", "b"), (None, "web")}
    assert sum(r["documents_before"] for r in found.values()) == len(rows)
    assert all(r["documents_after"] <= r["documents_before"] and r["tokens_after"] <= r["tokens_before"] for r in found.values())
    packed = corpus_pipeline.run(spark, folder).where("start = 0").toPandas()
    assert sum(r["documents_after"] for r in found.values()) == len(packed)
    assert sum(r["tokens_after"] for r in found.values()) == (packed["doc_tokens"] - 1).sum()


def test_balance_counts_the_tokens_of_each_text_once(spark, tables, monkeypatch):
    counted, count = [], corpus_pipeline.packing.token_counts
    monkeypatch.setattr(corpus_pipeline.packing, "token_counts", lambda docs, *more: counted.append(docs) or count(docs, *more))
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])  # every document is left
    found = corpus_pipeline.language_balance(spark, tables[0]).collect()
    assert len(counted) == 1 and all(r["tokens_after"] == r["tokens_before"] > 0 for r in found)


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert corpus_pipeline.language_balance(spark, str(tmp_path)).count() == 0
