"""Classifiers, language model, subwords, packing, archives and page texts on small tables."""

import zlib

import duckdb
import numpy as np
import pytest
import sentencepiece
import zstandard
from tokenizers import Tokenizer

from kifu.llm import context_tree, packing, quality, subwords, toxicity, warc
from kifu.llm.tokens import Encoder, tokenizer_file

ODD_TEXTS = [None, "", "   ", "a", "it's IT'S <|endoftext|> x² 3.14_15", "ÀÉ. é naïve ☃🎉", "  a   b\n\n\tc ", "aaaa aaaaaaa haha", "word " * 9000]


def labelled(spark, texts, marked, column):
    """Documents and labels made up for the test: every fourth text is changed by ``marked``."""
    rows = [(i, marked(t) if i % 4 == 0 else t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (9001, None), (9002, "")], "doc_id long, text string")
    return docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(9999, None)], f"doc_id long, {column} int")


def sentences(n):
    rng = np.random.default_rng(0)
    syllables = ["ba", "do", "ke", "li", "mu", "ra", "so", "ti"]
    return [" ".join("".join(rng.choice(syllables, 2)) for _ in range(30)) + "." for _ in range(n)]


@pytest.mark.parametrize("module, column", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_tell_held_out_documents_apart(spark, module, column):
    change = (lambda t: t.replace(" ", "## ")) if module is quality else (lambda t: f"{t} You are a scoundrel. {t}")
    docs, labels = labelled(spark, sentences(600), change, column)
    model = module.train(docs, labels)
    score = quality.quality_scores if module is quality else toxicity.toxicity_scores
    found = {r["doc_id"]: r["score"] for r in score(docs, model, ["doc_id"]).collect()}
    assert len(found) == 602 and all(0 <= s <= 1 for s in found.values())
    held = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(found[i] >= 0.5) == (i % 4 == 0) for i in held]) > 0.97
    assert module.train(docs, labels.limit(0)) is not None


def test_every_clause_with_an_insult_or_a_threat_is_judged():
    # Sentences made up for the test.
    grammar = toxicity.Grammar({"idiot$": 2.0, "kill$": 1.0})
    plain, targeted, negated, reported, threats = grammar.clauses("He said she is no idiot. You idiot! No idiot here.")[:5]
    assert (plain, targeted, negated, reported, threats) == (0, 2, 0, 0, 0)
    assert grammar.clauses("He said they kill. I will kill you. I will kill you!")[:5].tolist() == [0, 1, 0, 0, 2]


@pytest.mark.parametrize("sentence, pattern", [
    ("No, you idiot!", "targeted"), ("You aren't an idiot.", "negated"), ("You aren’t an idiot", "negated"), ("What an idiot", "plain"),
    ("Not clever but an idiot", "plain"), ("He said: you idiot", "reported"), ("You idiot, he said.", "reported"),
    ("You idiot, never come back", "targeted"), ("Idiot, listen to what they said", "targeted"), ("He said hello but you are an idiot", "targeted"),
    ("Du bist kein idiot", "negated"), ("She left. Idiot", "plain"), ("", None), (" , but not: he said ", None),
])
def test_negation_and_reports_apply_to_what_they_govern(sentence, pattern):
    # Sentences made up for the test.
    found = toxicity.Grammar({"idiot$": 2.0}).clauses(sentence)
    names = ["plain", "targeted", "negated", "reported", "threat"]
    assert {n: w for n, w in zip(names, found) if w} == ({pattern: 2.0} if pattern else {})


@pytest.mark.parametrize("sentence, threats", [
    ("I will kill you", 1), ("I will not kill you", 0), ("You kill time", 0), ("Ich werde dich umbringen", 1), ("I will kill you, he wrote", 0),
])
def test_threats_need_someone_to_be_their_object(sentence, threats):
    # Sentences made up for the test.
    assert toxicity.Grammar({}).clauses(sentence).tolist() == [0, 0, 0, 0, threats]


def test_composed_transducers_equal_all_paths_one_after_the_other():
    def outputs(machine, text):
        paths = [(0.0, "", 0)]
        for letter in text:
            paths = [(c + w, done + out, to) for c, done, at in paths for out, to, w in machine.arcs[at][letter]]
        return [(c, done) for c, done, at in paths if at in machine.finals]

    parts = [toxicity.NEGATION, toxicity.REPORTS, toxicity.TARGETS, toxicity.THREATS]
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = "".join(rng.choice(list("iitymnrcbw"), rng.integers(0, 8)))
        found = [(0.0, text)]
        for part in parts:
            found = [(c + more, out) for c, done in found for more, out in outputs(part, done)]
        least = min(c for c, _ in found)
        assert toxicity.GRAMMAR.rewrite(text) in {out for c, out in found if c == least}


def test_context_tree_is_a_distribution_and_base_scores_are_exact(spark):
    grams, _ = context_tree.byte_grams([b"abra cadabra \n", b"abracab \n"])
    levels = [np.unique(grams & np.uint64((1 << (8 * d + 8)) - 1), return_counts=True) for d in range(context_tree.DEPTH + 1)]
    tree = context_tree.ContextTree(*map(list, zip(*levels)))
    for context in (b"\n\n\n\n\n", b"cadab", b"zzzab"):
        codes = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert (10 ** tree._bits(codes)).sum() == pytest.approx(1, abs=1e-6)
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS + sentences(30))), "doc_id long, text string")
    found = context_tree.language_scores(docs, docs.where("doc_id > 3"), ["doc_id"]).collect()
    words = {i: (t or "").encode().lower().split() + [b"\n"] for i, t in enumerate(ODD_TEXTS + sentences(30))}
    counts: dict = {}
    for i, found_words in words.items():
        for w in found_words if i > 3 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    codes = context_tree.byte_grams([b" ".join(w) for i, w in words.items() if i > 3])[0]
    whole = context_tree.ContextTree(*context_tree.levels(codes, np.ones(len(codes), np.int64), 0, context_tree.DEPTH))
    for row in found:
        assert row["score"] == pytest.approx(whole._bits(context_tree.byte_grams([b" ".join(words[row["doc_id"]])])[0]).sum())
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[row["doc_id"]])
        assert row["base_score"] == pytest.approx(base) and row["score"] < 0
        assert (row["n_tokens"], row["n_known"]) == (len(words[row["doc_id"]]), sum(w in counts for w in words[row["doc_id"]]))
    assert context_tree.language_scores(docs, docs.limit(0), ["doc_id"]).count() == len(docs.collect())


def test_context_tree_keeps_long_contexts_however_varied_the_corpus(spark):
    # Random letters made up for the test hold over four million n-grams; only the longest context tells 2 from 4.
    letters = np.random.default_rng(0).integers(ord("a"), ord("z") + 1, (900, 5000), np.uint8)
    training = [bytes(x).decode() for x in letters] + ["1qrst2", "3qrst4"] * 100
    docs = spark.createDataFrame([(0, "1qrst2"), (1, "1qrst4")], "doc_id long, text string")
    found = context_tree.language_scores(docs, spark.createDataFrame([(t,) for t in training], "text string"), ["doc_id"])
    score = {r["doc_id"]: r["score"] for r in found.collect()}
    assert score[0] > score[1] + 1


def test_subwords_match_the_library(spark):
    path = tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as f:
        model = f.read()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS, " " * 40 + "x", "▁ ▁▁a", "def f(x):\n        return  x**2"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = subwords.decode_ids(subwords.encode_texts(docs, model, ["doc_id"]), model, ["doc_id", "token_ids"]).collect()
    assert sorted(rows) == sorted(subwords.encode_texts(docs, model, ["doc_id"], decoded=True).collect())
    for row in rows:
        ids = library.encode(texts[row["doc_id"]] or "")
        assert (row["token_ids"], row["decoded"]) == (ids, library.decode(ids))


def test_packing_places_every_token_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    texts = ODD_TEXTS + sentences(300)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, path).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(path)
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in texts]
    filled: dict = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
        assert r["ids_crc32"] == zlib.crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes())
    assert sum(filled.values()) == sum(map(len, ids)) and max(filled.values()) <= 4096
    assert len(filled) <= sum(map(len, ids)) / 4096 * 1.02 + 1
    assert packing.pack_documents(docs.limit(0), path).count() == 0


def test_word_encoder_matches_whole_texts():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    encoder, tokenizer = Encoder(definition), Tokenizer.from_buffer(definition)
    for text in filter(None, ODD_TEXTS + ["ΣΑΣ. İstanbul! É! é.", "hello--world... (ok) [x]"]):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_word_encoder_splits_at_every_white_space():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as f:
        definition = f.read()
    encoder, tokenizer = Encoder(definition), Tokenizer.from_buffer(definition)
    assert encoder.any_space
    # Made-up texts around each character that Python or Unicode takes for white space.
    for c in filter(str.isspace, map(chr, range(0x3001))):
        text = f"ab{c}cd.{c}{c}7{c}\u0301x{c}"
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "FRAME_BYTES", 3000)
    html = ["<p>é</p>" * 400, "short", None, "<p>é</p>" * 400, "\r\n\r\nWARC/1.1", "short", "<p>é</p>" * 400]
    rows = [(i, None if i == 2 else f"http://x/{i} b\n", h, "x") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = str(tmp_path / "archives")
    warc.write_archives(pages, folder)
    index = warc.read_archives(spark, folder)
    found = sorted((int(r["record_id"][10:-1]), r["payload_bytes"], r["payload_digest"], r["record_type"]) for r in index.collect())
    duckdb.register("pages", pages.select("page_id", "html").toPandas())
    assert found == sorted(x[:4] for x in duckdb.sql(warc.ARCHIVED_PAGES_SQL).fetchall())
    payloads = {r["record_id"]: bytes(r["payload"]) for r in warc.fetch_records(index.where("record_type = 'response'")).collect()}
    assert payloads == {f"<urn:page:{i}>": (html[i] or "").encode() for i in (1, 2, 4, 5, 6)}
    for row in index.select("bundle").distinct().collect():
        with open(row[0].removeprefix("file:"), "rb") as f:
            assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1")
