"""Toxicity by a weighted finite-state grammar over the sentences of a text.

A first transducer reads the letters of a word: a trie of word beginnings, whose
weights are learned from labelled documents, accepts insults, and short lists name
the words for people, threats, negation and reported speech. Each sentence becomes
a string with a letter for every such word and one for any others between. Four more transducers read it in order:
negation changes the insults that follow it up to the next comma or "but"; reported
speech those after a verb of saying, or before one that closes a quotation; the
target transducer marks insults in a clause that names someone; the threat
transducer accepts threats at someone. Their composition gives every insult one
pattern. A document's score combines the weights of its insults, each in the
strongest pattern that any sentence gives it, and of all threats. How much each
pattern counts is learned as well, starting from the grammar's own weights.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import fold, map_texts, saved, table
from kifu.llm.labelled import labelled_sample, logistic_fit, probabilities
from kifu.llm.transducers import Transducer

#: Most labelled documents that a model is fitted on.
TRAINING_ROWS = 20_000
#: Shortest and longest word beginning in the trie; whole words are marked by "$".
SHORTEST, LONGEST = 3, 12
#: A beginning enters the trie if at least so many toxic documents have it.
SUPPORT = 4
#: Log odds that a beginning needs, after so many standard deviations of doubt.
LEAST_WEIGHT, DEVIATIONS = 1.0, 3.0
#: Letters that must be able to follow a beginning before unknown words may match it.
ENDINGS = 4
TOXIC = 0.5

TOKENS = re.compile(r"[^\W\d_]+n['’]t\b|[^\W\d_]+|[.!?;:,\n]")
OTHERS = re.compile("ww+")
SENTENCE_ENDS = frozenset(".!?\n")
#: The letter of each kind of word, with the words in English, German, French and Spanish.
WORDS = {
    "y": "you your he she they du ihr sie tu vous il ils elles tú usted ustedes ellos",  # someone
    "m": "him her them dich dir euch ihn ihnen te toi lui leur",  # someone, as an object
    "t": "kill hurt destroy beat shoot töten umbringen schlagen vernichten tuer frapper détruire matar golpear destruir",
    "n": "not no never nicht kein keine keinen nie pas jamais aucun nunca ningún ninguna",
    "r": "said says called quoted wrote reported sagte schrieb nannte zitierte dit écrit appelé rapporté dijo escribió llamó citó",
    "b": "but aber sondern mais pero sino",
    "c": ", ; :",
}
KINDS = {word: letter for letter, words in WORDS.items() for word in words.split()}
#: Besides these, "i" is an insult and "w" one or more other words. Outputs: "d" insult at someone, "x" negated, "q" reported, "a" threat at someone, "o" no threat.
ALPHABET = "".join(WORDS) + "iwdxqao"

NEGATION = Transducer.of(ALPHABET, {
    0: {"n": [("", 1, 0)]},
    1: {"i": [("x", 1, 0)], "t": [("o", 1, 0)], "cb": [("", 0, 0)]},
}, [0, 1])
#: States 2 and 3 take what they read for a quotation, and accept only if a verb of saying follows its comma.
REPORTS = Transducer.of(ALPHABET, {
    0: {"r": [("", 1, 0)], "i": [("", 0, 1), ("q", 2, 0)], "t": [("", 0, 1), ("o", 2, 0)]},
    1: {"i": [("q", 1, 0)], "t": [("o", 1, 0)], "b": [("", 0, 0)]},
    2: {"i": [("q", 2, 0)], "t": [("o", 2, 0)], "c": [("", 2, 0), ("", 3, 0)], "r": []},
    3: {"r": [("", 1, 0)], "itmnbcwdxqao": []},
}, [0, 1])
#: State 1 has seen someone named; state 2 has marked an insult and waits for the name.
TARGETS = Transducer.of(ALPHABET, {
    0: {"ym": [("", 1, 0)], "i": [("", 0, 1), ("d", 2, 0)]},
    1: {"i": [("d", 1, 0)], "b": [("", 0, 0)]},
    2: {"ym": [("", 1, 0)], "i": [("d", 2, 0)], "b": []},
}, [0, 1])
#: State 1 has seen its object; state 2 has marked a threat and waits for the object.
THREATS = Transducer.of(ALPHABET, {
    0: {"m": [("", 1, 0)], "t": [("o", 0, 1), ("a", 2, 0)]},
    1: {"t": [("a", 1, 0)], "cb": [("", 0, 0)]},
    2: {"ym": [("", 1, 0)], "t": [("a", 2, 0)], "cb": []},
}, [0, 1])
GRAMMAR = NEGATION.compose(REPORTS).compose(TARGETS).compose(THREATS)

#: What an insult counts by its pattern: plain, targeted, negated, reported; last a threat at someone.
PATTERN_WEIGHTS = np.array([1.0, 1.3, 0.3, 0.3, 2.0])
#: The patterns of an insult, strongest first, as the grammar writes them and as columns.
STRONGEST = "dixq"
COLUMNS = (1, 0, 2, 3)
#: Longest sentence, in letters, whose patterns are remembered.
REMEMBERED = 40


def beginnings(word: str) -> list[str]:
    """The trie paths of a lower-case word, shortest first."""
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [word + "$"]


class Grammar:
    """The composed transducers, with the learned trie weights."""

    def __init__(self, trie: dict[str, float]) -> None:
        self.trie = trie
        self.known: dict[str, tuple[str, float]] = {}
        self.parsed: dict[str, str] = {}

    def insult(self, word: str) -> float:
        """The weight where the trie's walk over a word ends; 0 if it accepts nothing."""
        weight = 0.0
        for path in beginnings(word):
            weight = self.trie.get(path, weight)
        return weight

    def letters(self, word: str) -> tuple[str, float]:
        """What a word is to the grammar, and its weight as an insult; a threat can be both."""
        if word in SENTENCE_ENDS:
            return ".", 0.0
        kind = "n" if word.endswith(("n't", "n’t")) else KINDS.get(word, "w")
        weight = self.insult(word) if kind in "wt" else 0.0
        return ("i" + kind.strip("w"), weight) if weight > 0 else (kind, 0.0)

    def patterns(self, sentence: str) -> str:
        """The sentence with each insult and threat replaced by its pattern."""
        found = self.parsed.get(sentence)
        if found is None:
            found = GRAMMAR.rewrite(sentence)
            if len(sentence) <= REMEMBERED and len(self.parsed) < 1_000_000:
                self.parsed[sentence] = found
        return found

    def clauses(self, text: str) -> np.ndarray:
        """Per pattern, the summed weights of its insults, each counted once; last the number of threats."""
        tokens = TOKENS.findall(text.lower())
        known = self.known
        if len(known) > 1_000_000:
            known.clear()
        for word in set(tokens).difference(known):
            known[word] = self.letters(word)
        insults = (t for t in tokens if known[t][1])
        found = np.zeros(len(PATTERN_WEIGHTS))
        strongest: dict[str, int] = {}
        for sentence in "".join([known[t][0] for t in tokens]).split("."):
            if "i" not in sentence and "t" not in sentence:
                continue
            for pattern in self.patterns(OTHERS.sub("w", sentence)):
                if pattern == "a":
                    found[4] += 1
                elif pattern in STRONGEST:
                    word, place = next(insults), STRONGEST.index(pattern)
                    strongest[word] = min(place, strongest.get(word, place))
        for word, place in strongest.items():
            found[COLUMNS[place]] += known[word][1]
        return found


def _learn_trie(sample: DataFrame) -> dict[str, float]:
    """Log odds of the word beginnings that toxic documents have and others lack.

    Beginnings are counted once a document. Those of toxic documents are counted
    first and looked up in the others only if common enough. A beginning that is
    surely no evidence ends the match of a shorter one that is; one too rare to
    tell inherits it.
    """
    spark = sample.sparkSession
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}

    def counted(label: int, wanted: frozenset | None) -> dict[str, int]:
        def run(batches):
            counts: Counter = Counter()
            for batch in batches:
                for text in batch.column(0).to_pylist():
                    paths = {p for w in set(TOKENS.findall(text.lower())) for p in beginnings(w)}
                    counts.update(paths if wanted is None else paths & shared.value)
            yield pa.RecordBatch.from_pydict({"path": list(counts), "n": list(counts.values())}, schema=schema)

        schema = pa.schema([("path", pa.string()), ("n", pa.int64())])
        shared = spark.sparkContext.broadcast(wanted)
        found = sample.where(F.col("label") == label).select("text").mapInArrow(run, "path string, n long")
        found = found.groupBy("path").agg(F.sum("n").alias("n"))
        return {r["path"]: r["n"] for r in (found.where(F.col("n") >= SUPPORT) if wanted is None else found).collect()}

    toxic = counted(1, None)
    clean = counted(0, frozenset(toxic))
    base = np.log((totals.get(1, 0) + 1) / (totals.get(0, 0) + 1))
    trie = {}
    for path, n in toxic.items():
        others = clean.get(path, 0)
        odds = float(np.log((n + 0.5) / (others + 0.5)) - base)
        doubt = DEVIATIONS * float(np.sqrt(1 / (n + 0.5) + 1 / (others + 0.5)))
        if odds - doubt >= LEAST_WEIGHT:
            trie[path] = odds - doubt
        elif odds + doubt < LEAST_WEIGHT:
            trie[path] = 0.0
    # What leads to few endings is part of a word, not a stem.
    endings = Counter(p.removesuffix("$") if p[-1] == "$" else p[:-1] for p, weight in trie.items() if weight)
    return {p: w for p, w in trie.items() if not w or p[-1] == "$" or endings[p] >= ENDINGS}


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[dict[str, float], np.ndarray]:
    """The trie and the pattern weights, from at most ``rows`` labelled documents outside the held-out fold.

    Without labelled rows of both classes no document is toxic.
    """
    sample = saved(labelled_sample(docs, labels, "toxic", rows, fold("doc_id", 5) != 0), "toxicity_sample")
    # The trie is learned on one half and the patterns are weighed on the other, where its weights are honest.
    half = F.pmod(F.xxhash64("text"), F.lit(2))
    trie = _learn_trie(sample.where(half == 0))
    found = clause_weights(sample.where(half == 1), trie, ["label"]).toPandas()
    prior = np.append(PATTERN_WEIGHTS, -5.0)
    y = found["label"].to_numpy(int)
    if len(set(y)) < 2:
        return {}, prior
    x = np.column_stack([np.stack(found["clauses"]), np.ones(len(y))])
    return _learn_trie(sample), logistic_fit(x, y, prior)


def clause_weights(docs: DataFrame, trie: dict[str, float], keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(trie)

    def make():
        grammar = Grammar(shared.value)
        return lambda texts: {"clauses": [grammar.clauses(t) for t in texts]}

    return map_texts(docs, "text", make, keep, "clauses array<double>")


def toxicity_scores(docs: DataFrame, model: tuple[dict[str, float], np.ndarray], keep: list[str], name: str = "score") -> DataFrame:
    """The ``keep`` columns of every row and its score from 0 to 1 as column ``name``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        trie, weights = shared.value
        grammar = Grammar(trie)
        return lambda texts: {
            name: probabilities(np.array([grammar.clauses(t) for t in texts]).reshape(len(texts), -1) @ weights[:-1] + weights[-1])
        }

    return map_texts(docs, "text", make, keep, f"{name} double")


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fold, toxicity score and predicted label."""
    docs = table(spark, tables_dir, "documents")
    model = train(docs, table(spark, tables_dir, "labels"))
    return toxicity_scores(docs, model, ["doc_id"]).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
