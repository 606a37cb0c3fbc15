"""SentencePiece encoding and decoding with weighted finite-state transducers.

A model compiles to a normaliser, a transducer of its pieces and byte fallback.
Composed with a word, they span a lattice whose states are the pieces that end at
each character. An arc costs nothing where its piece may follow the state's piece
and is infinitely heavy where merging would have joined across the border, so the
shortest path in the tropical semiring is the one segmentation that byte-pair
merging produces. Whether two pieces may meet follows from the order in which both
were merged; no text is merged at all.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import sentencepiece_model_pb2 as spm

from kifu.llm.common import map_column, map_texts, table
from kifu.llm.tokens import tokenizer_file

SPACE = "▁"
#: A piece or a line feed never continues after these, so each match is encoded by itself.
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
CACHED_WORDS = 1_000_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: The lattice state after characters that no piece covers; any piece may follow.
FREE = -1


class Transducer:
    """The compiled transducers of one byte-pair model."""

    def __init__(self, model: bytes) -> None:
        proto = spm.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != 2 or rules.precompiled_charsmap or not proto.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback and an identity normaliser are compiled")
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        pieces = [(p.piece, p.score, p.type) for p in proto.pieces]
        self.bytes = {int(p[3:5], 16): i for i, (p, _, kind) in enumerate(pieces) if kind == BYTE}
        self.ids = {p: i for i, (p, _, kind) in enumerate(pieces) if kind == NORMAL}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces of this model reach across words")
        self.text = [p for p, _, _ in pieces]
        self.runs = {len(p): i for p, i in self.ids.items() if not p.strip(SPACE)}
        words = [p for p in self.ids if p == SPACE or p.strip(SPACE)]
        order = {p: n for n, p in enumerate(sorted(words, key=lambda p: (-pieces[self.ids[p]][1], self.ids[p])))}
        #: When a piece is merged, single characters first; lower is earlier.
        self.rank = {p: n if len(p) > 1 else -1 for p, n in order.items()}
        self.prefixes = {p[:n] for p in words for n in range(1, len(p) + 1)}
        self.meets: dict[tuple[int, int], bool] = {}
        self.parts: dict[str, tuple[str, str]] = {}
        self.whole: set[str] = {p for p in words if len(p) == 1}
        for piece in sorted((p for p in words if len(p) > 1), key=order.get):
            self._compile(piece)
        self.known: dict[str, bytes] = {}

    def _compile(self, piece: str) -> None:
        """Notes the last merge that makes a piece, if merging can make it."""
        for cut in range(1, len(piece)):
            a, b = piece[:cut], piece[cut:]
            if a in self.whole and b in self.whole and self._apart(a, b, self.rank[piece]):
                self.parts[piece] = a, b
                self.whole.add(piece)
                return

    def _apart(self, a: str, b: str, until: float = float("inf")) -> bool:
        """Whether two neighbouring pieces are merged on their own before anything joins across their border."""
        rank, limit, on_right = self.rank, until, False
        while True:
            across = rank.get(a + b)
            if across is not None and (across < limit or across == limit and on_right):
                return False
            if rank[a] < 0 and rank[b] < 0:
                return True
            if rank[a] > rank[b]:
                limit, on_right, a = rank[a], False, self.parts[a][1]
            else:
                limit, on_right, b = rank[b], True, self.parts[b][0]

    def _path(self, word: str) -> list[int]:
        """Ids on the shortest path through the lattice of a word with at most one leading space."""
        ids, whole, meets, prefixes = self.ids, self.whole, self.meets, self.prefixes
        size = len(word)
        ends: list[int] = [FREE] * (size + 1)
        starts = [-1] * (size + 1)
        for start in range(size):
            if start and starts[start] < 0:
                starts[start] = start - 1
            before = ends[start]
            end = start + 1
            piece = word[start:end]
            while piece in prefixes:
                if starts[end] < 0 and piece in whole:
                    now = ids[piece]
                    fits = before == FREE or meets.get((before, now))
                    if fits is None:
                        fits = meets[before, now] = self._apart(self.text[before], piece)
                    if fits:
                        ends[end], starts[end] = now, start
                if end == size:
                    break
                end += 1
                piece = word[start:end]
        if size and starts[size] < 0:
            starts[size] = size - 1
        path: list[int] = []
        at = size
        while at:
            if ends[at] == FREE:
                path += [self.bytes[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
            else:
                path.append(ends[at])
            at = starts[at]
        return path[::-1]

    def _spaces(self, count: int) -> list[int]:
        """Ids of a run of spaces: the longest pieces first."""
        found, longest = [], max(self.runs)
        while count:
            step = min(count, longest)
            while step not in self.runs:
                step -= 1
            found.append(self.runs[step])
            count -= step
        return found

    def _word(self, word: str) -> bytes:
        rest = word.lstrip(SPACE)
        spaces = len(word) - len(rest)
        if not rest:
            path = self._spaces(spaces)
        elif not spaces:
            path = self._path(rest)
        else:
            path = self._path(SPACE + rest)
            alone = path[0] == self.ids[SPACE]
            path = self._spaces(spaces if alone else spaces - 1) + path[alone:]
        return np.array(path, "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        if self.squeeze:
            text = re.sub(" +", " ", text.strip(" "))
        if not text:
            return b""
        words = WORDS.findall(((" " if self.prefix else "") + text).replace(" ", SPACE))
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    known[w] = self._word(w)
            return b"".join([known[w] for w in words])


class Decoder:
    """The output side of a model: the bytes that each of its pieces stands for."""

    def __init__(self, model: bytes) -> None:
        proto = spm.ModelProto.FromString(model)
        self.prefix = proto.normalizer_spec.add_dummy_prefix
        self.surface = [
            b"" if p.type == CONTROL else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
            else bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode()
            for p in proto.pieces
        ]

    def decode(self, ids: list[int]) -> str:
        text = b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


_COMPILED: dict[int, Transducer] = {}


def _compiled(model: bytes) -> Transducer:
    """The transducer of a model, compiled once in each Python process."""
    key = hash(model)
    if key not in _COMPILED:
        _COMPILED[key] = Transducer(model)
    return _COMPILED[key]


def encode_texts(docs: DataFrame, model: bytes, keep: list[str], text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Adds ``token_ids`` to the ``keep`` columns of every row; null and empty texts have none.

    With ``decoded``, the same pass also adds the text that the ids decode to.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        transducer, decoder = _compiled(shared.value), Decoder(shared.value)

        def run(texts: list[str]) -> dict:
            found = [transducer.encode(t) for t in texts]
            ends = np.cumsum([0] + [len(f) // 4 for f in found]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(found), "<i4"))
            made = {"token_ids": pa.ListArray.from_arrays(pa.array(ends), values)}
            if decoded:
                made["decoded"] = [decoder.decode(np.frombuffer(f, "<i4").tolist()) for f in found]
            return made

        return run

    return map_texts(docs, text_col, make, keep, "token_ids array<int>" + ", decoded string" * decoded)


def decode_ids(rows: DataFrame, model: bytes, keep: list[str], ids_col: str = "token_ids") -> DataFrame:
    """Adds the ``decoded`` text of token ids to the ``keep`` columns of every row; null ids give ""."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def make():
        decoder = Decoder(shared.value)
        # One row at a time: a batch of ids as Python numbers takes many times the memory of its texts.
        return lambda rows: {"decoded": [decoder.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in rows]}

    return map_column(rows, ids_col, make, keep, "decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The subword ids of every document and the text they decode to."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return encode_texts(table(spark, tables_dir, "documents"), model, ["doc_id"], decoded=True)
