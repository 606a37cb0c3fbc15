"""Token ids of whole documents with a word-level cache."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from tokenizers import Tokenizer

#: White space that every tokenizer's white-space class contains.
WORDS = re.compile(r"[^ \t\n\r\x0b\x0c]+")
#: The other white space at which Python splits texts, and the characters that it alone takes for white space.
WIDE_SPACES = "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
SEPARATORS = "\x1c\x1d\x1e\x1f"
#: A word of letters and the ASCII marks after it, which are tokens of their own; apostrophes may join the word.
MARKED = re.compile(r"([^\W\d_]+)([!-&(-/:-@\[-^`{-~]+)")
#: Words whose ids one Python process remembers; beyond that it starts afresh.
CACHED_WORDS = 1_000_000


_KNOWN: dict[bytes, dict[str, bytes]] = {}


def tokenizer_file(name: str) -> str:
    """The path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian 32-bit ids, each distinct word once per process.

    A tokenizer that drops white space gives a text the ids of its words one
    after another. One that does not is applied to whole texts.
    """

    def __init__(self, definition: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.by_word = self._ids("a b.") == self._ids("a") + self._ids("b") + self._ids(".")
        # Python's own splitting is faster, where the tokenizer drops all white space that Python knows.
        self.any_space = all(self._ids(f"a{c}b.{c}.") == self._ids("a b. .") for c in WIDE_SPACES)
        self.any_case = self._ids("Ab C") == self._ids("ab c")
        self.known = _KNOWN.setdefault(hashlib.sha256(definition).digest(), {})

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encodes many words at a time and tells their ids apart by where the tokens start."""
        for at in range(0, len(words), 200):
            part = words[at : at + 200]
            found = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            starts = np.cumsum([0] + [len(w) + 1 for w in part])
            cuts = (4 * np.searchsorted([a for a, _ in found.offsets], starts)).tolist()
            self.known.update(zip(part, [ids[a:b] for a, b in zip(cuts, cuts[1:])]))

    def _learn_all(self, words: set[str]) -> None:
        """Encodes words; those that differ in marks behind them or in ASCII case share the work."""
        parts = {}
        for word in words:
            marked = MARKED.fullmatch(word)
            core, marks = marked.groups() if marked else (word, "")
            parts[word] = (core.lower() if self.any_case and core.isascii() else core, marks)
        known = self.known
        self._learn(list({p for both in parts.values() for p in both if p and p not in known}))
        known[""] = b""
        for word, (core, marks) in parts.items():
            known[word] = known[core] + known[marks]

    def _words(self, text: str) -> list[str]:
        if self.any_space and not any(c in text for c in SEPARATORS):
            return text.split()
        return WORDS.findall(text)

    def encode(self, text: str) -> bytes:
        if not self.by_word:
            return self._ids(text)
        words = self._words(text)
        known = self.known
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            self._learn_all({w for w in words if w not in known})
            return b"".join(map(known.__getitem__, words))
