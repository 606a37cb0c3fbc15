"""Weighted finite-state transducers that rewrite a string letter by letter.

Weights add up along a path, and the lightest path of those that end in a final
state gives the output (the tropical semiring).
"""

from __future__ import annotations

from collections.abc import Iterable

#: Output letter, next state, weight.
Arc = tuple[str, int, float]


class Transducer:
    """Arcs by state and letter; state 0 is the start."""

    def __init__(self, arcs: list[dict[str, list[Arc]]], finals: Iterable[int]) -> None:
        self.arcs = arcs
        self.finals = frozenset(finals)

    @classmethod
    def of(cls, alphabet: str, rules: dict[int, dict[str, list[Arc]]], finals: Iterable[int]) -> Transducer:
        """A transducer from the arcs that change something.

        Each rule names one or more letters; an empty output keeps the letter read.
        Letters without a rule are kept and leave the state as it is; those with an
        empty list of arcs are not accepted.
        """
        arcs = []
        for state in range(len(rules)):
            by_letter = {a: [(a, state, 0.0)] for a in alphabet}
            for letters, found in rules[state].items():
                by_letter |= {a: [(out or a, to, weight) for out, to, weight in found] for a in letters}
            arcs.append(by_letter)
        return cls(arcs, finals)

    def compose(self, other: Transducer) -> Transducer:
        """The transducer that does what this one does and then what the other does."""
        numbers = {(0, 0): 0}
        waiting = [(0, 0)]
        arcs: list[dict[str, list[Arc]]] = []
        for a, b in waiting:
            row: dict[str, list[Arc]] = {}
            for letter, first in self.arcs[a].items():
                row[letter] = []
                for middle, next_a, weight_a in first:
                    for out, next_b, weight_b in other.arcs[b][middle]:
                        pair = next_a, next_b
                        if pair not in numbers:
                            numbers[pair] = len(numbers)
                            waiting.append(pair)
                        row[letter].append((out, numbers[pair], weight_a + weight_b))
            arcs.append(row)
        return Transducer(arcs, [n for (a, b), n in numbers.items() if a in self.finals and b in other.finals])

    def rewrite(self, text: str) -> str | None:
        """The output of the lightest path, or None if the text is not accepted; ties go to the arcs named first."""
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for letter in text:
            reached: dict[int, tuple[float, tuple | None]] = {}
            for state, (cost, path) in best.items():
                for out, to, weight in self.arcs[state][letter]:
                    if to not in reached or cost + weight < reached[to][0]:
                        reached[to] = cost + weight, (out, path)
            best = reached
        ends = [best[state] for state in best if state in self.finals]
        if not ends:
            return None
        path = min(ends, key=lambda end: end[0])[1]
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))
