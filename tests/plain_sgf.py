"""A plain character-by-character SGF reader, the brute-force twin of the
Spark column expressions, used only to check them."""

from __future__ import annotations

WS = " \t\n\x0b\f\r"


def strip_leading(text: str) -> str:
    if text.startswith("ï»¿"):
        text = text[3:]
    i = 0
    while i < len(text) and text[i] in WS:
        i += 1
    return text[i:]


def unparsable_reason(text: str):
    if text == "":
        return "empty"
    i = 1
    if not text.startswith("("):
        return "no_game"
    while i < len(text) and text[i] in WS:
        i += 1
    if i >= len(text) or text[i] != ";":
        return "no_game"
    depth, i = 0, 0
    while i < len(text):
        c = text[i]
        if c == "[":
            j = i + 1
            while j < len(text) and text[j] != "]":
                j += 2 if text[j] == "\\" else 1
            if j >= len(text):
                return "open_value"
            i = j + 1
            continue
        if c == "(":
            depth += 1
        elif c == ")":
            depth -= 1
            if depth == 0:
                return None
        i += 1
    return "open_tree"


def tokens(text: str):
    out, i, n = [], 0, len(text)
    while i < n:
        c = text[i]
        if c in "();":
            out.append(c)
            i += 1
            continue
        if c.isascii() and c.isalpha():
            j = i
            while j < n and text[j].isascii() and text[j].isalpha():
                j += 1
            name = text[i:j]
            k = j
            while k < n and text[k] in WS:
                k += 1
            values = []
            while k < n and text[k] == "[":
                m = k + 1
                while m < n and text[m] != "]":
                    m += 2 if text[m] == "\\" else 1
                if m >= n:
                    break
                values.append(text[k + 1:m])
                k = m + 1
                while k < n and text[k] in WS:
                    k += 1
            if values:
                out.append((name, values))
                i = k
                continue
        i += 1
    return out


def game(text: str):
    """(move count, winner) of the main line."""
    main = []
    for t in tokens(text):
        if t == ")":
            break
        main.append(t)
    props = [t for t in main if isinstance(t, tuple)]
    moves = sum(1 for name, _ in props if name in ("B", "W"))
    results = [vals[0] for name, vals in props if name == "RE"]
    first = results[0][:1].lower() if results else ""
    winner = {"b": "black", "w": "white"}.get(first, "none")
    return moves, winner
