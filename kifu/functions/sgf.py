"""SGF game records as Spark column expressions.

Everything here runs inside the JVM (regular expressions and higher-order
array functions), so extraction scales with the executors and never ships
file bytes to Python.

The lexer recognises three kinds of token: the structural characters
``(``, ``)`` and ``;``, and properties, which are an identifier of ASCII
letters, optional white space and one or more bracketed values in which a
backslash escapes the next character.  Anything else is ignored.  The main
line of a game is every token before the first ``)``: the root node and the
first branch of every variation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes are read one for one as characters; only ASCII matters for the fields.
RECORD_CHARSET = "ISO-8859-1"

# A UTF-8 byte-order mark (EF BB BF read as ISO-8859-1) and white space
# before the first game tree.
LEADING_NOISE = r"^(?:\u00ef\u00bb\u00bf)?\s*"

# One token: a structural character, or a property identifier that is
# followed by its bracketed values.  Group 1 is the structural character or
# the identifier; group 2 (captured by look-ahead, so the value is still read
# with its escapes) is the part of the property's first value that is asked for.
_TOKEN = (
    r"(?s)([();]|[A-Za-z]++(?=\s*+\[))"
    r"(?:(?<=[A-Za-z])\s*+\[(?=(%s))(?:[^\]\\]++|\\.)*+\]\s*+(?:\[(?:[^\]\\]++|\\.)*+\]\s*+)*+)?"
)
TOKEN = _TOKEN % r"[^\]]?"
TOKEN_WITH_VALUE = _TOKEN % r"(?:[^\]\\]++|\\.)*+"

# One complete bracketed value.
VALUE = r"(?s)\[(?:[^\]\\]++|\\.)*+\]"

# A move among space-separated token names: exactly B or W.
MOVE_NAME = r"(?<= )[BW](?= )"


def record_text(content: Column) -> Column:
    """File bytes as text, with a leading byte-order mark and blanks removed."""
    return F.regexp_replace(F.decode(content, RECORD_CHARSET), LEADING_NOISE, "")


def token_names(text: Column) -> Column:
    """Names of all tokens in order: '(', ')', ';' or a property identifier."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 1)


def token_first_chars(text: Column) -> Column:
    """Per token, the first character of its first value ('' for structure)."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 2)


def token_values(text: Column) -> Column:
    """Per token, its first value as written ('' for structure)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_WITH_VALUE), 2)


def main_value(main: Column, values: Column, name: str) -> Column:
    """The first value of the first main-line property ``name``, without escaping backslashes; null if it has none."""
    at = F.array_position(main, name)
    return F.regexp_replace(F.when(at > 0, F.element_at(values, at.cast("int"))), r"(?s)\\(.)", "$1")


def own_charset(text: Column, content: Column) -> Column:
    """Text cut from a record, read as UTF-8 if the whole file is valid UTF-8."""
    return F.when(F.is_valid_utf8(content.cast("string")), F.encode(text, RECORD_CHARSET).cast("string")).otherwise(text)


def main_line(names: Column) -> Column:
    """Token names of the first game tree's main line (before the first ')')."""
    close = F.array_position(names, ")")
    return F.when(close > 0, F.slice(names, F.lit(1), (close - 1).cast("int"))).otherwise(names)


def move_count(main: Column) -> Column:
    """Number of main-line moves; passes count, setup stones do not."""
    joined = F.concat(F.lit(" "), F.array_join(main, " "), F.lit(" "))
    return F.size(F.regexp_extract_all(joined, F.lit(MOVE_NAME), 0)).cast("int")


def result_winner(main: Column, first_chars: Column) -> Column:
    """black/white/none from the first character of the first main-line RE value.

    ``first_chars`` holds the first characters of each token's value, or more of it.
    """
    at = F.array_position(main, "RE")
    first = F.lower(F.substring(F.when(at > 0, F.element_at(first_chars, at.cast("int"))), 1, 1))
    return (
        F.when(first == "b", F.lit("black"))
        .when(first == "w", F.lit("white"))
        .otherwise(F.lit("none"))
    )


def unparsable_reason(text: Column) -> Column:
    """Why a record text is not a readable SGF game tree, or null if it is.

    Reasons, first that applies: ``empty``; ``no_game`` (does not open with
    ``(`` and ``;``); ``open_value`` (a bracketed value inside the first tree
    never closes); ``open_tree`` (the first tree is never closed).  Text after
    the first tree does not matter.
    """
    # Drop complete values; an unclosed '[' survives and runs to the end.
    skeleton = F.regexp_replace(F.regexp_replace(text, VALUE, ""), r"[^()\[]", "")
    walk = F.aggregate(
        F.split(skeleton, ""),
        F.struct(F.lit(0).alias("depth"), F.lit(0).alias("state")),
        lambda acc, c: F.when(acc["state"] != 0, acc)
        .when(c == "(", F.struct((acc["depth"] + 1).alias("depth"), acc["state"].alias("state")))
        .when(
            c == ")",
            F.struct(
                (acc["depth"] - 1).alias("depth"),
                F.when(acc["depth"] == 1, F.lit(1)).otherwise(F.lit(0)).alias("state"),
            ),
        )
        .when(c == "[", F.struct(acc["depth"].alias("depth"), F.lit(2).alias("state")))
        .otherwise(acc),
    )
    return (
        F.when(text == "", F.lit("empty"))
        .when(~text.rlike(r"^\(\s*;"), F.lit("no_game"))
        .when(walk["state"] == 2, F.lit("open_value"))
        .when(walk["state"] == 0, F.lit("open_tree"))
    )
