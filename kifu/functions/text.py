"""Text renderings used by reports and text sinks.

Tuples are written ``(a,b,c)`` with no quoting or spaces.  Float32 values are
written as the shortest decimal that reads back as the same float32, plain
with at least one fractional digit for 1e-3 <= |x| < 1e7 and in scientific
form ``d.dddE-n`` otherwise (the classic JVM float rendering).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Digits needed to tell every float32 apart.
FLOAT32_MAX_DIGITS = 9


def tuple_line(*cols: Column) -> Column:
    """'(' + values joined by ',' + ')'."""
    return F.concat(F.lit("("), F.concat_ws(",", *[c.cast("string") for c in cols]), F.lit(")"))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to ``width``; longer text is left as it is."""
    return F.when(F.length(text) < width, F.rpad(text, width, " ")).otherwise(text)


def _let(value: Column, body) -> Column:
    """Evaluate ``body`` on ``value`` once, binding it as a lambda variable."""
    return F.get(F.transform(F.array(value), body), 0)


def float32_text(value: Column) -> Column:
    """Shortest round-trip decimal text of a float32 value.

    Ties between two shortest candidates (only possible above 1e6, where the
    float spacing reaches the last digit) resolve upwards.
    """
    x = value.cast("float")
    ax = F.abs(x)
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(FLOAT32_MAX_DIGITS - 1)),
        lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), ax),
    )
    sci = F.get(F.filter(candidates, lambda s: s.cast("float") == ax), 0)

    def render(s: Column) -> Column:
        raw = F.regexp_replace(F.regexp_replace(F.regexp_extract(s, r"^([0-9.]+)e", 1), r"\.", ""), r"0+$", "")
        parts = F.struct(
            F.when(raw == "", F.lit("0")).otherwise(raw).alias("d"),
            F.regexp_extract(s, r"e([+-][0-9]+)$", 1).cast("int").alias("e"),
        )

        def layout(t: Column) -> Column:
            d, e = t["d"], t["e"]
            n = F.length(d)
            whole = F.substring(F.rpad(d, F.greatest(n, e + 1), F.lit("0")), F.lit(1), e + 1)
            frac = F.when(n > e + 1, F.substring(d, e + 2, FLOAT32_MAX_DIGITS + 2)).otherwise(F.lit("0"))
            tail = F.when(n > 1, F.substring(d, 2, FLOAT32_MAX_DIGITS)).otherwise(F.lit("0"))
            return (
                F.when(ax == 0, F.lit("0.0"))
                .when((ax >= 1e-3) & (ax < 1e7) & (e >= 0), F.concat(whole, F.lit("."), frac))
                .when((ax >= 1e-3) & (ax < 1e7), F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d))
                .otherwise(F.concat(F.substring(d, 1, 1), F.lit("."), tail, F.lit("E"), e.cast("string")))
            )

        return _let(parts, layout)

    body = _let(sci, render)
    return F.when(x.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.when(x < 0, F.lit("-")).otherwise(F.lit("")), body)
    )
