"""Finite-number handling and Java-style number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INF = float("inf")
# A number as text: decimal or exponent form, optional sign, blanks around it
# and a carriage return at the very end (Spark's cast trims the blanks itself).
NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\r?$"


def is_finite(c: Column | str) -> Column:
    """True when ``c`` is a real number; null, NaN and the infinities are not.

    Spark orders NaN above +inf, so the two comparisons reject NaN as well; a
    null input yields null, which filters and ``when`` treat as false.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (c > F.lit(-_INF)) & (c < F.lit(_INF))


def finite_or_null(c: Column | str) -> Column:
    """``c`` when it is finite, else null, so aggregates skip NaN and infinities."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_finite(c), c)


def parse_double(c: Column | str) -> Column:
    """Text to a finite double, or null.

    Accepts decimal and exponent forms with an optional sign, surrounding
    blanks and a trailing carriage return.  Empty text, words, ``NaN`` and the
    infinities give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return finite_or_null(F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double")))


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform)."""
    return F.element_at(F.transform(F.array(value), body), 1)


def java_double_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, laid out as Java prints it.

    Values from 1e-3 up to 1e7 print as plain decimals with at least one digit
    after the point (``45.0``, ``19.120000000000005``); others use the ``1.0E7``
    form.  The digits are those of the first ``%.Ne`` rendering that parses back
    to the same double, so the text does not depend on the JVM's ``toString``.
    """
    x = F.col(c) if isinstance(c, str) else c
    renderings = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.printf(F.concat(F.lit("%."), p.cast("string"), F.lit("e")), x),
    )
    shortest = F.element_at(F.filter(renderings, lambda s: s.try_cast("double") == x), 1)

    def layout(sci: Column) -> Column:
        mant = F.substring_index(sci, "e", 1)
        parts = F.struct(
            F.regexp_replace(F.regexp_replace(mant, r"[-.]", ""), r"(?<=.)0+$", "").alias("d"),
            F.substring_index(sci, "e", -1).cast("int").alias("e"),
            mant.startswith("-").alias("neg"),
        )
        return _let(parts, _digits_text)

    text = _let(shortest, layout)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("NaN"))
        .when(x == F.lit(_INF), F.lit("Infinity"))
        .when(x == F.lit(-_INF), F.lit("-Infinity"))
        .when(x == 0, F.when(F.printf(F.lit("%e"), x).startswith("-"), "-0.0").otherwise("0.0"))
        .otherwise(text)
    )


def _digits_text(p: Column) -> Column:
    """Java layout of significant digits ``p.d`` with decimal exponent ``p.e``."""
    d, e = p["d"], p["e"]
    n = F.length(d)
    rest = F.lit(1000)
    plain_big = F.concat(
        F.rpad(d.substr(F.lit(1), e + 1), e + 1, "0"), F.lit("."),
        F.when(n > e + 1, d.substr(e + 2, rest)).otherwise(F.lit("0")),
    )
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), d)
    scientific = F.concat(
        d.substr(F.lit(1), F.lit(1)), F.lit("."),
        F.when(n > 1, d.substr(F.lit(2), rest)).otherwise(F.lit("0")),
        F.lit("E"), e.cast("string"),
    )
    body = (
        F.when((e >= 0) & (e < 7), plain_big)
        .when((e < 0) & (e >= -3), plain_small)
        .otherwise(scientific)
    )
    return F.concat(F.when(p["neg"], F.lit("-")).otherwise(F.lit("")), body)
