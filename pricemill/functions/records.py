"""Parsing raw comma-separated price lines with column expressions.

A landed price line has 14 positional fields and no quoting.  These helpers
split it, convert the fields and name the first reason a line is unusable,
all as JVM-side expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import (
    NUMERIC_FIELDS,
    REASON_BAD_DATE,
    REASON_BAD_PRICE,
    REASON_TOO_FEW_FIELDS,
)
from .numbers import NUMBER_PATTERN, finite_or_null, is_finite, parse_double

N_FIELDS = 14
FIELD_NAMES = [f"f{i}" for i in range(1, N_FIELDS + 1)]
# Fields of high, low and close (1-based) must be finite for a usable line.
PRICE_FIELD_POSITIONS = (4, 5, 6)
MIN_FIELDS = 6
# A trade date field: yyyy-MM-dd, with a carriage return allowed at the very end.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\r?$"


def field_array(line: Column | str, sep: str = ",") -> Column:
    """The ``sep``-separated fields of ``line``; fields past the 14th are folded
    into one trailing element so long lines cost no extra array work."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(line, re.escape(sep), N_FIELDS + 1)


def nth_field(fields: Column, n: int) -> Column:
    """Field ``n`` (1-based) as written, or null past the end of the line."""
    return F.get(fields, n - 1)


def drop_line_end(c: Column) -> Column:
    """Remove a carriage return left at the end of a line or field."""
    return F.regexp_replace(c, r"\r$", "")


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text with a real month and day as a date, else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c.substr(1, 10), "yyyy-MM-dd"))


_F, _N = "_fields", "_numbers"


def _number_or_null(text: Column) -> Column:
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def with_line_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_fields`` (the split line) and ``_numbers2``..``_numbers13`` (fields
    3 to 14 as doubles, null where not a number), so later expressions read
    these columns instead of splitting and parsing the line again."""
    split = lines.withColumn(_F, field_array(line_col))
    numbers = [_number_or_null(F.get(F.col(_F), i)).alias(f"{_N}{i}") for i in range(2, N_FIELDS)]
    return split.select("*", *numbers)


def _reason_from_fields() -> Column:
    fields = F.col(_F)
    bad_price = None
    for pos in PRICE_FIELD_POSITIONS:
        bad = ~F.coalesce(is_finite(F.col(f"{_N}{pos - 1}")), F.lit(False))
        bad_price = bad if bad_price is None else (bad_price | bad)
    # The split keeps at most 15 parts, so fewer than six parts means fewer than six fields.
    return (
        F.when(F.size(fields) < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(parse_iso_date(F.get(fields, 1)).isNull(), F.lit(REASON_BAD_DATE))
        .when(bad_price, F.lit(REASON_BAD_PRICE))
    )


def with_reason(lines: DataFrame, line_col: str = "line", reason_col: str = "reason") -> DataFrame:
    """``lines`` plus the first reason each line cannot be used (null when valid)."""
    annotated = with_line_fields(lines, line_col)
    return annotated.select(*lines.columns, _reason_from_fields().alias(reason_col))


def malformed_reason(line: Column | str) -> Column:
    """Column form of the reason check, for single expressions over a line.

    ``too_few_fields`` (fewer than six fields, blank lines included), then
    ``bad_date`` (field 2 not a real ``yyyy-MM-dd`` date, so header lines land
    here), then ``bad_price`` (high, low or close empty or not a finite number).
    Tables of lines should use :func:`with_reason`, which parses each line once.
    """
    line = F.col(line) if isinstance(line, str) else line
    fields = field_array(line)
    bad_price = None
    for pos in PRICE_FIELD_POSITIONS:
        missing = parse_double(nth_field(fields, pos)).isNull()
        bad_price = missing if bad_price is None else (bad_price | missing)
    return (
        F.when(F.size(fields) < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
        .when(parse_iso_date(nth_field(fields, 2)).isNull(), F.lit(REASON_BAD_DATE))
        .when(bad_price, F.lit(REASON_BAD_PRICE))
    )


def split_fields(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no"), sep: str = ",",
) -> DataFrame:
    """Positional string fields ``f1`` to ``f14`` of each line, unchanged.

    ``sep`` is the field separator (a comma for price files; a tab or a space
    for report lines).  Blanks, quotes and a trailing carriage return are kept;
    a field beyond the end of the line is null and an empty field is the empty
    string.
    """
    split = lines.select(*keep, field_array(line_col, sep).alias(_F))
    return split.select(
        *keep, *[nth_field(F.col(_F), i + 1).alias(name) for i, name in enumerate(FIELD_NAMES)]
    )


def cast_fields(fields: DataFrame, keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Typed bar columns from ``f1``..``f14``: ticker as written, a strict date,
    and finite doubles (null where a value does not parse)."""
    return fields.select(
        *keep,
        F.col("f1").alias("ticker"),
        parse_iso_date("f2").alias("trade_date"),
        *[parse_double(f"f{i + 3}").alias(name) for i, name in enumerate(NUMERIC_FIELDS)],
    )


def typed_columns() -> list[Column]:
    """Bar columns read from ``_fields``/``_numbers`` of :func:`with_line_fields`,
    where a trailing carriage return is not part of the last field."""
    fields = F.col(_F)
    return [
        F.get(fields, 0).alias("ticker"),
        parse_iso_date(F.get(fields, 1)).alias("trade_date"),
        *[finite_or_null(F.col(f"{_N}{i + 2}")).alias(name) for i, name in enumerate(NUMERIC_FIELDS)],
    ]


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """Typed bar columns straight from raw lines, each line split and parsed once."""
    return with_line_fields(lines, line_col).select(*keep, *typed_columns())


def classify(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("file_path", "line_no", "line")) -> DataFrame:
    """``keep`` columns, the typed bar columns and ``reason`` of every line."""
    return with_line_fields(lines, line_col).select(*keep, *typed_columns(), _reason_from_fields().alias("reason"))
