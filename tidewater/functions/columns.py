"""Column-expression helpers shared by the jobs. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or exponent decimal number, ASCII digits only ("1", "-2.5", ".5", "1.31e3").
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def full_match(col: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern`` (Java regex, anchored at both ends).

    Java's ``\\S`` and ``\\d`` are ASCII classes, so U+3000 counts as a non-space
    character, as the extraction rules require.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"\A(?:" + pattern + r")\z")


def parse_decimal(col: Column | str, strip: bool = False) -> Column:
    """The value of a decimal-number string as a finite double, else NULL.

    ``strip`` allows blanks around the number. 'NaN', 'Infinity', hex and
    anything with stray characters give NULL, as do values that overflow.
    """
    c = F.col(col) if isinstance(col, str) else col
    if strip:
        c = F.trim(c)
    value = c.try_cast("double")
    ok = full_match(c, DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf")))
    return F.when(ok, value)


def is_decimal(col: Column | str, strip: bool = False) -> Column:
    """True when ``parse_decimal`` gives a value; NULL input gives False."""
    return F.coalesce(parse_decimal(col, strip).isNotNull(), F.lit(False))


def euclid(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Plain Euclidean distance of two 2-D points."""
    dx = x1 - x2
    dy = y1 - y2
    return F.sqrt(dx * dx + dy * dy)
