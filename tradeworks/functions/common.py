"""Small Column helpers shared by all jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: Column | str) -> Column:
    """Codes compare trimmed and upper-cased, as the source collation compares them."""
    return F.upper(F.trim(col_of(c)))


def blank(c: Column | str) -> Column:
    """NULL or empty after trimming."""
    c = col_of(c)
    return c.isNull() | (F.trim(c) == "")


def null_or_empty(c: Column | str) -> Column:
    """NULL or exactly '' (no trimming)."""
    c = col_of(c)
    return c.isNull() | (c == "")


def currency(c: Column | str, default: str = "KRW") -> Column:
    """Currency code trimmed and upper-cased; NULL or blank means ``default``."""
    code = F.upper(F.trim(col_of(c)))
    return F.when(code.isNull() | (code == ""), F.lit(default)).otherwise(code)


def is_foreign(c: Column | str) -> Column:
    """Currency set and not won: trimmed upper code neither NULL, '' nor 'KRW'."""
    code = F.upper(F.trim(col_of(c)))
    return F.coalesce(code.isNotNull() & (code != "") & (code != "KRW"), F.lit(False))


def dec(c: Column | str, precision: int, scale: int) -> Column:
    return col_of(c).cast(f"decimal({precision},{scale})")


def zero_if_null(c: Column | str, precision: int, scale: int) -> Column:
    return F.coalesce(dec(c, precision, scale), F.lit(0).cast(f"decimal({precision},{scale})"))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """Hours from ``earlier`` to ``later`` as double, exact to the microsecond."""
    micros = F.timestamp_diff("MICROSECOND", col_of(earlier), col_of(later))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def json_objects(c: Column | str, schema: str) -> Column:
    """Elements of a JSON array as structs of ``schema`` (``struct<...>``), NULL for broken text.

    Each element is parsed by itself: one that is no object has NULL fields
    and leaves the others as they are.
    """
    return F.transform(F.from_json(col_of(c), "array<string>"), lambda e: F.from_json(e, schema))
