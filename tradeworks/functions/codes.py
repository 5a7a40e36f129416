"""Document codes: prefix + two-digit year + a sequence of at least four digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeworks.functions.common import col_of, norm_code

# Code prefix of each document table.
PREFIX = {"PI": "pi_code", "PO": "po_code", "CI": "ci_code", "PL": "pl_code"}


def code_pattern(prefix: str) -> str:
    return rf"^{prefix}([0-9]{{2}})([0-9]{{4,}})\z"


def code_valid(c: Column | str, prefix: str) -> Column:
    return F.coalesce(norm_code(c).rlike(code_pattern(prefix)), F.lit(False))


def code_year(c: Column | str, prefix: str) -> Column:
    """The two year digits as text, NULL for a malformed code."""
    n = norm_code(c)
    return F.when(code_valid(c, prefix), F.regexp_extract(n, code_pattern(prefix), 1))


def code_seq(c: Column | str, prefix: str) -> Column:
    """The sequence as a number, NULL for a malformed code (or one too long for BIGINT)."""
    n = norm_code(c)
    return F.when(code_valid(c, prefix),
                  F.regexp_extract(n, code_pattern(prefix), 2).try_cast("bigint"))


def make_code(prefix: Column | str, yy: Column | str, seq: Column | str) -> Column:
    """prefix + yy + seq zero-padded to at least four digits."""
    s = col_of(seq).cast("string")
    padded = F.when(F.length(s) < 4, F.lpad(s, 4, "0")).otherwise(s)
    return F.concat(col_of(prefix), col_of(yy), padded)
