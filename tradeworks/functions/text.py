"""Text rules: contact formats, HS codes, size specs and safe file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradeworks.functions.common import blank, col_of

# local@domain: exactly one '@', no whitespace, a dot somewhere in the domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]*\.[^@\s]*\z"
# Phone: digits, spaces, '+', '-', '(' and ')' only.
TEL_CHARS_PATTERN = r"^[0-9 +()\-]+\z"
# HS code: four digits, a dot, two to six digits.
HS_CODE_PATTERN = r"^[0-9]{4}\.[0-9]{2,6}\z"
# Characters not allowed in file names: \ / : * ? " < > | and control characters.
UNSAFE_FILENAME_PATTERN = r'[\\/:*?"<>|\p{Cc}]'


def email_ok(c: Column | str) -> Column:
    return F.trim(col_of(c)).rlike(EMAIL_PATTERN)


def tel_ok(c: Column | str) -> Column:
    t = F.trim(col_of(c))
    digits = F.length(F.regexp_replace(t, r"[^0-9]", ""))
    return t.rlike(TEL_CHARS_PATTERN) & digits.between(7, 15)


def hs_code_ok(c: Column | str) -> Column:
    return F.trim(col_of(c)).rlike(HS_CODE_PATTERN)


def size_spec(width: Column | str, depth: Column | str, height: Column | str) -> Column:
    """'W × D × H mm' when all three sizes are known, else NULL."""
    w, d, h = col_of(width), col_of(depth), col_of(height)
    return F.when(w.isNotNull() & d.isNotNull() & h.isNotNull(),
                  F.concat(w.cast("string"), F.lit(" × "), d.cast("string"), F.lit(" × "),
                           h.cast("string"), F.lit(" mm")))


def safe_file_name(code: Column | str, name: Column | str, ext: str = ".pdf") -> Column:
    """code, plus '_' and the name when present, unsafe characters replaced by '_'."""
    base = F.when(blank(name), F.trim(col_of(code))).otherwise(
        F.concat(F.trim(col_of(code)), F.lit("_"), F.trim(col_of(name))))
    return F.concat(F.regexp_replace(base, UNSAFE_FILENAME_PATTERN, "_"), F.lit(ext))
