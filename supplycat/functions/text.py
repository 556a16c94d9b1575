"""Text cleaning and code slicing as built-in column expressions (no Python UDFs).

Spark string positions start at 1. Regular expressions are Java patterns and
work on code points, so a supplementary character counts as one character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from exported text: tab, LF, VT, FF, CR, U+0085 and the
# Unicode separators Zs, Zl and Zp.
WS_CLASS = r"[\x09-\x0D\x{85}\p{Z}]"
EDGE_WS = rf"\A{WS_CLASS}+|{WS_CLASS}+\z"

# Characters that XML 1.0 does not allow. Everything outside tab, LF, CR,
# U+0020-U+D7FF and U+E000-U+FFFD is removed, supplementary characters included.
NOT_XML_BMP = r"[^\x09\x0A\x0D\x{20}-\x{D7FF}\x{E000}-\x{FFFD}]"

# Control characters counted by the text profile (all C0 controls except
# tab, LF and CR, plus DEL).
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: Column | str) -> Column:
    """Remove white space (see WS_CLASS) at both ends; NULL stays NULL."""
    return F.regexp_replace(_c(c), EDGE_WS, "")


def clean_text(c: Column | str) -> Column:
    """NULL becomes empty text, then white space is trimmed at both ends."""
    return trim_ws(F.coalesce(_c(c), F.lit("")))


def strip_invalid_xml(c: Column | str) -> Column:
    """Delete every character XML 1.0 forbids (and supplementary characters); tab, LF, CR stay."""
    return F.regexp_replace(_c(c), NOT_XML_BMP, "")


def first_line(c: Column | str) -> Column:
    """Cut text before its first CR LF pair; a lone CR or LF stays."""
    return F.substring_index(_c(c), "\r\n", 1)


def department_number(c: Column | str) -> Column:
    """First five characters of a charge code, or all of a shorter one."""
    return F.substring(_c(c), 1, 5)


def hcpcs_code(c: Column | str) -> Column:
    """Characters 16-20 of a charge code with 20 or more characters, else the code itself.

    Applied to the code as stored: a 14-character code padded with blanks to
    20 characters therefore yields blanks (empty after trimming).
    """
    c = _c(c)
    return F.when(F.length(c) >= 20, F.substring(c, 16, 5)).otherwise(c)


def unit_abbreviation(c: Column | str) -> Column:
    """Characters 7-8 of a unit code with 8 or more characters (PKGU10EA gives EA), else the code."""
    c = _c(c)
    return F.when(F.length(c) >= 8, F.substring(c, 7, 2)).otherwise(c)


def rtrim_spaces(c: Column | str) -> Column:
    """Remove trailing blanks (U+0020 only), as fixed-width text comparison does."""
    return F.rtrim(_c(c))


def match_key(c: Column | str, case_sensitive: bool = False) -> Column:
    """Text equality key that ignores trailing blanks and, by default, case; NULL stays NULL."""
    k = rtrim_spaces(c)
    return k if case_sensitive else F.lower(k)


def has_text(c: Column | str) -> Column:
    """True when the value is non-NULL and not empty after removing trailing blanks."""
    return F.coalesce(F.length(rtrim_spaces(c)) > 0, F.lit(False))


def feed_safe(c: Column | str) -> Column:
    """Replace each tab, CR or LF inside a field with one space so a delimited line stays intact."""
    return F.translate(_c(c), "\t\r\n", "   ")
