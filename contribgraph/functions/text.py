"""String expressions used by the link-file and page parsers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's ``str.strip()`` removes: Unicode white space plus the
# four ASCII information separators.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(sys.maxunicode + 1))))
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    The table is derived from the Unicode database rather than written out.
    """
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if ch.isdigit() and unicodedata.category(ch) == "Nd" and not ("0" <= ch <= "9"):
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _decimal_digit_table()


def strip_ws(col: Column) -> Column:
    """Remove outer white space the way Python's ``str.strip()`` does.

    Only the ends of a text are looked at, so long ones cost no more than short ones.
    """
    return F.trim(col, F.lit(WHITESPACE))


def parse_integer(col: Column) -> Column:
    """Read text as a signed decimal integer, or null when it is not one.

    Surrounding white space is allowed and any Unicode decimal digit counts by
    its value. Values outside the ``bigint`` range give null. Digits are only
    looked up in text that isn't a number in ASCII.
    """
    text = strip_ws(col)
    ascii_text = F.translate(text, _DIGITS_FROM, _DIGITS_TO)
    return (F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint"))
            .when(ascii_text.rlike(_PLAIN_INTEGER), ascii_text.try_cast("bigint")))


def split_tabs(col: Column) -> Column:
    """Split on every tab, keeping empty fields (like Python's ``split('\\t')``)."""
    return F.split(col, "\t", -1)
