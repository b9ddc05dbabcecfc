"""Text cleaning expressions: null tokens, Unicode-aware stripping, codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareplane.contract import NULL_TOKENS

# The characters Python's str.strip() removes: ASCII controls 0x09-0x0D and
# 0x1C-0x1F, space, next line, no-break space, Ogham space, the general
# punctuation spaces 0x2000-0x200A, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text equals one of the null spellings exactly."""
    c = as_col(c)
    return F.when(~c.isin(*tokens), c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any Unicode kind (no regex)."""
    return F.btrim(as_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    c = as_col(c)
    return F.when(c != "", c)


def clean_code(c: Column | str) -> Column:
    """An airport code: null tokens and blanks become null, edges stripped, upper case.

    ``NAN`` is a code, not a null spelling, and inner characters are kept.
    """
    return blank_to_null(F.upper(strip_space(null_if_token(c))))
