"""Column expressions for line keys, number text and CSV fields.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, in code point order: tab, LF,
# vertical tab, form feed, CR, the four information separators 0x1C-0x1F, space,
# next line 0x85, no-break space 0xA0, Ogham space mark 0x1680, the eleven spaces
# 0x2000-0x200A, line and paragraph separators 0x2028-0x2029, narrow no-break space
# 0x202F, medium mathematical space 0x205F and ideographic space 0x3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A base-10 integer: optional sign, ASCII digits, leading zeros allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A two-decimal position: optional sign, 1 to 5 integer digits, up to 2 decimals.
POSITION_PATTERN = r"^[+-]?[0-9]{1,5}(\.[0-9]{1,2})?\z"


def strip_ws(c: Column | str) -> Column:
    """Remove Unicode white space from both ends, like Python's ``str.strip()``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.btrim(col, F.lit(WHITESPACE))


def parse_int64(c: Column) -> Column:
    """Text as BIGINT by the key rule (sign, ASCII digits, 64 bits), else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int32(c: Column) -> Column:
    """Text as INT (sign, ASCII digits, 32 bits), else null."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def first_field(c: Column) -> Column:
    """The text before the first comma (all of it when there is none)."""
    return F.substring_index(c, ",", 1)


def fixed2(c: Column, binary_float: bool = False) -> Column:
    """A number as text with exactly two decimals and no grouping: 1.00, 10000.00.

    Decimals and integers print exactly. Doubles (``binary_float``) round their exact
    binary value half to even, as Python's ``:.2f`` does: 2.675 prints 2.67.
    """
    if binary_float:
        return F.call_function("format_number", c, F.lit("0.00"))
    return c.cast("decimal(38,2)").cast("string")


def shortest_decimal(c: Column) -> Column:
    """A scale-2 decimal in the shortest text that keeps one decimal: 12.0, 12.5, 12.05."""
    return F.regexp_replace(c.cast("decimal(38,2)").cast("string"), r"(\.[0-9])0$", "$1")


def csv_field(c: Column) -> Column:
    """A value as a minimally quoted CSV field (RFC 4180, Python's default dialect).

    Quoted only when it holds a comma, double quote, CR or LF; quotes inside are
    doubled. A null is an empty field.
    """
    s = F.coalesce(c.cast("string"), F.lit(""))
    needs = s.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(s)
