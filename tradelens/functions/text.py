"""String column helpers that behave like the Python string methods the
trade and document rules are written in terms of."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters for which Python's str.isspace() is true, in code point
# order: TAB, LF, VT, FF, CR, the four information separators, SPACE, NEL,
# NO-BREAK SPACE, OGHAM SPACE MARK, EN QUAD .. HAIR SPACE, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.  Spark's trim() only removes ' '.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits, optional decimal point.
# No thousands separators, no spaces, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip``)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def is_blank(col: Column | str) -> Column:
    """True when the value is null or only white space."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def norm_cell(col: Column | str) -> Column:
    """A cell as compared for header matching: stripped, lowercased, null as ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(strip(F.coalesce(c, F.lit(""))))


def is_plain_decimal(col: Column | str) -> Column:
    """True when the text is a plain decimal number (null gives false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(PLAIN_DECIMAL), F.lit(False))


def plain_decimal_to_double(col: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(is_plain_decimal(c), c.try_cast("double"))


def last_segment(col: Column | str) -> Column:
    """The last '/'-separated segment of a path."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, "/", -1)


def stem(col: Column | str) -> Column:
    """The last path segment without its final suffix ('a/b.c.pdf' -> 'b.c').

    Like ``pathlib.PurePath.stem``: a leading dot does not start a suffix.
    """
    name = last_segment(col)
    return F.regexp_replace(name, r"(?<=.)\.[^.]*\z", "")


def fixed_places(col: Column | str, places: int) -> Column:
    """A plain decimal number of any length with exactly ``places`` decimals, as text, rounded half-up.
    Works on the digits, as no number type holds all of them."""
    c = F.col(col) if isinstance(col, str) else col
    whole = F.regexp_replace(F.regexp_extract(c, r"^[+-]?0*([0-9]*)", 1), r"^\z", "0")
    rest = F.rpad(F.regexp_extract(c, r"\.([0-9]*)", 1), places + 1, "0")
    digits = F.concat(whole, F.substring(rest, 1, places))
    # One more in the last place: nines at the end become zeros, and the digit before them grows.
    # Each step stands in the expression once or a few times, as copies of copies would multiply.
    padded = F.concat(F.lit("0"), digits)
    grown = F.concat(
        F.regexp_extract(padded, r"^(.*)[0-8]9*\z", 1),
        F.translate(F.regexp_extract(padded, r"([0-8])9*\z", 1), "012345678", "123456789"),
        F.translate(F.regexp_extract(padded, r"[0-8](9*)\z", 1), "9", "0"))
    up = F.substring(rest, places + 1, 1) >= "5"
    found = F.regexp_replace(F.when(up, grown).otherwise(padded), rf"^0?([0-9]+)([0-9]{{{places}}})\z", "$1.$2")
    return F.regexp_replace(F.concat(F.when(c.startswith("-"), "-").otherwise(""), found), r"^-(?=[0.]*\z)", "")
