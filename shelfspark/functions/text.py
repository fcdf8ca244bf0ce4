"""Text parsing expressions for planogram files, item widths and sales labels."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^([0-9]+(\.[0-9]+)?|\.[0-9]+)$"

# Width as typed in the item master: a decimal number, optionally followed by
# spaces and one inch unit (in, in., inch, inches or ") in any case.
WIDTH_PATTERN = r'(?i)^([0-9]+(?:\.[0-9]+)?|\.[0-9]+)(?: *(?:in|in\.|inch|inches|"))?$'

# The older width rule: the leftmost match of digits, any one character, digits.
LEGACY_WIDTH_PATTERN = r"(\d+.\d+)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c) -> Column:
    """NULL for a NULL cell or one that is empty after trimming spaces; else the trimmed text."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def decimal_or_null(c, dtype: str = "double") -> Column:
    """The text as a number when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.cast(dtype))


def planogram_key(file_col) -> Column:
    """Planogram key from a file path: after the last '/', before the first
    '.', after the last '-'; an integer of 1 to 18 digits, else NULL.

    Folders never matter, so dots in folder names cannot cut the key.
    """
    name = F.substring_index(_col(file_col), "/", -1)
    stem = F.substring_index(name, ".", 1)
    tail = F.substring_index(stem, "-", -1)
    return F.when(tail.rlike(r"^[0-9]{1,18}$"), tail.cast("bigint"))


def width_inches(text_col) -> Column:
    """Shelf width in inches from typed text such as '3.5 in', '12', '.75' or
    '4.250 inches'; NULL for fractions ('3 1/2'), commas ('3,5'), 'N/A' or
    empty text."""
    t = strip_space(text_col)
    number = F.regexp_extract(t, WIDTH_PATTERN, 1)
    return F.when(t.rlike(WIDTH_PATTERN), number.cast("double"))


def legacy_width_inches(text_col) -> Column:
    """Width as the older rule reads it: the leftmost greedy match of
    digits-any character-digits, kept only when that match is a number.
    '12' and '.75' have no match; '3 1/2' matches '3 1', which is not a number."""
    m = F.regexp_extract(_col(text_col), LEGACY_WIDTH_PATTERN, 1)
    return F.when(m.rlike(r"^[0-9]+[.0-9][0-9]+$"), m.cast("double"))


def product_brand_text(label_col, separator: str = " - ") -> Column:
    """The raw second field of a '<text> - <brand>' label; NULL if there is none."""
    parts = F.split(_col(label_col), re.escape(separator), -1)
    return F.try_element_at(parts, F.lit(2))
