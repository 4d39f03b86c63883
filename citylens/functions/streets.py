"""Canonical street keys, so differently spelled names of one street join."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Long street words and their short forms, applied in this order as plain substrings.
STREET_WORDS = [
    ("STREET", "ST"),
    ("AVENUE", "AVE"),
    ("WEST", "W"),
    ("EAST", "E"),
    ("SOUTH", "S"),
    ("NORTH", "N"),
    ("PARKWAY", "PKWY"),
    ("PLACE", "PL"),
]

# Ordinal endings removed after a digit, each at most once, in this order.
ORDINAL_AFTER_DIGIT = r"([0-9])(RD)?(ND)?(ST)?(TH)?"


def street_key(name: Column | str) -> Column:
    """Strip outer white space, upper-case, shorten street words, drop ordinal endings.

    There are no word boundaries: ``NORTHERN BLVD`` becomes ``NERN BLVD``.  The result is
    a join key, not a display name.  Inner spaces are kept as they are.
    """
    col = F.col(name) if isinstance(name, str) else name
    out = F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))
    for long_word, short_word in STREET_WORDS:
        out = F.replace(out, F.lit(long_word), F.lit(short_word))
    return F.regexp_replace(out, ORDINAL_AFTER_DIGIT, "$1")


def unordered_pair(a: Column, b: Column) -> tuple[Column, Column]:
    """The two values of an unordered pair, smaller first by byte order."""
    return F.least(a, b), F.greatest(a, b)
