"""Text predicates and formats shared by the search and export jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches_ci(col: Column | str, term: Column | str) -> Column:
    """Case-insensitive LIKE match of ``term`` (text or a column) anywhere in ``col``.

    ``%`` and ``_`` in the term stay wildcards; a backslash, the LIKE escape character, is
    doubled and so stands for itself.
    """
    c = F.col(col) if isinstance(col, str) else col
    wanted = F.lit(term) if isinstance(term, str) else term
    return F.like(F.lower(c), F.lower(F.concat(F.lit("%"), F.replace(wanted, F.lit("\\"), F.lit("\\\\")), F.lit("%"))))


def strip_outer(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c)


def double_text(col: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, e.g. ``42.0`` or ``0.0002``.

    Only numbers beyond 18 decimals or 20 digits keep an exponent.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when(text.contains("E") & (plain.try_cast("double") == c), plain).otherwise(text)


def album_line(album_id: Column, title: Column, year: Column, artist: Column) -> Column:
    """Display line of a search hit: ``id - title (year) by artist``."""
    return F.format_string("%s - %s (%s) by %s", album_id, title, year, artist)


def coordinate_text(value: Column, decimals: int = 5) -> Column:
    """A coordinate with a fixed number of decimals and no grouping commas."""
    return F.format_string(f"%.{decimals}f", value)
