"""Column expressions that clean list-valued text.

A store export writes name lists in many shapes: ``['A', 'B']``, ``A,B``,
``A;B``, ``A<br>B``, escaped markup, bold markers and parenthesised remarks.
``clean_list_column`` turns any of them into an array of raw pieces by applying
the steps below in a fixed order; the order matters (a bare ``[b]X[/b]`` loses
its outer brackets before the bold markers are removed). Every step is a
built-in Spark expression, so cleaning stays inside whole-stage code generation.

All replacements are global and case-sensitive, and NULL passes through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns in Java regex syntax. (?d) makes '.' stop only at a line feed;
# (?U) makes \s match every character with the Unicode White_Space property.
LIST_BRACKETS = "[]"
ESCAPE_TEXTS = r"\\[rnt]"  # the two-character texts \r, \n and \t
MARKUP = r"(?d)&amp;lt;.*?&amp;gt;|<.*?>|&amp;[a-z]+;"  # escaped tags, tags, escaped entities
BOLD_MARKERS = r"\[/?b\]"
PARENTHESISED = r"(?d)\(.*?\)"
LANGUAGE_MARKER = "#lang_"
WHITESPACE_RUN = r"(?U)\s+"
EDGE_BLANKS = " \r\n\t"  # trimmed from both ends before whitespace runs collapse
DELIMITER = ","


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_list_syntax(c: str | Column) -> Column:
    """Strip any run of '[' and ']' from both ends, then delete every apostrophe."""
    return F.translate(F.btrim(_col(c), F.lit(LIST_BRACKETS)), "'", "")


def escapes_to_delimiter(c: str | Column) -> Column:
    """Replace the literal texts backslash-r, backslash-n and backslash-t with a comma."""
    return F.regexp_replace(_col(c), ESCAPE_TEXTS, DELIMITER)


def markup_to_delimiter(c: str | Column) -> Column:
    """Replace tags, escaped tags and escaped entities with a comma, then every ';'."""
    return F.translate(F.regexp_replace(_col(c), MARKUP, DELIMITER), ";", DELIMITER)


def strip_annotations(c: str | Column) -> Column:
    """Delete bold markers, then each shortest parenthesised remark with its content."""
    return F.regexp_replace(F.regexp_replace(_col(c), BOLD_MARKERS, ""), PARENTHESISED, "")


def strip_marker(c: str | Column) -> Column:
    """Delete every language marker prefix."""
    return F.replace(_col(c), F.lit(LANGUAGE_MARKER), F.lit(""))


def split_delimited(c: str | Column) -> Column:
    """Split at every comma, keeping empty pieces and their order."""
    return F.split(_col(c), DELIMITER, -1)


def clean_list_column(c: str | Column) -> Column:
    """Turn dirty list text into an array of raw (untrimmed) name pieces.

    NULL gives NULL; ``[]`` gives one empty piece.
    """
    text = strip_list_syntax(c)
    text = escapes_to_delimiter(text)
    text = markup_to_delimiter(text)
    text = strip_annotations(text)
    text = strip_marker(text)
    return split_delimited(text)


def normalize_whitespace(c: str | Column) -> Column:
    """Trim space, CR, LF and tab from both ends, then collapse whitespace runs.

    Trimming comes first, so a leading no-break space becomes a leading space.
    """
    return F.regexp_replace(F.btrim(_col(c), F.lit(EDGE_BLANKS)), WHITESPACE_RUN, " ")


def is_non_blank(c: str | Column) -> Column:
    """True for text that is neither NULL nor empty; a lone space passes."""
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))
