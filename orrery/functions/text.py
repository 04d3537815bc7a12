"""Tokenizers of the two word-count rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space rule: words are maximal runs of characters other than these five
# (space, tab, line feed, carriage return, form feed).
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]+"


def whitespace_pieces(col: Column) -> Column:
    """Split a line at runs of white space; the pieces are the words plus possibly empty first and last pieces.

    Exploding this and dropping empty pieces keeps the work inside whole-stage code generation, which a
    higher-order ``filter`` over the array would not.
    """
    return F.split(col, WHITESPACE_CLASS, -1)


def whitespace_words(col: Column) -> Column:
    """Array of the words of a line under the white-space rule; no word is empty. Null gives null."""
    return F.filter(whitespace_pieces(col), lambda w: w != F.lit(""))


def space_words(col: Column) -> Column:
    """Array of the words of a line split at every single space, as Java's ``String.split(" ")`` does.

    Trailing spaces are removed first, then every space separates, so leading or doubled spaces make empty
    words. An empty line is one empty word; a line of spaces only has no words. Tabs and other characters stay
    inside words. Null gives null.
    """
    trimmed = F.rtrim(col)
    return (F.when(col == F.lit(""), F.array(F.lit("")))
            .when(trimmed == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))
