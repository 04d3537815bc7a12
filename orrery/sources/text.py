"""Text scan: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_text_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's text into lines, as a line reader of text files does.

    A line ends at LF, CR, or CR LF (one break). Breaks are not part of lines; text ending in a break has no empty
    line after it; an empty or null text has no lines; empty lines between breaks are kept. Output:
    ``(id, line_no, value)`` with ``line_no`` from 1. Each document is split inside its own task.
    """
    text = F.col(text_col)
    body = F.regexp_replace(text, "(\\r\\n|\\r|\\n)\\z", "")
    pieces = F.split(body, "\\r\\n|\\r|\\n", -1)
    lines = F.when(text.isNull() | (text == F.lit("")), F.array().cast("array<string>")).otherwise(pieces)
    return (docs.select(F.col(id_col), F.posexplode(lines).alias("pos", "value"))
            .select(F.col(id_col), (F.col("pos") + 1).cast("int").alias("line_no"), "value"))
