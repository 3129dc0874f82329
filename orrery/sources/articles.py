"""Article dump parsing: one ``<page> <title>T</title><text>X</text>  </page>`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "</title><text>"
TITLE_START = 14   # characters before the title: "<page> <title>"
TEXT_TAIL = 16     # characters after the text: "</text>  </page>"


def _marker_pos() -> F.Column:
    """1-based position of the first marker at or after the title start, 0 when absent."""
    return F.locate(MARKER, F.col("line"), TITLE_START + 1)


def parse_article_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``(line_no, line)`` rows into articles ``(line_no, title, text)`` and rejects.

    A line is an article when the marker starts at character 14 or later; the
    title runs from character 14 to the marker and the text from after the
    marker to 16 characters before the end.  Nothing is trimmed or normalised.
    Rejects keep ``(line_no, line, reason)``.
    """
    marked = lines.select("line_no", "line", _marker_pos().alias("_m"))
    line = F.col("line")
    m = F.col("_m")
    text_start = m + len(MARKER)
    text_len = F.greatest(F.length(line) - TEXT_TAIL - text_start + 1, F.lit(0))
    articles = marked.where(m > 0).select(
        "line_no",
        line.substr(F.lit(TITLE_START + 1), m - (TITLE_START + 1)).alias("title"),
        line.substr(text_start, text_len).alias("text"))
    rejects = marked.where(m == 0).select(
        "line_no", "line",
        F.when(F.length(line) == 0, F.lit("empty line"))
         .otherwise(F.lit("no title/text marker")).alias("reason"))
    return articles, rejects
