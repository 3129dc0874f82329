"""Words and letters of texts, as column expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character unchanged."""
    text = F.col(text) if isinstance(text, str) else text
    # Where all characters are ASCII, lower() does the same and is much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
