"""String expressions on whole texts: space tokens, code points, signatures, budgets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fifteen programming languages ranked by the article and question jobs, in
# vocabulary order (a language's position is its index in question vectors).
LANGUAGES = [
    "JavaScript", "Java", "PHP", "Python", "C#", "C++", "Ruby", "CSS",
    "Objective-C", "Perl", "Scala", "Haskell", "MATLAB", "Clojure", "Groovy",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_tokens(text) -> Column:
    """Tokens of ``text`` split on the single space character only (tabs do not split)."""
    return F.split(_col(text), " ", -1)


def code_points(text) -> Column:
    """The text as an array of one-code-point strings; an empty text gives an empty array."""
    t = _col(text)
    return F.when(F.length(t) > 0, F.split(t, "", -1)).otherwise(F.array().cast("array<string>"))


def sorted_chars(text) -> Column:
    """The text's code points sorted by code point and joined."""
    return F.array_join(F.array_sort(code_points(text)), "")


def simple_lower(text) -> Column:
    """Lower case by each code point alone: as many characters as before, and no special form at a word's end."""
    return F.array_join(F.transform(code_points(F.translate(_col(text), "İ", "i")), F.lower), "")


def letter_signature(word) -> Column:
    """Anagram signature: the word lower-cased per code point, its characters sorted."""
    return sorted_chars(simple_lower(word))


def remaining_budget(text, budget: int = 140) -> Column:
    """Characters left under ``budget``: the budget minus the text's code points."""
    return (F.lit(budget) - F.length(_col(text))).cast("int")


def budget_label(remaining, warn_at: int = 15) -> Column:
    """Traffic light for a remaining budget: green, orange from ``warn_at - 1`` to 0, red below."""
    r = _col(remaining)
    return (F.when(r >= warn_at, F.lit("green"))
            .when(r >= 0, F.lit("orange"))
            .otherwise(F.lit("red")))
