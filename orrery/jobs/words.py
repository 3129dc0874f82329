"""Word-list jobs: anagram classes, anagram pairs, and dictionary words inside article titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.jobs.articles import articles
from orrery.operators.anagrams import anagram_classes, anagram_pairs, distinct_words, fitting_words
from orrery.sources.tables import read_table


def _words(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_words(read_table(spark, folder, "lexicon"))


def anagram_groups(spark: SparkSession, folder: str) -> DataFrame:
    return anagram_classes(_words(spark, folder))


def word_anagrams(spark: SparkSession, folder: str) -> DataFrame:
    return anagram_pairs(_words(spark, folder))


def title_anagram_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct article title: dictionary words that fit in its letters, and what is left."""
    titles = articles(spark, folder).select(F.col("title").alias("phrase")).distinct()
    return fitting_words(titles, _words(spark, folder)).select(
        F.col("phrase").alias("title"), "word", "remainder")


# Equivalent SQL for DuckDB over a view named lexicon.
_SIGNED_WORDS_SQL = """
WITH words AS (SELECT DISTINCT word FROM lexicon WHERE length(word) > 0),
signed AS (SELECT word, array_to_string(list_sort(string_split(lower(word), '')), '') AS signature FROM words)"""

ANAGRAM_GROUPS_SQL = _SIGNED_WORDS_SQL + """
SELECT signature, list_sort(list(word)) AS words, count(*)::INTEGER AS n_words FROM signed GROUP BY signature"""

WORD_ANAGRAMS_SQL = _SIGNED_WORDS_SQL + """
SELECT a.word, b.word AS anagram FROM signed a JOIN signed b USING (signature)"""
