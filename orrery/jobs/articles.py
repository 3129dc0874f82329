"""Article dump jobs: parsing, language ranking, inverted index, bracket and symbol audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.text import LANGUAGES, space_tokens
from orrery.operators.ranking import rank_small, rank_terms, term_counts, term_mentions, with_zero_terms
from orrery.operators.sequence import bracket_balance
from orrery.operators.symbols import symbol_counts
from orrery.session import new_run_dir
from orrery.sources.articles import parse_article_lines
from orrery.sources.sinks import write_quarantine, write_table
from orrery.sources.tables import read_table


KEYWORDS = 10


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted articles ``(line_no, title, text)`` of the dump in ``folder``."""
    return parse_article_lines(read_table(spark, folder, "article_lines"))[0]


def article_parse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse the dump, quarantine lines without the title/text marker, write both tables."""
    out = out_dir or new_run_dir(spark, "article_parse")
    parsed, rejects = parse_article_lines(read_table(spark, folder, "article_lines"))
    write_quarantine(rejects, f"{out}/rejected_lines")
    return write_table(parsed, f"{out}/articles")


def _mentions(spark: SparkSession, folder: str) -> DataFrame:
    return term_mentions(articles(spark, folder), LANGUAGES, keep=["line_no", "title"])


def language_rank(spark: SparkSession, folder: str) -> DataFrame:
    """All fifteen languages ranked by mentioning articles, zero counts kept."""
    counts = with_zero_terms(term_counts(_mentions(spark, folder)), LANGUAGES)
    return rank_terms(counts).select(F.col("term").alias("language"), "articles", "rank")


def language_rank_present(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass ranking of the languages at least one article mentions."""
    counts = term_counts(_mentions(spark, folder))
    return rank_terms(counts).select(F.col("term").alias("language"),
                                     F.col("articles").cast("long").alias("articles"), "rank")


def language_index(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Inverted index ``(language, line_no, title)``, written partitioned by language."""
    out = out_dir or new_run_dir(spark, "language_index")
    index = _mentions(spark, folder).select(F.col("term").alias("language"), "line_no", "title")
    written = write_table(index, f"{out}/index", partition_by=["language"])
    return written.select("language", "line_no", "title")


def article_bracket_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per article: bracket count, unmatched opens and closes, and whether they nest."""
    b = bracket_balance("text").alias("b")
    return articles(spark, folder).select("line_no", b).select(
        "line_no", "b.brackets", "b.unmatched_open", "b.unmatched_close",
        ((F.col("b.unmatched_open") == 0) & (F.col("b.unmatched_close") == 0)).alias("balanced"))


def char_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every code point over all article texts, rarest first."""
    counts = symbol_counts(articles(spark, folder), "text")
    return rank_small(counts, [F.col("occurrences").asc(), F.col("symbol").asc()]).select(
        "symbol", F.col("occurrences").cast("long").alias("occurrences"), "rank")


def article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The words that set each article apart: frequent in it and found in few others.

    Words are counted for each article first, so how often one stands in a text does not matter to the later steps.
    A word's score is its count times the logarithm of how rare articles with it are.
    """
    found = articles(spark, folder)
    words = found.select("line_no", "title", F.explode(space_tokens("text")).alias("word")).where("word <> ''")
    counts = words.groupBy("line_no", "title", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_articles"))
    rarity = F.log(F.lit(float(found.count())) / F.col("_articles"))
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("occurrences") * rarity, 6))
    best = Window.partitionBy("line_no").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= KEYWORDS)
            .select("line_no", "title", "rank", "word", "occurrences", "score"))


# Equivalent SQL for DuckDB for the article jobs, over a view named article_lines.
_PARSED_ARTICLES_SQL = """
WITH marked AS (
    SELECT line_no, line, instr(substr(line, 15), '</title><text>') AS m FROM article_lines
), articles AS (
    SELECT line_no,
           substr(line, 15, m - 1) AS title,
           substr(line, 28 + m, greatest(length(line) - 16 - (28 + m) + 1, 0)) AS text
    FROM marked WHERE m > 0
)"""

_LANGUAGES_SQL = ", ".join(f"('{name}')" for name in LANGUAGES)

ARTICLE_PARSE_SQL = _PARSED_ARTICLES_SQL + "\nSELECT line_no, title, text FROM articles"

LANGUAGE_MENTIONS_SQL = _PARSED_ARTICLES_SQL + f""",
vocab(language) AS (VALUES {_LANGUAGES_SQL}),
mentions AS (
    SELECT v.language, a.line_no, a.title
    FROM articles a, vocab v
    WHERE list_contains(string_split(a.text, ' '), v.language)
)"""

LANGUAGE_RANK_SQL = LANGUAGE_MENTIONS_SQL + """
SELECT v.language, count(m.line_no)::BIGINT AS articles,
       (row_number() OVER (ORDER BY count(m.line_no) DESC, v.language))::INTEGER AS rank
FROM vocab v LEFT JOIN mentions m ON m.language = v.language
GROUP BY v.language"""

LANGUAGE_RANK_PRESENT_SQL = LANGUAGE_MENTIONS_SQL + """
SELECT language, count(*)::BIGINT AS articles,
       (row_number() OVER (ORDER BY count(*) DESC, language))::INTEGER AS rank
FROM mentions GROUP BY language"""

LANGUAGE_INDEX_SQL = LANGUAGE_MENTIONS_SQL + "\nSELECT language, line_no, title FROM mentions"

BRACKET_BALANCE_SQL = _PARSED_ARTICLES_SQL + """,
chars AS (
    SELECT line_no, ch, pos FROM articles,
    LATERAL (SELECT unnest(regexp_split_to_array(regexp_replace(text, '[^()]', '', 'g'), '')) AS ch,
                    generate_subscripts(regexp_split_to_array(regexp_replace(text, '[^()]', '', 'g'), ''), 1) AS pos)
    WHERE ch <> ''
), depth AS (
    SELECT line_no, ch, sum(CASE WHEN ch = '(' THEN 1 ELSE -1 END) OVER (PARTITION BY line_no ORDER BY pos) AS d
    FROM chars
), per_article AS (
    SELECT line_no, count(*) AS brackets, sum(CASE WHEN ch = '(' THEN 1 ELSE -1 END) AS total,
           least(min(d), 0) AS low
    FROM depth GROUP BY line_no
)
SELECT a.line_no,
       coalesce(p.brackets, 0)::BIGINT AS brackets,
       coalesce(p.total - p.low, 0)::BIGINT AS unmatched_open,
       coalesce(-p.low, 0)::BIGINT AS unmatched_close,
       coalesce(p.total - p.low, 0) = 0 AND coalesce(-p.low, 0) = 0 AS balanced
FROM articles a LEFT JOIN per_article p USING (line_no)"""

CHAR_FREQUENCIES_SQL = _PARSED_ARTICLES_SQL + """,
chars AS (SELECT unnest(regexp_split_to_array(text, '')) AS symbol FROM articles WHERE length(text) > 0)
SELECT symbol, count(*)::BIGINT AS occurrences,
       (row_number() OVER (ORDER BY count(*), symbol))::INTEGER AS rank
FROM chars GROUP BY symbol"""

ARTICLE_KEYWORDS_SQL = _PARSED_ARTICLES_SQL + f""",
words AS (
    SELECT line_no, title, unnest(string_split(text, ' ')) AS word FROM articles
), counts AS (
    SELECT line_no, any_value(title) AS title, word, count(*)::BIGINT AS occurrences
    FROM words WHERE word <> '' GROUP BY line_no, word
), scored AS (
    SELECT *, round(occurrences * ln((SELECT count(*) FROM articles)::DOUBLE / count(*) OVER (PARTITION BY word)), 6) AS score
    FROM counts
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY line_no ORDER BY score DESC, word))::INTEGER AS rank FROM scored
)
SELECT line_no, title, rank, word, occurrences, score FROM ranked WHERE rank <= {KEYWORDS}"""
