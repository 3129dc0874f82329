"""Question/answer jobs: parsing, question-answer join, best scores, vectors, sampling,
integer k-means and the cluster report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orrery.functions.text import LANGUAGES
from orrery.operators.ranking import rank_small
from orrery.plans.kmeans import assign_nearest, lloyd, stop_when_total_move_below
from orrery.session import checkpoint_dir, new_run_dir
from orrery.sources.postings import ANSWER, QUESTION, parse_posting_lines
from orrery.sources.sinks import write_quarantine, write_table
from orrery.sources.tables import read_table

LANG_SPREAD = 50000      # distance between neighbouring languages on the x axis
KMEANS_K = 45            # three seeds per language
KMEANS_ETA = 20          # stop once the sum of squared mean moves is below this
KMEANS_MAX_ROUNDS = 120
SAMPLE_SEED = 42


def postings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_posting_lines(read_table(spark, folder, "posting_lines"))[0]


def posting_parse(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed postings; malformed lines go to a quarantine table with a reason."""
    out = out_dir or new_run_dir(spark, "posting_parse")
    parsed, rejects = parse_posting_lines(read_table(spark, folder, "posting_lines"))
    write_quarantine(rejects, f"{out}/rejected_lines")
    return write_table(parsed, f"{out}/postings")


def question_answer_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (question row, answer row) pair with answer.parent_id = question.id."""
    p = postings(spark, folder)
    q = p.where(F.col("posting_type") == QUESTION).select(
        F.col("id").alias("question_id"), "tag", F.col("score").alias("question_score"))
    a = p.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).select(
        F.col("parent_id").alias("question_id"), F.col("id").alias("answer_id"),
        F.col("score").alias("answer_score"))
    return q.join(a, "question_id").select("question_id", "tag", "question_score", "answer_id", "answer_score")


def best_answer_scores_of(p: DataFrame, floor: int = 0) -> DataFrame:
    """Per answered question: its tag and the best answer score, never below ``floor``.

    Questions are keyed by their id and answers by their parent, so one grouped
    aggregate (combined inside each task before the shuffle) finds both the
    question and its best answer without a join.
    """
    is_q = F.col("posting_type") == QUESTION
    is_a = (F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()
    keyed = p.where(is_q | is_a).select(
        F.when(is_q, F.col("id")).otherwise(F.col("parent_id")).alias("question_id"),
        is_q.alias("_q"), F.when(is_q, F.col("tag")).alias("_tag"), F.when(~is_q, F.col("score")).alias("_s"))
    best = keyed.groupBy("question_id").agg(F.bool_or("_q").alias("_has_q"), F.min("_tag").alias("tag"),
                                            F.max("_s").alias("_best"))
    return best.where(F.col("_has_q") & F.col("_best").isNotNull()).select(
        "question_id", "tag", F.greatest(F.col("_best"), F.lit(floor)).cast("int").alias("high_score"))


def accepted_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: questions, those answered, those with an accepted answer, and those whose accepted one is best.

    Answers are aggregated per question before the joins, so a question with very many answers joins as one row.
    """
    p = postings(spark, folder)
    asked = p.where((F.col("posting_type") == QUESTION) & F.col("tag").isin(LANGUAGES)).select(
        F.col("tag").alias("language"), "id", F.col("accepted_answer").alias("_accepted")).distinct()
    answers = p.where((F.col("posting_type") == ANSWER) & F.col("parent_id").isNotNull()).groupBy(
        F.col("parent_id").alias("id"), F.col("id").alias("_accepted")).agg(F.max("score").alias("_score"))
    best = answers.groupBy("id").agg(F.max("_score").alias("_best"))
    each = asked.join(best, "id", "left").join(answers, ["id", "_accepted"], "left").groupBy("language", "id").agg(
        F.bool_or(F.col("_best").isNotNull()).alias("answered"), F.bool_or(F.col("_score").isNotNull()).alias("accepted"),
        F.bool_or(F.coalesce(F.col("_score") == F.col("_best"), F.lit(False))).alias("best_accepted"))
    counts = each.groupBy("language").agg(F.count("*").alias("questions"), *[
        F.count_if(c).alias(c) for c in ("answered", "accepted", "best_accepted")])
    languages = spark.range(1).select(F.explode(F.array(*map(F.lit, LANGUAGES))).alias("language"))
    return languages.join(counts, "language", "left").fillna(0)


def best_answer_scores(spark: SparkSession, folder: str) -> DataFrame:
    return best_answer_scores_of(postings(spark, folder))


def vectors_of(scored: DataFrame) -> DataFrame:
    """``(question_id, lang_index, high_score)`` for questions whose tag is a vocabulary name."""
    pos = F.array_position(F.array(*[F.lit(x) for x in LANGUAGES]), F.col("tag"))
    return (scored.where(pos > 0)
            .select("question_id", ((pos - 1) * LANG_SPREAD).cast("int").alias("lang_index"), "high_score"))


def question_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return vectors_of(best_answer_scores_of(postings(spark, folder)))


def _distinct_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return question_vectors(spark, folder).select("lang_index", "high_score").distinct()


def _hash_order(seed: int):
    return F.xxhash64(F.lit(seed), "lang_index", "high_score")


def stratified_question_sample(spark: SparkSession, folder: str, per_stratum: int = 3,
                               seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``per_stratum`` distinct vectors per language, drawn in seeded hash order."""
    w = Window.partitionBy("lang_index").orderBy(_hash_order(seed), "high_score")
    return (_distinct_pairs(spark, folder).withColumn("_r", F.row_number().over(w))
            .where(F.col("_r") <= per_stratum).select("lang_index", "high_score"))


def question_sample(spark: SparkSession, folder: str, k: int = KMEANS_K, seed: int = SAMPLE_SEED) -> DataFrame:
    """``k`` distinct vectors drawn uniformly without replacement (seeded hash order)."""
    return (_distinct_pairs(spark, folder).orderBy(_hash_order(seed), "lang_index", "high_score")
            .limit(k).select("lang_index", "high_score"))


def lowest_answers(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` lowest-scored answer rows, ties by id, duplicates kept, ranked 1..k."""
    a = postings(spark, folder).where(F.col("posting_type") == ANSWER)
    top = a.orderBy("score", "id").limit(k)
    return rank_small(top, [F.col("score"), F.col("id")]).select(
        "rank", F.col("id").alias("answer_id"), "parent_id", "score")


def seed_means(vectors: DataFrame, per_language: int = 3) -> list[tuple[int, int]]:
    """Per language in vocabulary order, its first distinct vectors in (y, x) order."""
    w = Window.partitionBy("lang_index").orderBy("high_score")
    seeds = (vectors.select("lang_index", "high_score").distinct()
             .withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_language)
             .orderBy("lang_index", "_r").collect())
    return [(int(r["lang_index"]), int(r["high_score"])) for r in seeds]


def _kmeans(spark: SparkSession, folder: str):
    checkpoint_dir(spark)
    # seeds, rounds and the report all read the vectors: compute them once
    vectors = question_vectors(spark, folder).checkpoint()
    means = seed_means(vectors)
    result = lloyd(vectors, ["lang_index", "high_score"], means, integer=True,
                   stop=stop_when_total_move_below(KMEANS_ETA), max_rounds=KMEANS_MAX_ROUNDS)
    return vectors, result


def question_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Final integer means, vectors assigned in the last round, and rounds run."""
    _, result = _kmeans(spark, folder)
    rows = [(j, int(m[0]), int(m[1]), int(result.counts[j]), result.rounds) for j, m in enumerate(result.means)]
    return spark.createDataFrame(rows, "mean_id int, x long, y long, vectors long, rounds int")


def _assigned(vectors: DataFrame, means: list[tuple]) -> DataFrame:
    """``vectors`` plus their ``cluster`` under ``means`` and their ``language``."""
    names = F.array(*[F.lit(x) for x in LANGUAGES])
    return assign_nearest(vectors, ["lang_index", "high_score"], means, "cluster", integer=True).withColumn(
        "language", F.element_at(names, (F.col("lang_index") / LANG_SPREAD).cast("int") + 1))


def _dominant_languages(assigned: DataFrame) -> DataFrame:
    """(cluster, top, size): ``top`` has the language of most vectors, the smallest name among equals, and minus their number."""
    per_lang = assigned.groupBy("cluster", "language").agg(F.count(F.lit(1)).alias("n"))
    return per_lang.groupBy("cluster").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("language").alias("language"))).alias("top"),
        F.sum("n").alias("size"))


def cluster_report(vectors: DataFrame, means: list[tuple]) -> DataFrame:
    """Per non-empty cluster under ``means``: dominant language, its share, size, median score."""
    assigned = _assigned(vectors.select("lang_index", "high_score"), means)
    medians = assigned.groupBy("cluster").agg(F.percentile("high_score", 0.5).alias("median"))
    return _dominant_languages(assigned).join(medians, "cluster").select(
        F.col("top.language").alias("dominant_language"),
        (F.lit(100.0) * (-F.col("top.neg")) / F.col("size")).alias("dominant_percent"),
        F.col("size").cast("int").alias("size"),
        F.col("median").cast("int").alias("median_score"))


def question_cluster_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every clustered question with its cluster, that cluster's dominant language, and how far it is from the mean."""
    vectors, result = _kmeans(spark, folder)
    assigned = _assigned(vectors, result.means)
    means = spark.createDataFrame([(j, float(x), float(y)) for j, (x, y) in enumerate(result.means)],
                                  "cluster int, _x double, _y double")
    clusters = means.join(_dominant_languages(assigned), "cluster")  # one row for each mean
    distance = F.sqrt(F.pow(F.col("lang_index") - F.col("_x"), 2) + F.pow(F.col("high_score") - F.col("_y"), 2))
    return assigned.join(clusters, "cluster").select(
        "question_id", F.col("cluster").alias("mean_id"), "language", F.col("top.language").alias("dominant_language"),
        distance.alias("distance"))


def question_cluster_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: parse (quarantining bad lines), join, score, vectorise, cluster, report."""
    out = out_dir or new_run_dir(spark, "question_cluster_report")
    write_quarantine(parse_posting_lines(read_table(spark, folder, "posting_lines"))[1], f"{out}/rejected_lines")
    vectors, result = _kmeans(spark, folder)
    return cluster_report(vectors, result.means)


# Equivalent SQL for DuckDB over a view named posting_lines.
PARSED_POSTINGS_SQL = """
WITH split AS (
    SELECT line, string_split(line, ',') AS f FROM posting_lines
), typed AS (
    SELECT f, len(f) AS n,
           CASE WHEN len(f) >= 6 THEN f[6] END AS tag
    FROM split
), checked AS (
    SELECT * FROM typed
    WHERE n >= 5
      AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
      AND regexp_full_match(f[5], '-?[0-9]+')
      AND (f[3] = '' OR regexp_full_match(f[3], '-?[0-9]+'))
      AND (f[4] = '' OR regexp_full_match(f[4], '-?[0-9]+'))
      AND TRY_CAST(f[1] AS INTEGER) IN (1, 2)
      AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
      AND (f[3] = '' OR TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
      AND (f[4] = '' OR TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
), postings AS (
    SELECT CAST(f[1] AS INTEGER) AS posting_type, CAST(f[2] AS BIGINT) AS id,
           CAST(NULLIF(f[3], '') AS BIGINT) AS accepted_answer, CAST(NULLIF(f[4], '') AS BIGINT) AS parent_id,
           CAST(f[5] AS INTEGER) AS score, tag
    FROM checked
)"""

POSTING_PARSE_SQL = PARSED_POSTINGS_SQL + "\nSELECT * FROM postings"

QUESTION_ANSWER_PAIRS_SQL = PARSED_POSTINGS_SQL + """
SELECT q.id AS question_id, q.tag, q.score AS question_score, a.id AS answer_id, a.score AS answer_score
FROM postings q JOIN postings a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2"""

ACCEPTED_ANSWERS_SQL = PARSED_POSTINGS_SQL + f""", asked AS (
    SELECT tag AS language, id, accepted_answer FROM postings WHERE posting_type = 1
), answers AS (
    SELECT parent_id, id, max(score) AS score FROM postings WHERE posting_type = 2 GROUP BY parent_id, id
), marked AS (
    SELECT q.language, q.id, a.id AS answer, a.id = q.accepted_answer AS accepted,
           a.score = max(a.score) OVER (PARTITION BY q.language, q.id) AS best
    FROM asked q LEFT JOIN answers a ON a.parent_id = q.id
)
SELECT l.language, count(DISTINCT id) AS questions, count(DISTINCT id) FILTER (WHERE answer IS NOT NULL) AS answered,
       count(DISTINCT id) FILTER (WHERE accepted) AS accepted,
       count(DISTINCT id) FILTER (WHERE accepted AND best) AS best_accepted
FROM (SELECT unnest({LANGUAGES}) AS language) l LEFT JOIN marked USING (language) GROUP BY l.language"""

BEST_ANSWER_SCORES_SQL = PARSED_POSTINGS_SQL + """,
best AS (
    SELECT q.id AS question_id, min(q.tag) AS tag, greatest(max(a.score), 0)::INTEGER AS high_score
    FROM (SELECT DISTINCT id, tag FROM postings WHERE posting_type = 1) q
    JOIN postings a ON a.parent_id = q.id AND a.posting_type = 2
    GROUP BY q.id
)
SELECT question_id, tag, high_score FROM best"""

_VOCAB_SQL = ", ".join(f"('{name}', {i})" for i, name in enumerate(LANGUAGES))

QUESTION_VECTORS_SQL = BEST_ANSWER_SCORES_SQL.replace(
    "SELECT question_id, tag, high_score FROM best",
    f"""SELECT b.question_id, (v.pos * {LANG_SPREAD})::INTEGER AS lang_index, b.high_score
FROM best b JOIN (VALUES {_VOCAB_SQL}) v(name, pos) ON b.tag = v.name""")

LOWEST_ANSWERS_SQL = PARSED_POSTINGS_SQL + """
SELECT (row_number() OVER (ORDER BY score, id))::INTEGER AS rank, id AS answer_id, parent_id, score
FROM postings WHERE posting_type = 2
ORDER BY score, id LIMIT 100"""
