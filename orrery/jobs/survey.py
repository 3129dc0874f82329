"""Time-use survey jobs: column classes, per-respondent summary, cohort averages (API and SQL)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orrery.operators.survey import (COHORT_AVERAGES_SQL_TEMPLATE, CLASSES, activity_participation as participation,
                                     classify_columns, cohort_averages,
                                     survey_summary as summarise)
from orrery.session import new_run_dir
from orrery.sources.csv_files import column_profile, read_csv_inferred, read_csv_with_header
from orrery.sources.sinks import write_table
from orrery.sources.tables import SCHEMAS, read_table


def _survey(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def import_survey_csv(spark: SparkSession, path: str, out_dir: str, line_end: str | None = None) -> DataFrame:
    """Load CSV files with a header into the table ``survey_responses`` in ``out_dir``, where the other survey jobs read it.

    Names come from the header and types from the values, so releases with other activities load as they are.
    """
    return write_table(read_csv_inferred(spark, path, line_end), f"{out_dir}/survey_responses.parquet")


def survey_csv_profile(spark: SparkSession, path: str, line_end: str | None = None) -> DataFrame:
    """Each column of CSV files with a header: whether it holds numbers, how many rows fill it, and their mean."""
    profile = column_profile(read_csv_with_header(spark, path, line_end))
    return profile.select("column_name", "position", "is_number", "filled", "mean")


def survey_column_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Each activity-minute column with its class (primary, work or other)."""
    classes = classify_columns(_survey(spark, folder).columns)
    return spark.createDataFrame(sorted(classes.items()), "column_name string, activity_class string")


def survey_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summarise(_survey(spark, folder))


def activity_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Share of people who did each activity on their survey day, and its hours, per cohort."""
    return participation(_survey(spark, folder))


def survey_cohorts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """End to end: read, classify, summarise, average per cohort, write the cohort table."""
    out = out_dir or new_run_dir(spark, "survey_cohorts")
    cohorts = cohort_averages(summarise(_survey(spark, folder)))
    return write_table(cohorts.coalesce(1), f"{out}/cohorts").orderBy("working", "sex", "age")


def survey_cohorts_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort averages as SQL text over a temporary view of the summary."""
    view = f"survey_summary_{uuid.uuid4().hex[:8]}"
    summarise(_survey(spark, folder)).createOrReplaceTempView(view)
    return spark.sql(COHORT_AVERAGES_SQL_TEMPLATE.format(view=view))


def _class_sum_sql(cols: list[str]) -> str:
    return " + ".join(cols) if cols else "0"


def _summary_sql(names: list[str]) -> str:
    classes = classify_columns(names)
    sums = {cls: _class_sum_sql([c for c, k in classes.items() if k == cls]) for cls in CLASSES}
    return f"""
WITH summary AS (
    SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
           CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
           CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                ELSE 'elder' END AS age,
           ({sums['primary']}) / 60.0 AS primaryNeeds,
           ({sums['work']}) / 60.0 AS work,
           ({sums['other']}) / 60.0 AS other
    FROM survey_responses WHERE telfs <= 4
)"""


def survey_summary_sql(names: list[str]) -> str:
    """Reference SQL (DuckDB) for the per-respondent summary of a survey with columns ``names``."""
    return _summary_sql(names) + "\nSELECT * FROM summary"


def survey_cohorts_reference_sql(names: list[str]) -> str:
    """Reference SQL (DuckDB) for the cohort averages; DuckDB rounds half away from zero."""
    return _summary_sql(names) + COHORT_AVERAGES_SQL_TEMPLATE.format(view="summary")


_SURVEY_NAMES = [f.name for f in SCHEMAS["survey_responses"].fields]

SURVEY_SUMMARY_SQL = survey_summary_sql(_SURVEY_NAMES)
SURVEY_COHORTS_SQL = survey_cohorts_reference_sql(_SURVEY_NAMES)

SURVEY_COLUMN_CLASSES_SQL = """
SELECT column_name, activity_class FROM (
    SELECT column_name,
           CASE WHEN starts_with(column_name, 't1801') OR starts_with(column_name, 't1803') THEN 'primary'
                WHEN starts_with(column_name, 't1805') THEN 'work'
                WHEN substr(column_name, 1, 3) IN ('t01', 't03', 't11') THEN 'primary'
                WHEN substr(column_name, 1, 3) = 't05' THEN 'work'
                WHEN substr(column_name, 1, 3) IN ('t02', 't04', 't06', 't07', 't08', 't09', 't10', 't12', 't13',
                                                   't14', 't15', 't16', 't18') THEN 'other'
           END AS activity_class
    FROM information_schema.columns WHERE table_name = 'survey_responses'
) WHERE activity_class IS NOT NULL"""

_ACTIVITIES_SQL = ", ".join(f"{{'activity': '{c}', 'minutes': {c}}}" for c in classify_columns(_SURVEY_NAMES))

ACTIVITY_PARTICIPATION_SQL = f"""
WITH cells AS (
    SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
           CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
           CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active'
                ELSE 'elder' END AS age,
           unnest([{_ACTIVITIES_SQL}]) AS c
    FROM survey_responses WHERE telfs <= 4
)
SELECT working, sex, age, c.activity AS activity, count(c.minutes)::BIGINT AS respondents,
       (count(*) FILTER (WHERE c.minutes > 0))::BIGINT AS participants,
       (count(*) FILTER (WHERE c.minutes > 0)) / nullif(count(c.minutes), 0) AS share, avg(c.minutes) / 60 AS hours,
       (avg(c.minutes) FILTER (WHERE c.minutes > 0)) / 60 AS participant_hours
FROM cells GROUP BY working, sex, age, c.activity"""
