"""Time-use survey operators: classify minute columns by prefix, label respondents,
and average the three activity classes per cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Activity-code prefixes of the three classes; the longest matching prefix wins.
PRIMARY_PREFIXES = ["t01", "t03", "t11", "t1801", "t1803"]
WORK_PREFIXES = ["t05", "t1805"]
OTHER_PREFIXES = ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15", "t16", "t18"]

CLASSES = {"primary": PRIMARY_PREFIXES, "work": WORK_PREFIXES, "other": OTHER_PREFIXES}
MEASURES = {"primary": "primaryNeeds", "work": "work", "other": "other"}


def classify_columns(names: Sequence[str]) -> dict[str, str]:
    """Column name -> class for every name that starts with one of the prefixes."""
    prefixes = sorted(((p, cls) for cls, ps in CLASSES.items() for p in ps), key=lambda x: -len(x[0]))
    out = {}
    for name in names:
        for prefix, cls in prefixes:
            if name.startswith(prefix):
                out[name] = cls
                break
    return out


def _row_sum(cols: Sequence[str]) -> Column:
    """Sum of the columns in the row; null when any is null, 0 for an empty class."""
    if not cols:
        return F.lit(0).cast("long")
    total = None
    for c in cols:
        total = F.col(c).cast("long") if total is None else total + F.col(c).cast("long")
    return total


def labels() -> list[Column]:
    telfs, tesex, teage = F.col("telfs"), F.col("tesex"), F.col("teage")
    return [
        F.when((telfs >= 1) & (telfs < 3), F.lit("working")).otherwise(F.lit("not working")).alias("working"),
        F.when(tesex == 1, F.lit("male")).otherwise(F.lit("female")).alias("sex"),
        F.when((teage >= 15) & (teage <= 22), F.lit("young"))
         .when((teage >= 23) & (teage <= 55), F.lit("active"))
         .otherwise(F.lit("elder")).alias("age"),
    ]


def survey_summary(df: DataFrame) -> DataFrame:
    """Per respondent with ``telfs <= 4``: labels and daily hours of each activity class."""
    classes = classify_columns(df.columns)
    measures = [(_row_sum([c for c, k in classes.items() if k == cls]) / F.lit(60.0)).alias(MEASURES[cls])
                for cls in CLASSES]
    return df.where(F.col("telfs").isNotNull() & (F.col("telfs") <= 4)).select(*labels(), *measures)


def activity_participation(df: DataFrame) -> DataFrame:
    """Per cohort and activity column: who answered, who took part, and mean hours over both.

    Each respondent's columns become rows only inside the task that reads them; what is shuffled are sums for each
    cohort and activity.
    """
    named = [F.struct(F.lit(c).alias("activity"), F.col(c).cast("double").alias("minutes")) for c in classify_columns(df.columns)]
    cells = df.where(F.col("telfs") <= 4).select(*labels(), F.inline(F.array(*named)))
    took_part = F.when(F.col("minutes") > 0, F.col("minutes"))
    sums = cells.groupBy("working", "sex", "age", "activity").agg(
        F.count("minutes").alias("respondents"), F.count(took_part).alias("participants"),
        (F.avg("minutes") / 60).alias("hours"), (F.avg(took_part) / 60).alias("participant_hours"))
    share = F.try_divide(F.col("participants").cast("double"), F.col("respondents"))
    return sums.select("working", "sex", "age", "activity", "respondents", "participants", share.alias("share"), "hours",
                       "participant_hours")


def cohort_averages(summary: DataFrame) -> DataFrame:
    """Mean of each measure per (working, sex, age), rounded half up to one decimal."""
    keys = ["working", "sex", "age"]
    aggs = [F.round(F.avg(m), 1).alias(m) for m in MEASURES.values()]
    return summary.groupBy(*keys).agg(*aggs).orderBy(*keys)


COHORT_AVERAGES_SQL_TEMPLATE = """
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM {view}
GROUP BY working, sex, age
ORDER BY working, sex, age"""
