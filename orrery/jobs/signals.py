"""Cell input jobs: the stateful change stream and its batch twin of latest values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orrery.operators.signals import change_rows, latest_values
from orrery.session import new_run_dir
from orrery.sources.tables import read_table, stream_table
from orrery.streaming.signals import read_signal_changes, start_signal_changes


def signal_latest(spark: SparkSession, folder: str) -> DataFrame:
    return latest_values(read_table(spark, folder, "signal_updates"))


def signal_changes_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The change rows computed in one batch pass (used to check the stream)."""
    return change_rows(read_table(spark, folder, "signal_updates"))


def run_signal_stream(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None) -> None:
    """Consume every update file available now; what is known of the cells and the progress lie in ``out_dir``,
    so running again after a stop resumes without repeating or losing rows.

    Updates are ordered within a micro-batch, which by default takes all waiting files.  Set ``max_files`` only
    where files arrive in the order of their updates.
    """
    start_signal_changes(stream_table(spark, folder, "signal_updates", max_files), out_dir).awaitTermination()


def signal_changes_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the change stream to the end of the available updates and return every emitted row."""
    out = out_dir or new_run_dir(spark, "signal_changes_stream")
    run_signal_stream(spark, folder, out)
    return read_signal_changes(spark, out)


# Equivalent SQL for DuckDB over a view named signal_updates.
_APPLIED_SQL = """
WITH valid AS (
    SELECT * FROM signal_updates WHERE name IN ('a', 'b', 'c') AND value IS NOT NULL
), scanned AS (
    SELECT *, max(seq) OVER (PARTITION BY cell ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM valid
), applied AS (SELECT * FROM scanned WHERE prev IS NULL OR seq > prev)"""

SIGNAL_LATEST_SQL = _APPLIED_SQL + """,
last AS (
    SELECT cell,
           arg_max(value, update_id) FILTER (WHERE name = 'a') AS a,
           arg_max(value, update_id) FILTER (WHERE name = 'b') AS b,
           arg_max(value, update_id) FILTER (WHERE name = 'c') AS c,
           max(seq) AS last_seq
    FROM applied GROUP BY cell
)
SELECT c.cell, l.a, l.b, l.c, l.last_seq, l.b * l.b - 4.0 * l.a * l.c AS discriminant
FROM (SELECT DISTINCT cell FROM signal_updates) c LEFT JOIN last l USING (cell)"""

SIGNAL_CHANGES_SQL = _APPLIED_SQL + """,
filled AS (
    SELECT cell, seq, update_id,
           last(CASE WHEN name = 'a' THEN value END IGNORE NULLS) OVER w AS a,
           last(CASE WHEN name = 'b' THEN value END IGNORE NULLS) OVER w AS b,
           last(CASE WHEN name = 'c' THEN value END IGNORE NULLS) OVER w AS c
    FROM applied WINDOW w AS (PARTITION BY cell ORDER BY update_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), d AS (SELECT *, b * b - 4.0 * a * c AS d FROM filled),
prev AS (
    SELECT *, last(d IGNORE NULLS) OVER (PARTITION BY cell ORDER BY update_id
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
    FROM d
)
SELECT cell, seq, update_id, d AS discriminant FROM prev WHERE d IS NOT NULL AND (p IS NULL OR d <> p)"""
