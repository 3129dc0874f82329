"""Writers for job outputs: Parquet tables, JSON Lines, and quarantine tables.

Every run writes into a folder that the run itself created (see
``orrery.session.new_run_dir``), so appends never mix runs and nothing that
existed before is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Reading back cuts the lineage, so callers reuse the written rows instead of
    recomputing the plan that produced them.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Write rejected rows (with their reason) for later inspection."""
    df.write.mode("errorifexists").parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one compact JSON object per line; ``spark.read.json`` reads it back."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
