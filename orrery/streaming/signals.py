"""Change stream for cell inputs: what is known of every cell is kept in a table between micro-batches.

Each micro-batch is a batch job over its updates and the kept ones, so a cell with very many
updates is ordered bucket by bucket on all tasks instead of in the one task that holds its state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orrery.operators.signals import applied_updates, discriminant_changes, last_applied
from orrery.streaming.versions import BatchTables

CHANGES_SCHEMA = "cell string, seq long, update_id long, discriminant double"
INPUTS_SCHEMA = "cell string, update_id long, seq long, name string, value double"


def start_signal_changes(updates: DataFrame, out_dir: str) -> StreamingQuery:
    """Start the stream: every micro-batch adds its changes and replaces the table of inputs."""
    def apply(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, out_dir)
        if not tables.has(number):
            applied = applied_updates(batch, kept=tables.latest("inputs", INPUTS_SCHEMA)).persist()
            tables.add(number, changes=discriminant_changes(applied), inputs=last_applied(applied))
            applied.unpersist()

    return (updates.writeStream.foreachBatch(apply).option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True).start())


def read_signal_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every change that the stream has found so far."""
    return BatchTables(spark, out_dir).all("changes", CHANGES_SCHEMA)
