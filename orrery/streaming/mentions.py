"""Running daily counts of posts that mention one of several brands."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orrery.operators.posts import contains_any
from orrery.sources.feeds import parse_feed_posts
from orrery.streaming.versions import BatchTables

COUNTS_SCHEMA = "day date, brand string, posts long, retweets long"
SEEN_SCHEMA = "batch_id long"


def daily_mentions(posts: DataFrame, brands: Mapping[str, Sequence[str]]) -> DataFrame:
    """(day, brand, posts, retweets) over posts with any of a brand's words; a post counts for each brand it mentions."""
    named = F.array_compact(F.array(*[F.when(contains_any("text", words), F.lit(brand)) for brand, words in brands.items()]))
    return (posts.select(F.to_date("fetched_at").alias("day"), F.explode(named).alias("brand"), "retweets")
            .groupBy("day", "brand").agg(F.count(F.lit(1)).alias("posts"), F.sum("retweets").alias("retweets")))


def start_daily_mentions(batches: DataFrame, brands: Mapping[str, Sequence[str]], out_dir: str) -> StreamingQuery:
    """Start the stream: add the mentions of feed batches not seen before to the daily counts.

    Copies of a batch can arrive at any time, so the ids of all batches are kept; no day is ever closed.
    """
    def merge(batch: DataFrame, number: int) -> None:
        tables = BatchTables(batch.sparkSession, out_dir)
        if not tables.has(number):
            new = batch.dropDuplicates(["batch_id"]).join(tables.all("seen", SEEN_SCHEMA), "batch_id", "left_anti").persist()
            counts = tables.latest("counts", COUNTS_SCHEMA).unionByName(daily_mentions(parse_feed_posts(new)[0], brands))
            tables.add(number, seen=new.select("batch_id"), counts=counts.groupBy("day", "brand").agg(
                F.sum("posts").alias("posts"), F.sum("retweets").alias("retweets")))
            new.unpersist()

    return (batches.writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())


def read_daily_mentions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts so far, one row for each day and brand."""
    return BatchTables(spark, out_dir).latest("counts", COUNTS_SCHEMA)
