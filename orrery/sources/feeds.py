"""Social feed batches: JSON array bodies exploded into posts, with quarantine.

Each body becomes an array of variants, which keep the JSON type of every item: a string
that happens to hold JSON stays a string.  Where an object has a duplicated key, the body has
no such form; its items are then parsed one by one, so a bad item never takes its
neighbours down with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _type_of(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(_v, '{path}', 'variant'))")


def _items() -> Column:
    """The items of ``body`` as variants, null where one has a duplicated key; null if the body is no array."""
    def alone(item: Column, seq: Column) -> Column:
        # Inside the body only an object has fields, whatever a string there looks like.
        path = F.concat(F.lit("$["), seq.cast("string"), F.lit("].retweets"))
        return F.when(F.call_function("get_json_object", F.col("body"), path).isNotNull(), F.try_parse_json(item))

    return F.coalesce(F.from_json("body", "array<variant>"), F.transform(F.from_json("body", "array<string>"), alone))


def explode_items(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(batch_id, feed, fetched_at, seq, _v)`` per array item, and the bodies that are
    not JSON arrays as ``(batch_id, seq = null, reason)``."""
    items = _items()
    trimmed = F.btrim(F.col("body"), F.lit(" \t\r\n"))
    # A field behind the array is only reached if the array ends where the body does.
    whole = F.get_json_object(F.concat(F.lit('{"items":'), trimmed, F.lit(',"end":1}')), "$.end") == "1"
    ok = items.isNotNull() & trimmed.startswith("[") & trimmed.endswith("]") & whole
    flagged = batches.select("batch_id", "feed", "fetched_at", F.coalesce(ok, F.lit(False)).alias("_ok"),
                             items.alias("_items"))
    bad = flagged.where(~F.col("_ok")).select(
        "batch_id", F.lit(None).cast("int").alias("seq"), F.lit("body is not a JSON array").alias("reason"))
    exploded = (flagged.where(F.col("_ok"))
                .select("batch_id", "feed", "fetched_at", F.posexplode("_items").alias("seq", "_v")))
    return exploded, bad


def _typed(items: DataFrame) -> DataFrame:
    return items.select(
        "*",
        _type_of("$.user").alias("_user_t"), _type_of("$.text").alias("_text_t"),
        _type_of("$.retweets").alias("_rt_t"),
        F.expr("try_variant_get(_v, '$.retweets', 'double')").alias("_rt"))


def parse_feed_posts(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts ``(batch_id, seq, feed, fetched_at, text, retweets)`` and quarantined bodies/items.

    An item is a post when ``text`` is a JSON string and ``retweets`` a JSON number, which is
    truncated toward zero; beyond 32 bits it becomes the nearest bound.  The feed label of the
    batch names the post; the item's own ``user`` is ignored.
    """
    items, bad_bodies = explode_items(batches)
    t = _typed(items)
    rt_int = F.least(F.greatest("_rt", F.lit(float(_INT_MIN))), F.lit(float(_INT_MAX))).cast("int")
    reason = (F.when(F.col("_v").isNull(), F.lit("item is not valid JSON"))
              .when(F.coalesce(F.col("_text_t") != "STRING", F.lit(True)), F.lit("text is not a string"))
              .when(~F.coalesce(F.col("_rt_t").rlike(_NUMERIC), F.lit(False)), F.lit("retweets is not a number")))
    checked = t.withColumn("_reason", reason).withColumn("_rti", rt_int)
    posts = checked.where(F.col("_reason").isNull()).select(
        "batch_id", "seq", "feed", "fetched_at",
        F.expr("variant_get(_v, '$.text', 'string')").alias("text"), F.col("_rti").alias("retweets"))
    bad_items = checked.where(F.col("_reason").isNotNull()).select("batch_id", "seq", F.col("_reason").alias("reason"))
    return posts, bad_bodies.unionByName(bad_items)


def decode_feed_posts_strict(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Items decoded strictly as ``{user: string, text: string, retweets: int}``.

    All three fields must be present and non-null; ``retweets`` must be a JSON
    number with an integral value in 32-bit range (51.0 passes, 51.2 does not).
    An item with a duplicated key fails to parse and is rejected.
    """
    items, bad_bodies = explode_items(batches)
    t = _typed(items)
    integral = (F.col("_rt") == F.floor(F.col("_rt"))) & F.col("_rt").between(_INT_MIN, _INT_MAX)
    reason = (F.when(F.col("_v").isNull(), F.lit("item is not valid JSON or has a duplicated key"))
              .when(~F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT"), F.lit(False)),
                    F.lit("item is not an object"))
              .when(F.coalesce(F.col("_user_t") != "STRING", F.lit(True)), F.lit("user is missing or not a string"))
              .when(F.coalesce(F.col("_text_t") != "STRING", F.lit(True)), F.lit("text is missing or not a string"))
              .when(~F.coalesce(F.col("_rt_t").rlike(_NUMERIC), F.lit(False)),
                    F.lit("retweets is missing or not a number"))
              .when(~F.coalesce(integral, F.lit(False)), F.lit("retweets is not a 32-bit integer")))
    checked = t.withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull()).select(
        "batch_id", "seq",
        F.expr("variant_get(_v, '$.user', 'string')").alias("user"),
        F.expr("variant_get(_v, '$.text', 'string')").alias("text"),
        F.col("_rt").cast("int").alias("retweets"))
    rejected = checked.where(F.col("_reason").isNotNull()).select("batch_id", "seq", F.col("_reason").alias("reason"))
    return accepted, bad_bodies.unionByName(rejected)
