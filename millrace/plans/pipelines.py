"""Pipelines over inputs shaped as their source systems deliver them.

Each function takes DataFrames (ad events and news articles) rather than a data folder,
so any source that yields those columns can feed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import trim_to_last_sentence
from millrace.operators.relational import array_membership_join

# ad event types as the campaign stream names them, and their output fields
AD_EVENTS = {"impression": "impression", "click": "click", "video ad": "video_ad"}


def _event_counts() -> F.Column:
    return F.struct(*[F.count_if(F.col("event_type") == kind).alias(name) for kind, name in AD_EVENTS.items()])


def campaign_event_counts(events: DataFrame, users: DataFrame, stores: DataFrame) -> DataFrame:
    """Impressions, clicks and video plays per campaign, date and hour, broken
    down by OS, by store and by user gender, as one long table:
    ``(campaign_id, date, hour, breakdown, value, event)``.

    Conditional counts replace a pivot (no value-discovery job); stores are
    matched through their place-id arrays by an exploded equi-join.
    """
    timed = events.withColumn("date", F.to_date("event_time")).withColumn("hour", F.hour("event_time"))
    keys = ["campaign_id", "date", "hour"]

    def by(df: DataFrame, col: str, label: str) -> DataFrame:
        return df.groupBy(*keys, F.col(col).alias("value")).agg(_event_counts().alias("event")).select(
            *keys, F.lit(label).alias("breakdown"), "value", "event")

    with_store = array_membership_join(timed, stores.select("store_name", "place_ids"), "place_id", "place_ids")
    with_gender = timed.join(users.select("user_id", "gender"), "user_id")
    return by(timed, "os_type", "os").unionByName(by(with_store, "store_name", "store")) \
        .unionByName(by(with_gender, "gender", "gender"))


def news_summaries(articles: DataFrame) -> DataFrame:
    """Trim each article to its last full sentence, then summarise: per
    source, the article count and date range; per named author, the article
    count, latest date and distinct sources.  One long table with
    ``level`` 'source' or 'author'."""
    flat = articles.withColumn("content", trim_to_last_sentence("content")) \
        .withColumn("published", F.to_date("timestamp"))
    per_source = flat.groupBy(F.col("source").alias("name")).agg(
        F.count(F.lit(1)).alias("articles"), F.min("published").alias("first_date"),
        F.max("published").alias("last_date"), F.lit(None).cast("bigint").alias("distinct_sources"))
    per_author = flat.filter(F.col("author").isNotNull()).groupBy(F.col("author").alias("name")).agg(
        F.count(F.lit(1)).alias("articles"), F.lit(None).cast("date").alias("first_date"),
        F.max("published").alias("last_date"), F.count_distinct("source").alias("distinct_sources"))
    return per_source.withColumn("level", F.lit("source")).unionByName(per_author.withColumn("level", F.lit("author"))) \
        .select("level", "name", "articles", "first_date", "last_date", "distinct_sources")
