"""Movie rating analysis over ``ratings``, ``movies`` and ``movie_tags``.

``ratings`` is the largest table and one movie holds about a tenth of it, so
every job that joins ratings to the catalog first collapses ratings to one
row per (movie, grouping value) with a map-side partial aggregate; the skewed
movie then reaches the join as a handful of rows.  Distinct counts are planned
by Spark as a two-level aggregate on (movie, user), which spreads a hot movie
over many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numbers import ratio_half_up
from millrace.operators.relational import ties_for_max, top_dense_ranks
from millrace.session import job_folder
from millrace.sources.files import write_bucketed
from millrace.sources.tables import read_table


def _ratings(spark, base, *cols):
    return read_table(spark, base, "ratings").select(*cols)


def ratings_per_year(spark: SparkSession, base: str) -> DataFrame:
    """Number of ratings per UTC calendar year."""
    r = _ratings(spark, base, "rating", "timestamp")
    return (r.groupBy(F.year(F.timestamp_seconds("timestamp")).cast("int").alias("year"))
            .agg(F.count("rating").alias("ratings")))


RATINGS_PER_YEAR_SQL = """
SELECT CAST(YEAR(to_timestamp(timestamp)) AS INTEGER) AS year, CAST(COUNT(rating) AS BIGINT) AS ratings
FROM ratings GROUP BY 1
"""


def mean_rating_per_month(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per UTC calendar month ('yyyy-MM')."""
    r = _ratings(spark, base, "rating", "timestamp")
    return (r.groupBy(F.date_format(F.timestamp_seconds("timestamp"), "yyyy-MM").alias("year_month"))
            .agg(F.avg("rating").alias("avg_rating")))


MEAN_RATING_PER_MONTH_SQL = """
SELECT strftime(to_timestamp(timestamp), '%Y-%m') AS year_month, AVG(rating) AS avg_rating
FROM ratings GROUP BY 1
"""


def rating_bucket_shares(spark: SparkSession, base: str) -> DataFrame:
    """Count and percentage of ratings in three contiguous rating buckets."""
    r = _ratings(spark, base, "rating")
    bucket = (F.when(F.col("rating") <= 2.0, "0.0-2.0")
              .when(F.col("rating") <= 4.0, "2.5-4.0")
              .when(F.col("rating") > 4.0, ">4"))
    counts = r.groupBy(bucket.alias("rating_bucket")).agg(F.count(F.lit(1)).alias("counts")) \
        .filter(F.col("rating_bucket").isNotNull())
    total = r.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("percentage", F.col("counts") * 100.0 / total)


RATING_BUCKET_SHARES_SQL = """
SELECT rating_bucket, CAST(COUNT(*) AS BIGINT) AS counts,
       COUNT(*) * 100.0 / (SELECT COUNT(*) FROM ratings) AS percentage
FROM (SELECT CASE WHEN rating <= 2.0 THEN '0.0-2.0' WHEN rating <= 4.0 THEN '2.5-4.0'
                  WHEN rating > 4.0 THEN '>4' END AS rating_bucket FROM ratings) b
WHERE rating_bucket IS NOT NULL
GROUP BY rating_bucket
"""


def rating_tag_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Movies tagged but unrated, rated but untagged, and users who tagged a
    movie nobody rated."""
    rated = _ratings(spark, base, "movieId").distinct()
    tags = read_table(spark, base, "movie_tags").select("userId", "movieId")
    tagged = tags.select("movieId").distinct()
    tagged_unrated = tagged.join(rated, "movieId", "left_anti")
    rated_untagged = rated.join(tagged, "movieId", "left_anti")
    users = tags.join(tagged_unrated, "movieId", "left_semi").select("userId").distinct()
    return (tagged_unrated.select(F.lit("tagged_unrated").alias("kind"), F.col("movieId").alias("id"))
            .unionByName(rated_untagged.select(F.lit("rated_untagged").alias("kind"), F.col("movieId").alias("id")))
            .unionByName(users.select(F.lit("user_tagged_unrated").alias("kind"), F.col("userId").alias("id"))))


RATING_TAG_GAPS_SQL = """
SELECT DISTINCT 'tagged_unrated' AS kind, movieId AS id FROM movie_tags
WHERE movieId NOT IN (SELECT movieId FROM ratings)
UNION ALL
SELECT DISTINCT 'rated_untagged', movieId FROM ratings
WHERE movieId NOT IN (SELECT movieId FROM movie_tags)
UNION ALL
SELECT DISTINCT 'user_tagged_unrated', userId FROM movie_tags
WHERE movieId NOT IN (SELECT movieId FROM ratings)
"""


def _movie_stats(spark, base) -> DataFrame:
    r = _ratings(spark, base, "userId", "movieId", "rating")
    return r.groupBy("movieId").agg(
        F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("counts"),
        F.sum(F.col("rating").cast("decimal(20,1)")).alias("_rating_sum"),
    )


def untagged_leaderboards(spark: SparkSession, base: str, min_raters: int = 30) -> DataFrame:
    """Untagged, catalogued movies with more than ``min_raters`` raters: the
    top ten dense ranks by mean rating paired, rank for rank, with the top ten
    dense ranks by rating count (ties multiply rows)."""
    stats = _movie_stats(spark, base).filter(F.col("raters") > min_raters)
    tagged = read_table(spark, base, "movie_tags").select("movieId").distinct()
    movies = read_table(spark, base, "movies").select("movieId", "title")
    cands = stats.join(tagged, "movieId", "left_anti").join(movies, "movieId")
    by_mean = top_dense_ranks(cands, F.desc("avg_rating"), 10, "avg_rank").select(
        F.col("movieId").alias("movie_id1"), F.col("title").alias("movie_title1"),
        F.col("avg_rank").cast("int").alias("avg_rank"),
        ratio_half_up(F.col("_rating_sum"), F.col("counts"), 4, scale=1).alias("avg_rating"))
    by_count = top_dense_ranks(cands, F.desc("counts"), 10, "count_rank").select(
        F.col("movieId").alias("movie_id2"), F.col("title").alias("movie_title2"),
        F.col("count_rank").cast("int").alias("count_rank"), "counts")
    return by_mean.join(by_count, by_mean.avg_rank == by_count.count_rank).select(
        "movie_id1", "movie_title1", "avg_rank", "avg_rating", "movie_id2", "movie_title2", "count_rank", "counts")


UNTAGGED_LEADERBOARDS_SQL = """
WITH s AS (
  SELECT r.movieId, m.title, AVG(r.rating) AS avg_rating, COUNT(*) AS counts
  FROM ratings r JOIN movies m ON m.movieId = r.movieId
  WHERE r.movieId NOT IN (SELECT movieId FROM movie_tags)
  GROUP BY r.movieId, m.title HAVING COUNT(DISTINCT r.userId) > 30),
a AS (SELECT *, DENSE_RANK() OVER (ORDER BY avg_rating DESC) AS avg_rank,
             DENSE_RANK() OVER (ORDER BY counts DESC) AS count_rank FROM s)
SELECT x.movieId AS movie_id1, x.title AS movie_title1, CAST(x.avg_rank AS INTEGER) AS avg_rank,
       ROUND(x.avg_rating, 4) AS avg_rating, y.movieId AS movie_id2, y.title AS movie_title2,
       CAST(y.count_rank AS INTEGER) AS count_rank, CAST(y.counts AS BIGINT) AS counts
FROM a x JOIN a y ON x.avg_rank = y.count_rank
WHERE x.avg_rank <= 10
"""


def tag_activity_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Tags per movie against tags per user, and which is higher."""
    t = read_table(spark, base, "movie_tags").select("userId", "movieId", "tag")
    row = t.agg(F.count("tag").alias("n"), F.count_distinct("movieId").alias("movies"),
                F.count_distinct("userId").alias("users"))
    per_movie = ratio_half_up(F.col("n"), F.col("movies"), 2)
    per_user = F.col("n") / F.col("users")
    return row.select(per_movie.alias("tags_per_movie"), per_user.alias("tags_per_user")).withColumn(
        "comparison", F.when(F.col("tags_per_user") > F.col("tags_per_movie"), "tags_per_user is higher")
        .otherwise("tags_per_movie is higher"))


TAG_ACTIVITY_RATIO_SQL = """
SELECT tags_per_movie, tags_per_user,
       CASE WHEN tags_per_user > tags_per_movie THEN 'tags_per_user is higher'
            ELSE 'tags_per_movie is higher' END AS comparison
FROM (SELECT ROUND(COUNT(tag) / COUNT(DISTINCT movieId), 2) AS tags_per_movie,
             COUNT(tag) / COUNT(DISTINCT userId) AS tags_per_user FROM movie_tags) t
"""


def rating_activity_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per user and ratings per movie, rounded to 2 places."""
    r = _ratings(spark, base, "userId", "movieId", "rating")
    row = r.agg(F.count("rating").alias("n"), F.count_distinct("userId").alias("users"),
                F.count_distinct("movieId").alias("movies"))
    return row.select(ratio_half_up(F.col("n"), F.col("users"), 2).alias("ratings_per_user"),
                      ratio_half_up(F.col("n"), F.col("movies"), 2).alias("ratings_per_movie"))


RATING_ACTIVITY_RATIO_SQL = """
SELECT ROUND(COUNT(rating) / COUNT(DISTINCT userId), 2) AS ratings_per_user,
       ROUND(COUNT(rating) / COUNT(DISTINCT movieId), 2) AS ratings_per_movie
FROM ratings
"""


def top_genre_per_rating(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent genres string per rating value, ties kept."""
    r = _ratings(spark, base, "movieId", "rating")
    per_movie = r.groupBy("movieId", "rating").agg(F.count(F.lit(1)).alias("n"))
    movies = read_table(spark, base, "movies").select("movieId", "genres")
    counts = (per_movie.join(movies, "movieId", "left")
              .groupBy("rating", F.col("genres").alias("most_frequent_genre"))
              .agg(F.sum("n").alias("counts")))
    return ties_for_max(counts, ["rating"], "counts")


TOP_GENRE_PER_RATING_SQL = """
WITH c AS (SELECT r.rating, m.genres AS most_frequent_genre, CAST(COUNT(*) AS BIGINT) AS counts
           FROM ratings r LEFT JOIN movies m ON m.movieId = r.movieId GROUP BY 1, 2)
SELECT rating, most_frequent_genre, counts FROM c
WHERE counts = (SELECT MAX(counts) FROM c c2 WHERE c2.rating = c.rating)
"""


def top_tag_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent tag (as stored) per genres string, ties kept; a movie
    without tags contributes one NULL tag."""
    tags = read_table(spark, base, "movie_tags").select("movieId", "tag")
    per_movie = tags.groupBy("movieId", "tag").agg(F.count(F.lit(1)).alias("n"))
    movies = read_table(spark, base, "movies").select("movieId", "genres")
    joined = movies.join(per_movie, "movieId", "left").withColumn("n", F.coalesce("n", F.lit(1)))
    counts = joined.groupBy("genres", F.col("tag").alias("most_frequent_tag")).agg(
        F.sum("n").cast("bigint").alias("counts"))
    return ties_for_max(counts, ["genres"], "counts")


TOP_TAG_PER_GENRE_SQL = """
WITH c AS (SELECT m.genres, t.tag AS most_frequent_tag, CAST(COUNT(*) AS BIGINT) AS counts
           FROM movies m LEFT JOIN movie_tags t ON t.movieId = m.movieId GROUP BY 1, 2)
SELECT genres, most_frequent_tag, counts FROM c
WHERE counts = (SELECT MAX(counts) FROM c c2 WHERE c2.genres = c.genres)
"""


def top_movies_by_raters(spark: SparkSession, base: str) -> DataFrame:
    """Movies in the top ten dense ranks by distinct raters."""
    raters = _ratings(spark, base, "userId", "movieId").groupBy("movieId").agg(
        F.count_distinct("userId").alias("raters"))
    top = top_dense_ranks(raters, F.desc("raters"), 10)
    movies = read_table(spark, base, "movies").select("movieId", "title")
    return top.join(movies, "movieId", "left").select(
        F.col("movieId").alias("movie_id"), "title", "raters", F.col("rank").cast("int"))


TOP_MOVIES_BY_RATERS_SQL = """
WITH s AS (SELECT movieId, CAST(COUNT(DISTINCT userId) AS BIGINT) AS raters FROM ratings GROUP BY movieId),
r AS (SELECT *, DENSE_RANK() OVER (ORDER BY raters DESC) AS rank FROM s)
SELECT r.movieId AS movie_id, m.title, r.raters, CAST(r.rank AS INTEGER) AS rank
FROM r LEFT JOIN movies m ON m.movieId = r.movieId WHERE r.rank <= 10
"""


def top_movies_by_mean(spark: SparkSession, base: str, min_raters: int = 30) -> DataFrame:
    """Movies in the top ten dense ranks by mean rating among those with more
    than ``min_raters`` distinct raters."""
    stats = _movie_stats(spark, base).filter(F.col("raters") > min_raters)
    top = top_dense_ranks(stats, F.desc("avg_rating"), 10)
    movies = read_table(spark, base, "movies").select("movieId", "title")
    return top.join(movies, "movieId", "left").select(
        F.col("movieId").alias("movie_id"), "title", "avg_rating", F.col("rank").cast("int"))


TOP_MOVIES_BY_MEAN_SQL = """
WITH s AS (SELECT movieId, AVG(rating) AS avg_rating FROM ratings GROUP BY movieId
           HAVING COUNT(DISTINCT userId) > 30),
r AS (SELECT *, DENSE_RANK() OVER (ORDER BY avg_rating DESC) AS rank FROM s)
SELECT r.movieId AS movie_id, m.title, r.avg_rating, CAST(r.rank AS INTEGER) AS rank
FROM r LEFT JOIN movies m ON m.movieId = r.movieId WHERE r.rank <= 10
"""


def latest_rating_per_user_movie(spark: SparkSession, base: str) -> DataFrame:
    """Per (user, movie), the most recent rating; a tie goes to the higher rating."""
    r = _ratings(spark, base, "userId", "movieId", "rating", "timestamp")
    latest = r.groupBy("userId", "movieId").agg(F.max(F.struct("timestamp", "rating")).alias("_l"))
    return latest.select("userId", "movieId", F.col("_l.rating").alias("rating"),
                         F.col("_l.timestamp").alias("timestamp"))


LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating, MAX(timestamp) AS timestamp
FROM ratings GROUP BY userId, movieId
"""


def ratings_bucketed_join(spark: SparkSession, base: str, buckets: int | None = None) -> DataFrame:
    """Ratings joined to the catalog through equally bucketed, sorted tables.

    Both sides are written bucketed by ``movieId`` into the same bucket count
    and sorted within buckets, so the sort-merge join reads matching buckets
    side by side with no shuffle of either input.  The bucket count should be
    sized so one bucket of ratings fits a task comfortably.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = job_folder(spark, "bucketed")
    tag = uuid.uuid4().hex[:10]
    tables = {}
    for name, cols in (("ratings", ["userId", "movieId", "rating", "timestamp"]),
                       ("movies", ["movieId", "title", "genres"])):
        table = f"bucketed_{name}_{tag}"
        tables[name] = write_bucketed(read_table(spark, base, name).select(*cols), table, f"{folder}/{name}", n, ["movieId"])
    ratings, movies = tables["ratings"], tables["movies"]
    return ratings.join(movies.hint("merge"), "movieId").select(
        "userId", "movieId", "rating", "timestamp", "title", "genres")


RATINGS_BUCKETED_JOIN_SQL = """
SELECT r.userId, r.movieId, r.rating, r.timestamp, m.title, m.genres
FROM ratings r JOIN movies m ON m.movieId = r.movieId
"""
