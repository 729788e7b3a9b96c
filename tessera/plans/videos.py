"""Video catalogue reports over ``video_lines`` (tab-separated records).

A record is valid when it has more than five fields; field 0 is the video id, 1 the
category and 2 the rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import records as Rec
from tessera.operators import relational as R
from tessera.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_lines")


def category_counts(lines: DataFrame) -> DataFrame:
    """Valid records (more than five fields) per category."""
    valid = Rec.valid_records(lines)
    return valid.groupBy(F.get("f", 1).alias("category")).agg(F.count(F.lit(1)).alias("n"))


def mean_ratings(lines: DataFrame) -> DataFrame:
    """Mean numeric rating per video over its valid records."""
    valid = Rec.valid_records(lines)
    rated = valid.select(F.get("f", 0).alias("video_id"),
                         Rec.numeric_or_null(F.get("f", 2)).alias("rating"))
    return rated.where(F.col("rating").isNotNull()).groupBy("video_id").agg(
        F.avg("rating").alias("mean_rating"))


def scan_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Video id, category and rating picked by position, plus the field count."""
    return Rec.pick_fields(_lines(spark, tables_dir), "\t",
                           {"video_id": 0, "category": 1, "rating": 2}, count_col="n_fields")


def video_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records per category."""
    return category_counts(_lines(spark, tables_dir))


def video_rating_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean numeric rating per video over its valid records."""
    return mean_ratings(_lines(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five categories with the most valid records."""
    counts = category_counts(_lines(spark, tables_dir))
    return R.top_k(counts, 5, [F.col("n").desc(), F.col("category").asc()]).select(
        "rank", "category", "n")


def top_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten videos with the highest mean rating (compared at 9 decimal places)."""
    means = mean_ratings(_lines(spark, tables_dir))
    order = [F.round("mean_rating", 9).desc(), F.col("video_id").asc()]
    return R.top_k(means, 10, order).select("rank", "video_id", "mean_rating")


# ---- DuckDB statements of the same reports (tables registered as views by name) ----

_FIELDS = "SELECT string_split(line, chr(9)) AS f FROM video_lines"
_VALID = f"SELECT f FROM ({_FIELDS}) WHERE len(f) > 5"
_CATEGORIES = f"SELECT f[2] AS category, count(*)::BIGINT AS n FROM ({_VALID}) GROUP BY 1"
_MEANS = rf"""SELECT f[1] AS video_id, avg(f[3]::DOUBLE) AS mean_rating FROM ({_VALID})
WHERE regexp_full_match(f[3], '-?[0-9]+(\.[0-9]*)?|-?\.[0-9]+') GROUP BY 1"""

SCAN_DELIMITED_SQL = f"""
SELECT f[1] AS video_id, f[2] AS category, f[3] AS rating, len(f)::INT AS n_fields
FROM ({_FIELDS})"""

VIDEO_CATEGORY_JOB_SQL = _CATEGORIES
VIDEO_RATING_JOB_SQL = _MEANS

TOP_CATEGORIES_SQL = f"""
SELECT rank::INT AS rank, category, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, category) AS rank, category, n
  FROM ({_CATEGORIES}))
WHERE rank <= 5"""

TOP_RATED_SQL = f"""
SELECT rank::INT AS rank, video_id, mean_rating FROM (
  SELECT row_number() OVER (ORDER BY round(mean_rating, 9) DESC, video_id) AS rank,
         video_id, mean_rating
  FROM ({_MEANS}))
WHERE rank <= 10"""
