"""Jobs over raw review lines that follow products and reviewers over time, or search what reviews say."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.operators import reviews as R
from starpost.operators.file_loads import load_review_files
from starpost.plans.ratings import VALID_REVIEWS_CTE
from starpost.session import work_path
from starpost.sources.reviews import valid_reviews
from starpost.sources.tables import read_table


def _reviews(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return valid_reviews(read_table(spark, base, "review_lines"), list(columns))


def product_rating_shift(spark: SparkSession, base: str) -> DataFrame:
    """When each product's rating changed most, to find products that became worse or better."""
    return R.rating_shifts(_reviews(spark, base, "asin", "overall", "review_seconds"))


def reviewer_retention(spark: SparkSession, base: str) -> DataFrame:
    """How many of the reviewers who started in a month come back in each later month."""
    reviews = _reviews(spark, base, "reviewer_id", "review_seconds", "review_ts").where(F.col("review_ts").isNotNull())
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("review_seconds") / 86_400).cast("int"))  # UTC
    return R.retention(reviews.select("reviewer_id", day.alias("review_day")))


def review_search_ranked(spark: SparkSession, base: str, phrase: str = "broken battery", k: int = 20) -> DataFrame:
    """The reviews that say most about a phrase, best match first."""
    return R.search_reviews(_reviews(spark, base, "line_id", "asin", "summary", "review_text"), phrase, k)


def rating_changes_by_file(spark: SparkSession, base: str, table: str | None = None) -> DataFrame:
    """What each review file changed: its products with their mean rating before and after it.

    Name a ``table`` folder to go on from the files that earlier runs loaded into it; by default a new one is begun."""
    return load_review_files(read_table(spark, base, "review_lines"), table or work_path(spark, "rating_changes_by_file"))


def reviewers_in_step(spark: SparkSession, base: str) -> DataFrame:
    """Reviewers who keep reviewing the same products within days of each other, a sign of arranged reviews."""
    return R.reviewers_in_step(_reviews(spark, base, "asin", "reviewer_id", "review_seconds"))


# ---------------------------------------------------------------- expected-result SQL (DuckDB)

REVIEWERS_IN_STEP_SQL = VALID_REVIEWS_CTE + """
, visits AS (
  SELECT DISTINCT asin, reviewer_id, CAST(s->>'$.unixReviewTime' AS BIGINT) AS t FROM valid
  WHERE reviewer_id IS NOT NULL AND json_type(s, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT')
)
SELECT a.reviewer_id AS reviewer_a, b.reviewer_id AS reviewer_b, count(DISTINCT asin) AS products
FROM visits a JOIN visits b USING (asin)
WHERE a.reviewer_id < b.reviewer_id AND abs(a.t - b.t) <= 7 * 86400
GROUP BY ALL HAVING count(DISTINCT asin) >= 2
"""

REVIEWER_RETENTION_SQL = VALID_REVIEWS_CTE + """
, months AS (
  SELECT DISTINCT reviewer_id, CAST(date_trunc('month', review_ts) AS DATE) AS m FROM valid
  WHERE reviewer_id IS NOT NULL AND review_ts IS NOT NULL
), starts AS (
  SELECT reviewer_id, min(m) AS start_month FROM months GROUP BY reviewer_id
), sizes AS (
  SELECT start_month, count(*) AS starters FROM starts GROUP BY start_month
)
SELECT start_month, CAST(date_diff('month', start_month, m) AS INTEGER) AS months_later, starters,
       count(*) AS active, count(*) / starters AS share
FROM months JOIN starts USING (reviewer_id) JOIN sizes USING (start_month)
GROUP BY start_month, m, starters
"""
