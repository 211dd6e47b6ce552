"""Jobs that compare products, over raw catalog and review lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.operators import products as P
from starpost.operators.title_search import match_totals
from starpost.operators.windows import hashtags
from starpost.session import stage
from starpost.sources import catalog as C
from starpost.sources import reviews as V
from starpost.sources.tables import read_table


def _reviews(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return V.valid_reviews(read_table(spark, base, "review_lines"), list(columns))


def _entries(spark: SparkSession, base: str) -> DataFrame:
    return C.catalog_entries(read_table(spark, base, "catalog_lines"))


def also_bought_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Products bought together, with how many reviewers rated both."""
    return P.also_bought_pairs(C.also_bought_lists(read_table(spark, base, "catalog_lines")),
                               _reviews(spark, base, "asin", "reviewer_id"))


def price_rating_bands(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per price band, to see whether dearer products are rated better."""
    return P.price_rating_bands(_entries(spark, base), V.review_keys(read_table(spark, base, "review_lines")))


def catalog_history(spark: SparkSession, base: str) -> DataFrame:
    """Versions of each product's title and price."""
    return P.catalog_history(_entries(spark, base))


def review_words_by_star(spark: SparkSession, base: str) -> DataFrame:
    """Words that go with bad and with good reviews."""
    return P.words_by_star(_reviews(spark, base, "overall", "summary", "review_text"))


def product_rating_adjusted(spark: SparkSession, base: str) -> DataFrame:
    """Product ratings corrected for strict and generous reviewers."""
    return P.adjusted_ratings(_reviews(spark, base, "asin", "reviewer_id", "overall"))


def hashtag_product_search(spark: SparkSession, base: str) -> DataFrame:
    """Every hashtag of the posts with the reviewed products whose current title contains it, and their mean rating.

    Shows which topics that people talk about the catalog covers, and how well."""
    tags = stage(read_table(spark, base, "posts").select(F.explode(hashtags(F.col("text"))).alias("tag"))
                 .groupBy("tag").agg(F.count(F.lit(1)).alias("posts")), "hashtag_product_search", "tags")
    current = (_entries(spark, base).where(F.col("prod_id").isNotNull())
               .groupBy("prod_id").agg(F.max_by(F.struct("name"), "line_id")["name"].alias("name")))
    reviewed = (V.review_keys(read_table(spark, base, "review_lines")).groupBy(F.col("asin").alias("prod_id"))
                .agg(F.count(F.lit(1)).alias("reviews"), F.sum("overall").alias("stars")))
    titles = stage(current.join(reviewed, "prod_id").select("name", "reviews", "stars"), "hashtag_product_search", "titles")
    found = match_totals(tags.select(F.col("tag").alias("term")), titles, ["reviews", "stars"])
    none = F.lit(0).cast("long")
    return tags.join(found.withColumnRenamed("term", "tag"), "tag", "left").select(
        "tag", "posts", F.coalesce("titles", none).alias("products"), F.coalesce("reviews", none).alias("reviews"),
        (F.col("stars") / F.col("reviews")).alias("rating"))
