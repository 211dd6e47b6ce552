"""Products compared: bought together, by price, over time, and corrected for who rated them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpost.functions.text import letter_words
from starpost.session import stage


def also_bought_pairs(lists: DataFrame, reviews: DataFrame) -> DataFrame:
    """product_a, product_b, reviewers: pairs that the latest entry of either product lists as bought together, with
    the number of reviewers who rated both.

    Reviewers are looked up from the product of the pair that has fewer of them, so a best-seller's reviewers are
    not copied to each of its partners."""
    latest = lists.groupBy("prod_id").agg(F.max_by("also_bought", "line_id").alias("also_bought"))
    pairs = stage(latest.select("prod_id", F.explode("also_bought").alias("other")).where(F.col("prod_id") != F.col("other"))
                  .select(F.least("prod_id", "other").alias("product_a"), F.greatest("prod_id", "other").alias("product_b"))
                  .distinct(), "also_bought_pairs", "pairs")
    rated = stage(reviews.where(F.col("reviewer_id").isNotNull()).select("asin", "reviewer_id").distinct(),
                  "also_bought_pairs", "rated")
    sizes = rated.groupBy("asin").agg(F.count(F.lit(1)).alias("n"))
    a_smaller = F.col("n_a") <= F.col("n_b")
    sized = (pairs.join(sizes.select(F.col("asin").alias("product_a"), F.col("n").alias("n_a")), "product_a")
             .join(sizes.select(F.col("asin").alias("product_b"), F.col("n").alias("n_b")), "product_b")
             .select("product_a", "product_b", F.when(a_smaller, F.col("product_a")).otherwise(F.col("product_b")).alias("few"),
                     F.when(a_smaller, F.col("product_b")).otherwise(F.col("product_a")).alias("many")))
    both = (sized.join(rated.withColumnRenamed("asin", "few"), "few")
            .join(rated.withColumnRenamed("asin", "many"), ["many", "reviewer_id"])
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("reviewers")))
    return pairs.join(both, ["product_a", "product_b"], "left").select(
        "product_a", "product_b", F.coalesce("reviewers", F.lit(0)).cast("long").alias("reviewers"))


def finite(price) -> F.Column:
    """The price when it is a finite number, else null."""
    return F.when(F.abs(price) < float("inf"), price)


def price_rating_bands(entries: DataFrame, reviews: DataFrame, width: float = 50.0) -> DataFrame:
    """Products, reviews and mean rating per price band of the current catalog (latest entry per product).  Bands start
    at whole multiples of ``width``; products without a price share a row whose bounds are null."""
    current = (entries.where(F.col("prod_id").isNotNull()).groupBy("prod_id")
               .agg(F.max_by("price", "line_id").alias("price")).withColumn("price", finite(F.col("price"))))
    rated = reviews.groupBy(F.col("asin").alias("prod_id")).agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    over = F.col("price") % width  # exact, unlike a division, and negative for negative prices
    start = F.col("price") - over - F.when(over < 0, width).otherwise(0.0)
    return (current.join(rated, "prod_id", "left").groupBy(start.alias("price_from"))
            .agg(F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
                 (F.sum("s") / F.sum("n")).alias("rating"))
            .select("price_from", (F.col("price_from") + width).alias("price_to"), "products", "reviews", "rating"))


def catalog_history(entries: DataFrame) -> DataFrame:
    """Every title and price a product has had, with the lines between which each version held; ``to_line_id`` is null
    for the current version.  Entries that repeat the one before continue its version."""
    by_line = Window.partitionBy("prod_id").orderBy("line_id", "name", "price")
    state = F.struct("name", "price")
    changed = (entries.where(F.col("prod_id").isNotNull()).withColumn("price", finite(F.col("price")))
               .withColumn("_before", F.lag(state).over(by_line))
               .where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before"))))
    return changed.select(
        "prod_id", F.row_number().over(by_line).cast("int").alias("version"), "name", "price",
        F.col("line_id").alias("from_line_id"), F.lead("line_id").over(by_line).alias("to_line_id"))


def words_by_star(reviews: DataFrame) -> DataFrame:
    """How many low (below 3) and high (above 3) reviews hold each word, and the odds ratio of low to high, with half a
    review added to every count."""
    words = F.array_distinct(letter_words(F.concat_ws(" ", "summary", "review_text")))
    low, high = (F.col("overall") < 3).cast("long"), (F.col("overall") > 3).cast("long")
    # No word is empty, so the empty one counts every review.
    counts = stage(reviews.where(F.col("overall") != 3).select(
        low.alias("low"), high.alias("high"), F.explode(F.array_append(words, F.lit(""))).alias("word"))
        .groupBy("word").agg(F.sum("low").alias("low_reviews"), F.sum("high").alias("high_reviews")), "words_by_star")
    total = counts.where(F.col("word") == "").first()
    all_low, all_high = (total.low_reviews, total.high_reviews) if total else (0, 0)

    def odds(n: str, of: int) -> F.Column:
        return (F.col(n) + 0.5) / (F.lit(of) - F.col(n) + 0.5)

    return counts.where(F.col("word") != "").withColumn(
        "odds_ratio", odds("low_reviews", all_low) / odds("high_reviews", all_high))


def adjusted_ratings(reviews: DataFrame, penalty: float = 5.0, tolerance: float = 1e-7) -> DataFrame:
    """prod_id, reviews, rating and ``adjusted``: the mean of all ratings plus the product's own offset, once every
    reviewer has an offset for being strict or generous.

    The offsets minimise the squared errors plus ``penalty`` times their squares.  Reviewer offsets follow from those of
    the products, which leaves one linear equation per product.  Conjugate gradients solve them: a round is two joins
    and two sums over distinct (product, reviewer) pairs, and ends in a stored table.  Only five sums reach the driver."""
    job = "adjusted_ratings"
    cells = stage(reviews.where(F.col("reviewer_id").isNotNull()).groupBy(F.col("asin").alias("prod_id"), "reviewer_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")), job, "cells")
    mean = cells.agg(F.sum("s") / F.sum("n")).first()[0]
    if mean is None:
        return cells.select("prod_id", F.col("n").alias("reviews"), F.col("s").alias("rating"), F.col("s").alias("adjusted"))
    reviewers = stage(cells.groupBy("reviewer_id").agg(
        (F.sum("n") + penalty).alias("weight"), F.sum(F.col("s") - mean * F.col("n")).alias("excess")), job, "reviewers")

    def to_products(per_reviewer: DataFrame) -> DataFrame:
        """Sum ``value`` of each product's reviewers."""
        return cells.join(per_reviewer, "reviewer_id").groupBy("prod_id").agg(F.sum(F.col("n") * F.col("value")).alias("shared"))

    products = cells.groupBy("prod_id").agg(F.sum("n").alias("reviews"), F.sum("s").alias("s"))
    share = to_products(reviewers.select("reviewer_id", (F.col("excess") / F.col("weight")).alias("value")))
    state = stage(products.join(share, "prod_id").select(
        "prod_id", "reviews", (F.col("s") / F.col("reviews")).alias("rating"), (F.col("reviews") + penalty).alias("d"),
        F.lit(0.0).alias("x"), (F.col("s") - mean * F.col("reviews") - F.col("shared")).alias("r"))
        .withColumn("p", F.col("r") / F.col("d")), job, "start")
    left = first = state.agg(F.sum(F.col("r") * F.col("r") / F.col("d"))).first()[0]
    while left > tolerance ** 2 * first:
        moved = (cells.join(state.select("prod_id", "p"), "prod_id").groupBy("reviewer_id")
                 .agg(F.sum(F.col("n") * F.col("p")).alias("value")).join(reviewers, "reviewer_id")
                 .select("reviewer_id", (F.col("value") / F.col("weight")).alias("value")))
        state = stage(state.join(to_products(moved), "prod_id").withColumn("q", F.col("d") * F.col("p") - F.col("shared"))
                      .drop("shared"), job, "round")
        sums = state.agg(F.sum(F.col("p") * F.col("q")).alias("pq"), F.sum(F.col("r") * F.col("q") / F.col("d")).alias("rq"),
                         F.sum(F.col("q") * F.col("q") / F.col("d")).alias("qq")).first()
        step = left / sums.pq
        after = max(left - 2 * step * sums.rq + step * step * sums.qq, 0.0)
        residual = F.col("r") - step * F.col("q")
        state = state.select(
            "prod_id", "reviews", "rating", "d", (F.col("x") + step * F.col("p")).alias("x"), residual.alias("r"),
            (residual / F.col("d") + after / left * F.col("p")).alias("p"))
        left = after
    return state.select("prod_id", "reviews", "rating", (F.lit(mean) + F.col("x")).alias("adjusted"))
