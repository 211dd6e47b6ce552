"""Reviews over time and reviews found by their words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpost.functions.text import letter_words
from starpost.operators.learn import dense_index
from starpost.operators.ratings import first_ranked
from starpost.session import stage

#: Seconds of one part of a product's history, so that a busy product is spread over many tasks.
SPAN = 30 * 86_400
#: Reviews of the same product and time that one task compares with each other, about.
COMPARISONS_PER_TASK = 4_000_000


def rating_shifts(reviews: DataFrame) -> DataFrame:
    """The time that best divides each product's ratings into an earlier and a later level.

    ``reviews`` has asin, overall and review_seconds; reviews without a time are left out.  A division gains the more,
    the further the means before and after it differ and the more reviews both hold: it is what two means explain of
    the squared errors around one mean.  Of equal gains the earliest time wins.  Products with one review time have none."""
    job = "rating_shifts"
    span = F.floor(F.col("shift_time") / SPAN).alias("span")
    times = stage(reviews.where(F.col("review_seconds").isNotNull())
                  .groupBy(F.col("asin").alias("prod_id"), F.col("review_seconds").alias("shift_time"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s")).select("*", span), job, "times")
    to_here = (Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("prod_id").orderBy("span").rowsBetween(*to_here)
    spans = times.groupBy("prod_id", "span").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).select(
        "prod_id", "span", F.sum("n").over(earlier).alias("n_spans"), F.sum("s").over(earlier).alias("s_spans"))
    totals = times.groupBy("prod_id").agg(F.sum("n").alias("n_all"), F.sum("s").alias("s_all"))
    within = Window.partitionBy("prod_id", "span").orderBy("shift_time").rowsBetween(*to_here)

    def before(name: str) -> F.Column:
        return F.coalesce(f"{name}_spans", F.lit(0)) + F.coalesce(F.sum(name).over(within), F.lit(0))

    n1, n2 = F.col("reviews_before"), F.col("reviews_after")
    splits = stage(
        times.join(spans, ["prod_id", "span"]).withColumn("reviews_before", before("n")).withColumn("s1", before("s"))
        .where(n1 > 0).join(totals, "prod_id").withColumn("reviews_after", F.col("n_all") - n1)
        .select("prod_id", "shift_time", "reviews_before", "reviews_after", (F.col("s1") / n1).alias("rating_before"),
                ((F.col("s_all") - F.col("s1")) / n2).alias("rating_after"))
        .withColumn("gain", n1 * n2 / (n1 + n2) * F.pow(F.col("rating_before") - F.col("rating_after"), F.lit(2))), job, "splits")
    best = splits.groupBy("prod_id").agg(F.max("gain").alias("best"))
    as_good = F.col("gain") >= F.col("best") - 1e-9 * F.greatest("best", F.lit(1.0))
    values = [c for c in splits.columns if c != "prod_id"]
    return (splits.join(best, "prod_id").where(as_good).groupBy("prod_id")
            .agg(F.min_by(F.struct(*values), "shift_time").alias("first")).select("prod_id", "first.*"))


def retention(reviews: DataFrame) -> DataFrame:
    """How many reviewers of each starting month review again in each later month, as numbers and as a share.

    ``reviews`` has reviewer_id and review_day; rows without either are left out.  Months without any of them have no row."""
    months = (reviews.where(F.col("reviewer_id").isNotNull() & F.col("review_day").isNotNull())
              .select("reviewer_id", F.trunc("review_day", "month").alias("month")).distinct())
    start = F.min("month").over(Window.partitionBy("reviewer_id"))  # one row a month at most
    later = ((F.year("month") - F.year("start_month")) * 12 + F.month("month") - F.month("start_month")).cast("int")
    active = (months.withColumn("start_month", start).groupBy("start_month", later.alias("months_later"))
              .agg(F.count(F.lit(1)).alias("active")))
    starters = F.max(F.when(F.col("months_later") == 0, F.col("active"))).over(Window.partitionBy("start_month"))
    return active.select("start_month", "months_later", starters.alias("starters"), "active",
                         (F.col("active") / starters).alias("share"))


def search_reviews(reviews: DataFrame, phrase: str, k: int = 20) -> DataFrame:
    """The ``k`` reviews that say most about ``phrase``, as rank, line_id, prod_id and score (BM25).

    ``reviews`` has line_id, asin, summary and review_text.  Rare words of the phrase count more than common ones, and
    a hit in a short review more than one in a long review.  Case and word order don't matter."""
    terms = reviews.sparkSession.range(1).select(F.array_distinct(letter_words(F.lit(phrase)))).first()[0]
    words = reviews.select("line_id", F.col("asin").alias("prod_id"),
                           letter_words(F.concat_ws(" ", "summary", "review_text")).alias("words"))

    def held(term: str) -> F.Column:
        return F.size(F.filter("words", lambda word: word == term))

    found = [f"n{i}" for i in range(len(terms))]
    counted = stage(words.select("line_id", "prod_id", F.size("words").alias("length"),
                                 *(held(term).alias(n) for n, term in zip(found, terms))), "search_reviews")
    totals = counted.agg(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("length"),
                         *(F.count_if(F.col(n) > 0).alias(n) for n in found)).first()
    score, hit = F.lit(0.0), F.lit(False)
    for n in found:
        rarity = F.log(F.lit(1 + (totals.reviews - totals[n] + 0.5) / (totals[n] + 0.5)))
        score += rarity * 2.2 * F.col(n) / (F.col(n) + 0.3 + 0.9 * F.col("length") / F.lit(totals.length or 1.0))
        hit |= F.col(n) > 0
    hits = counted.where(hit).select("line_id", "prod_id", score.alias("score"))
    return first_ranked(hits, k, [F.round("score", 9).desc(), F.asc("line_id")]).select("rank", "line_id", "prod_id", "score")


def reviewers_in_step(reviews: DataFrame, days: int = 7, min_products: int = 2) -> DataFrame:
    """Pairs of reviewers who reviewed at least ``min_products`` same products, each within ``days`` of each other.

    ``reviews`` has asin, reviewer_id and review_seconds; rows without a reviewer or time are left out.  Returns
    reviewer_a, reviewer_b (in binary order) and products, the number of products they met on.

    Every meeting is found once, as three numbers, and shuffled once.  Meetings can grow with the square of a product's
    reviews, so the number of tasks follows the number of comparisons, not the size of the reviews."""
    if days < 1 or min_products < 1:
        raise ValueError("days and min_products must be 1 at least")
    span, job = days * 86_400, "reviewers_in_step"
    named = stage(reviews.where(F.col("reviewer_id").isNotNull() & F.col("review_seconds").isNotNull())
                  .select("asin", F.col("reviewer_id").alias("who"), F.col("review_seconds").alias("at")).distinct(), job, "named")
    reviewers = dense_index(named, "who", "reviewer")
    # Times at most a span apart lie in the same cell or in neighbouring ones.
    visits = stage(named.join(reviewers, "who").join(dense_index(named, "asin", "product"), "asin")
                   .select("product", "reviewer", "at", F.expr(f"at div {span}").alias("cell")), job, "visits")
    cells = visits.groupBy("product", "cell").agg(F.count(F.lit(1)).cast("double").alias("n"))
    comparisons = cells.agg(F.sum(2 * F.col("n") * F.col("n"))).first()[0] or 0
    tasks = max(visits.sparkSession.sparkContext.defaultParallelism, math.ceil(comparisons / COMPARISONS_PER_TASK))

    earlier = visits.select("product", F.col("reviewer").alias("one"), F.col("at").alias("since"),
                            F.explode(F.array(F.col("cell"), F.col("cell") + 1)).alias("cell"))
    one, other, wait = F.col("one"), F.col("reviewer"), F.col("at") - F.col("since")
    meets = (one != other) & wait.between(0, span) & ((wait > 0) | (one < other))
    met = (earlier.repartition(tasks, "product", "cell").join(visits.repartition(tasks, "product", "cell"), ["product", "cell"])
           .where(meets).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b"), "product"))
    # Most pairs meet once. Numbering a pair's products takes one sort of the meetings, and only pairs with enough are grouped.
    nth = F.dense_rank().over(Window.partitionBy("a", "b").orderBy("product"))
    pairs = (met.repartition(tasks, "a", "b").withColumn("nth", nth).where(F.col("nth") >= min_products)
             .groupBy("a", "b").agg(F.max("nth").cast("long").alias("products")))
    first, second = (reviewers.select(F.col("reviewer").alias(key), F.col("who").alias(f"who_{key}")) for key in ("a", "b"))
    return pairs.join(first, "a").join(second, "b").select(
        F.least("who_a", "who_b").alias("reviewer_a"), F.greatest("who_a", "who_b").alias("reviewer_b"), "products")
