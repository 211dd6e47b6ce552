"""Rating math over typed reviews and catalog entries.

Inputs are the DataFrames built by ``sources.reviews`` (asin, overall, ...) and
``sources.catalog`` (prod_id, name, ...).  Aggregations are built-in, so Spark
runs a partial aggregate before the shuffle and hot products cost one row per
task, not one row per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpost.session import stage


def mean_ratings(reviews: DataFrame) -> DataFrame:
    """prod_id, rating: unrounded mean of ``overall`` per asin; repeated reviews count."""
    return reviews.groupBy(F.col("asin").alias("prod_id")).agg(F.avg("overall").alias("rating"))


def rated_products(entries: DataFrame, means: DataFrame, missing_title: str = "drop") -> DataFrame:
    """Attach catalog titles to mean ratings with an inner equi-join on prod_id.

    Several catalog entries for one asin give several rows; nothing is
    de-duplicated.  ``missing_title='drop'`` removes entries whose title is null;
    ``'keep'`` keeps them with the empty string as name.
    """
    if missing_title not in ("drop", "keep"):
        raise ValueError("missing_title must be 'drop' or 'keep'")
    cat = entries.where(F.col("prod_id").isNotNull()).select("prod_id", "name")
    if missing_title == "drop":
        cat = cat.where(F.col("name").isNotNull())
    else:
        cat = cat.select("prod_id", F.coalesce("name", F.lit("")).alias("name"))
    return cat.join(means, "prod_id", "inner").select("prod_id", "name", "rating")


def catalog_rating_full_join(entries: DataFrame, means: DataFrame) -> DataFrame:
    """Full outer match on prod_id with one merged key column.

    Entries without a mean keep a null rating, means without an entry get a
    null name, and an entry with a null asin never matches.
    """
    cat = entries.select("prod_id", "name")
    return cat.join(means, "prod_id", "full_outer").select("prod_id", "name", "rating")


def _lower_term(term: str) -> str:
    return term.lower()


def search_regex(rated: DataFrame, term: str) -> DataFrame:
    """Rows whose lower-cased name contains a match of the lower-cased term,
    read as a Java regular expression with Unicode character classes.

    Lower-casing the term also turns escapes such as \\D into \\d; an empty term
    matches every row.
    """
    pattern = "(?U)" + _lower_term(term)
    return rated.where(F.lower(F.col("name")).rlike(pattern))


def search_like(rated: DataFrame, term: str) -> DataFrame:
    """Rows whose lower-cased name is LIKE '%term%' (term lower-cased, its % and _
    left as wildcards, not escaped); a null name never matches."""
    pattern = "%" + _lower_term(term) + "%"
    return rated.where(F.lower(F.col("name")).like(pattern))


def first_ranked(df: DataFrame, n: int, order: list) -> DataFrame:
    """The first ``n`` rows by ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: each task keeps its
    own top n and only those rows move, so no global sort happens.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def ranked(df: DataFrame, order: list) -> DataFrame:
    """All rows with ``rank`` 1..n by ``order``, without gathering them in one task.

    The sorted rows are stored with their place in their partition; the sizes of the partitions before add the rest."""
    placed = stage(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked")
    part, row = F.shiftright("_place", 33), F.col("_place").bitwiseAND((1 << 33) - 1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = sizes.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    # One row per partition, so the broadcast stays small whatever the data.
    return (placed.withColumn("_part", part).join(F.broadcast(before), "_part")
            .select((F.col("_before") + row + 1).alias("rank"), *df.columns))


def rating_histogram(reviews: DataFrame) -> DataFrame:
    """prod_id, overall, reviews: number of reviews per asin and star value."""
    return (reviews.groupBy(F.col("asin").alias("prod_id"), "overall")
            .agg(F.count(F.lit(1)).alias("reviews")))


def product_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per product: reviews, mean, min, max, sample stddev and distinct reviewers."""
    return reviews.groupBy(F.col("asin").alias("prod_id")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("overall").alias("rating"),
        F.min("overall").alias("min_rating"),
        F.max("overall").alias("max_rating"),
        F.stddev_samp("overall").alias("stddev"),
        F.count_distinct("reviewer_id").alias("reviewers"),
    )


def top_rated_products(reviews: DataFrame, entries: DataFrame, k: int = 10,
                       min_reviews: int = 5) -> DataFrame:
    """The k best-rated products with at least ``min_reviews`` reviews and the title
    of their latest catalog entry.  Titles are looked up only for the k winners."""
    stats = (reviews.groupBy(F.col("asin").alias("prod_id"))
             .agg(F.avg("overall").alias("rating"), F.count(F.lit(1)).alias("reviews"))
             .where(F.col("reviews") >= min_reviews))
    order = [F.desc("rating"), F.desc("reviews"), F.asc("prod_id")]
    top = first_ranked(stats, k, order)
    latest = (entries.where(F.col("prod_id").isNotNull())
              .join(F.broadcast(top.select("prod_id")), "prod_id", "left_semi")
              .groupBy("prod_id").agg(F.max_by("name", "line_id").alias("name")))
    return (top.join(F.broadcast(latest), "prod_id", "left")
            .select("rank", "prod_id", "name", "rating", "reviews"))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, distinct products, mean rating given, first and last review time."""
    return (reviews.where(F.col("reviewer_id").isNotNull())
            .groupBy("reviewer_id").agg(
                F.count(F.lit(1)).alias("reviews"),
                F.count_distinct("asin").alias("products"),
                F.avg("overall").alias("mean_given"),
                F.min("review_ts").alias("first_review_ts"),
                F.max("review_ts").alias("last_review_ts")))


def monthly_rating_trend(reviews: DataFrame) -> DataFrame:
    """prod_id, month (first day, UTC), reviews, rating per product and calendar month."""
    dated = reviews.where(F.col("review_ts").isNotNull())
    # The UTC calendar day from epoch seconds, whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("review_ts")) / 86400).cast("int"))
    month = F.trunc(utc_day, "month")
    return (dated.groupBy(F.col("asin").alias("prod_id"), month.alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("overall").alias("rating")))


def helpfulness_by_star(reviews: DataFrame) -> DataFrame:
    """Per star value: reviews with votes, helpful and total votes, and their ratio."""
    voted = reviews.where(F.col("total_votes").isNotNull() & (F.col("total_votes") > 0))
    agg = voted.groupBy("overall").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpful_votes").alias("helpful_votes"),
        F.sum("total_votes").alias("total_votes"))
    return agg.withColumn("ratio", F.col("helpful_votes") / F.col("total_votes"))


def latest_review_per_reviewer(reviews: DataFrame) -> DataFrame:
    """One current review per (reviewer, product): the largest review time wins,
    reviews without a time rank below any time, ties go to the larger line_id."""
    keyed = reviews.where(F.col("reviewer_id").isNotNull())
    order_key = F.struct(F.col("review_seconds").isNotNull().alias("timed"), "review_seconds", "line_id")
    winner = keyed.groupBy("reviewer_id", F.col("asin").alias("prod_id")).agg(
        F.max_by(F.struct("overall", "review_ts", "line_id", "review_seconds"), order_key).alias("w"))
    return winner.select("reviewer_id", "prod_id", "w.overall", "w.review_ts", "w.line_id", "w.review_seconds")


def catalog_title_conflicts(entries: DataFrame) -> DataFrame:
    """Asins whose entries hold two or more distinct titles (null counts as a title)."""
    keyed = entries.where(F.col("prod_id").isNotNull())
    agg = keyed.groupBy("prod_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.struct(F.col("name").isNull().alias("n"), F.col("name").alias("t"))).alias("titles"),
        F.max_by("name", "line_id").alias("last_title"))
    return agg.where(F.col("titles") >= 2)


def coverage_gaps(reviews: DataFrame, entries: DataFrame) -> DataFrame:
    """Reviewed asins missing from the catalog ('no_catalog', with their review
    count) and catalog asins without reviews ('no_reviews', 0)."""
    reviewed = reviews.groupBy(F.col("asin").alias("prod_id")).agg(F.count(F.lit(1)).alias("reviews"))
    catalog = entries.where(F.col("prod_id").isNotNull()).select("prod_id").distinct()
    no_catalog = (reviewed.join(catalog, "prod_id", "left_anti")
                  .select("prod_id", F.lit("no_catalog").alias("gap"), "reviews"))
    no_reviews = (catalog.join(reviewed, "prod_id", "left_anti")
                  .select("prod_id", F.lit("no_reviews").alias("gap"), F.lit(0).cast("bigint").alias("reviews")))
    return no_catalog.unionByName(no_reviews)


def duplicate_lines(lines: DataFrame, text: "F.Column") -> DataFrame:
    """Trimmed texts that occur on two or more lines: first_line_id, copies, files.

    Lines are grouped by the SHA-256 digest of their text (32 bytes), so the
    shuffle moves digests, not review texts that can be many kilobytes."""
    keyed = (lines.select("line_id", "file_name", text.alias("_t")).where(F.col("_t") != "")
             .select("line_id", "file_name", F.unhex(F.sha2(F.col("_t"), 256)).alias("_t")))
    agg = keyed.groupBy("_t").agg(
        F.min("line_id").alias("first_line_id"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_name").alias("files"))
    return agg.where(F.col("copies") >= 2).select("first_line_id", "copies", "files")


def category_ratings(reviews: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean rating per catalog category path ('Electronics > Cable').

    Each product's categories come from its latest catalog entry.  Reviews are
    first reduced to (count, sum) per product, so the join and the category
    aggregate work on one row per product and path, not per review.
    """
    latest = (categories.groupBy("prod_id")
              .agg(F.max_by("categories", "line_id").alias("categories")))
    paths = latest.select("prod_id", F.explode_outer("categories").alias("path")).where(F.col("path").isNotNull())
    paths = paths.select("prod_id", F.concat_ws(" > ", "path").alias("category")).distinct()
    per_product = reviews.groupBy(F.col("asin").alias("prod_id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("overall").alias("s"))
    joined = paths.join(per_product, "prod_id", "inner")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("n").alias("reviews"),
        (F.sum("s") / F.sum("n")).alias("rating"))
