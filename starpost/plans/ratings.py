"""Batch rating jobs over raw review lines and catalog lines.

Review lines are JSON lines; catalog lines are Python dict literals.  The jobs
compute mean ratings, attach catalog titles, search titles, summarise reviews
and write the file formats older consumers expect.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starpost.functions import jsontypes as J
from starpost.functions.text import double_text
from starpost.operators import ratings as R
from starpost.operators.title_index import search_titles, store_titles
from starpost.operators.upsert import upsert
from starpost.session import stage, work_path
from starpost.sinks import files as K
from starpost.sinks.bucketed import write_bucketed
from starpost.sources import catalog as C
from starpost.sources import reviews as V
from starpost.sources.tables import read_table

DEFAULT_REGEX_TERM = "blue (cable|hub)"
DEFAULT_LIKE_TERM = "widget"


def _review_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "review_lines")


def _catalog_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "catalog_lines")


def means_from(spark: SparkSession, base: str) -> DataFrame:
    """prod_id, rating over the valid review lines of ``review_lines``."""
    return R.mean_ratings(V.review_keys(_review_lines(spark, base)))


def entries_from(spark: SparkSession, base: str) -> DataFrame:
    """Decodable catalog entries of ``catalog_lines``."""
    return C.catalog_entries(_catalog_lines(spark, base))


# ---------------------------------------------------------------- scans

REVIEW_COLUMNS = ["asin", "overall", "reviewer_id", "helpful_votes", "total_votes", "review_ts", "summary", "review_text"]


def reviews_and_rejects(lines: DataFrame, folder: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Valid reviews with the typed ``columns``, and the other non-blank lines with their reason.

    One pass over the lines writes both under ``folder``."""
    reviews, rejects = K.split_rows(V.review_outcomes(lines, columns), F.col("status") == "valid", folder)
    return (reviews.select("line_id", "file_name", *columns),
            rejects.select("line_id", "file_name", F.col("status").alias("reason"), "line"))


def review_scan_typed(spark: SparkSession, base: str) -> DataFrame:
    """Typed rows of every valid review line; invalid lines are set aside with their reason."""
    folder = os.path.join(work_path(spark, "review_scan_typed"), "lines")
    return reviews_and_rejects(_review_lines(spark, base), folder, REVIEW_COLUMNS)[0]


def review_line_validation(spark: SparkSession, base: str) -> DataFrame:
    """Lines per file and validation status; invalid lines are set aside."""
    classified = V.classify_review_lines(_review_lines(spark, base))
    raw = F.when(~F.col("status").isin("valid", "blank"), F.col("line")).alias("line")
    path = os.path.join(work_path(spark, "review_line_validation"), "lines")
    sound, rejects = K.split_rows(classified.select("line_id", "file_name", "status", raw),
                                  F.col("status").isin("valid", "blank"), path)
    return (sound.select("file_name", "status").union(rejects.select("file_name", "status"))
            .groupBy("file_name", "status").agg(F.count(F.lit(1)).alias("lines")))


# ---------------------------------------------------------------- mean ratings

def mean_rating_job(spark: SparkSession, lines: DataFrame, output_dir: str,
                    split_dir: str | None = None) -> DataFrame:
    """Mean rating per product over the valid lines of ``lines`` (line_id,
    file_name, line), written as a headerless CSV folder; refuses an existing
    ``output_dir``.  With ``split_dir``, the lines' products and stars and the invalid lines are kept there."""
    reviews = reviews_and_rejects(lines, split_dir, ["asin", "overall"])[0] if split_dir else V.review_keys(lines)
    K.write_csv(R.mean_ratings(reviews), output_dir, single_file=False)
    return K.read_csv(spark, output_dir, schema="prod_id string, rating double")


def review_mean_rating(spark: SparkSession, base: str) -> DataFrame:
    out = work_path(spark, "review_mean_rating")
    return mean_rating_job(spark, _review_lines(spark, base), os.path.join(out, "means"),
                           os.path.join(out, "lines"))


def review_mean_rating_failfast(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating per product; any non-blank line that is not a valid review
    fails the job before anything is returned."""
    typed = V.classify_review_lines(_review_lines(spark, base)).select("line_id", "status", "asin", "overall")
    checked = typed.where(F.col("status") != "blank").where(
        F.when(F.col("status") != "valid",
               F.raise_error(F.concat(F.lit("invalid review line "), F.col("line_id").cast("string"),
                                      F.lit(": "), F.col("status"))))
        .otherwise(F.lit(True)))
    return R.mean_ratings(checked)


def mean_rating_text_export(spark: SparkSession, base: str) -> DataFrame:
    """Mean ratings as unquoted 'asin,mean' text lines in one file of a new folder."""
    means = means_from(spark, base)
    lines = means.select(F.concat(F.col("prod_id"), F.lit(","), double_text(F.col("rating"))).alias("line"))
    out = os.path.join(work_path(spark, "mean_rating_text_export"), "avg_rating")
    K.write_text_lines(lines, out, single_file=True)
    return K.read_text_lines(spark, out)


# ---------------------------------------------------------------- catalog

def entries_and_rejects(lines: DataFrame, folder: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``columns`` of the decodable catalog lines, and the other lines with their reason; one pass writes both under
    ``folder``.  Raw text is copied only where it is rejected."""
    decoded = C.decode_catalog_lines(lines).select(
        "line_id", "file_name", *[c for c in columns if c != "line_id"], "decoded",
        F.col("error").alias("reason"), F.when(~F.col("decoded"), F.col("line")).alias("line"))
    entries, rejects = K.split_rows(decoded, F.col("decoded"), folder)
    return entries.select(*columns), rejects.select("line_id", "file_name", "reason", "line")


def catalog_parse(spark: SparkSession, base: str) -> DataFrame:
    """line_id, prod_id, name of every decodable catalog line; others quarantined."""
    folder = os.path.join(work_path(spark, "catalog_parse"), "lines")
    return entries_and_rejects(_catalog_lines(spark, base), folder, ["line_id", "prod_id", "name"])[0]


def catalog_current_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Upsert catalog entries into a current-catalog table keyed by asin; the
    latest line wins."""
    root = work_path(spark, "catalog_current_upsert")
    entries, _ = entries_and_rejects(_catalog_lines(spark, base), os.path.join(root, "lines"),
                                     ["prod_id", "name", "price", "line_id"])
    table = os.path.join(root, "current_catalog")
    return upsert(spark, table, entries.where(F.col("prod_id").isNotNull()), ["prod_id"], [F.col("line_id")])


def catalog_title_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return R.catalog_title_conflicts(entries_from(spark, base))


def catalog_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    return R.coverage_gaps(V.review_keys(_review_lines(spark, base)), entries_from(spark, base))


# ---------------------------------------------------------------- joins

def rated_products_job(spark: SparkSession, entries: DataFrame, means: DataFrame, output_dir: str,
                       missing_title: str = "keep") -> DataFrame:
    """Join titles to means and write the rows as quoted headerless CSV."""
    rated = R.rated_products(entries, means, missing_title)
    K.write_csv(rated, output_dir, single_file=False)
    return K.read_csv(spark, output_dir)


def rated_products_keep_untitled(spark: SparkSession, base: str) -> DataFrame:
    out = os.path.join(work_path(spark, "rated_products_keep_untitled"), "rated")
    return rated_products_job(spark, entries_from(spark, base), means_from(spark, base), out, "keep")


def rated_products_drop_untitled(spark: SparkSession, base: str) -> DataFrame:
    out = os.path.join(work_path(spark, "rated_products_drop_untitled"), "rated")
    return rated_products_job(spark, entries_from(spark, base), means_from(spark, base), out, "drop")


RATING_BUCKETS = 256


def store_for_joins(spark: SparkSession, base: str, folder: str, buckets: int = RATING_BUCKETS) -> tuple[DataFrame, DataFrame]:
    """Catalog entries and mean ratings, stored under ``folder`` in matching buckets by product.

    ``operators.ratings.rated_products`` and ``catalog_rating_full_join`` join them without a shuffle, as often as needed."""
    return (write_bucketed(entries_from(spark, base).select("prod_id", "name"), f"{folder}/entries", "prod_id", buckets),
            write_bucketed(means_from(spark, base), f"{folder}/means", "prod_id", buckets))


def catalog_rating_full_join(spark: SparkSession, base: str) -> DataFrame:
    return R.catalog_rating_full_join(entries_from(spark, base), means_from(spark, base))


def rated_products_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Rated products (untitled dropped) as lines of one quoted CSV file."""
    # A title may hold a line end, so the result is the lines as computed, one per product, not the file's lines.
    rated = R.rated_products(entries_from(spark, base), means_from(spark, base), "drop")
    lines = stage(rated.select(K.csv_line(rated.columns).alias("line")), "rated_products_csv_export", "lines")
    K.write_text_lines(lines, os.path.join(work_path(spark, "rated_products_csv_export"), "prodname_avg_rating"))
    return lines


def ratings_chain(spark: SparkSession, review_lines: DataFrame, catalog_lines: DataFrame,
                  root: str) -> DataFrame:
    """The batch chain through files: means -> CSV folder -> read back -> join
    titles (untitled dropped) -> CSV folder -> read back.  Invalid review and
    catalog lines are quarantined; existing output folders are refused."""
    means_dir = os.path.join(root, "avg_rating")
    rated_dir = os.path.join(root, "prodname_avg_rating")
    means = mean_rating_job(spark, review_lines, means_dir, os.path.join(root, "review_lines"))
    entries, _ = entries_and_rejects(catalog_lines, os.path.join(root, "catalog_lines"), ["line_id", "prod_id", "name"])
    return rated_products_job(spark, entries, means, rated_dir, "drop")


def ratings_chain_files(spark: SparkSession, base: str) -> DataFrame:
    return ratings_chain(spark, _review_lines(spark, base), _catalog_lines(spark, base),
                         work_path(spark, "ratings_chain_files"))


def mean_rating_files(spark: SparkSession, reviews_path: str, output_dir: str,
                      split_dir: str | None = None) -> DataFrame:
    """Mean ratings of raw JSON-lines review files into a new CSV folder."""
    from starpost.sources.tables import read_line_files
    return mean_rating_job(spark, read_line_files(spark, reviews_path), output_dir, split_dir)


def rated_products_files(spark: SparkSession, catalog_path: str, ratings_path: str, output_dir: str,
                         missing_title: str = "keep") -> DataFrame:
    """Raw catalog files joined with a mean-rating CSV folder (as written by
    ``mean_rating_files``) into a new quoted CSV folder."""
    from starpost.sources.tables import read_line_files
    entries = C.catalog_entries(read_line_files(spark, catalog_path))
    means = K.read_csv(spark, ratings_path, schema="prod_id string, rating double")
    return rated_products_job(spark, entries, means, output_dir, missing_title)


def title_search_files(spark: SparkSession, term: str, rated_path: str, mode: str = "regex",
                       limit: int | None = None) -> DataFrame:
    """Search a rated-products CSV folder by title: ``mode='regex'`` returns every
    hit, ``mode='like'`` the first ``limit`` (default 20) hits by product id."""
    rated = K.read_csv(spark, rated_path)
    if mode == "regex":
        return R.search_regex(rated, term)
    if mode == "like":
        hits = R.search_like(rated.where(F.col("name").isNotNull()), term)
        top = R.first_ranked(hits, limit or 20, [F.asc("prod_id"), F.asc("name"), F.asc("rating")])
        return top.select("rank", "prod_id", "name", "rating")
    raise ValueError("mode must be 'regex' or 'like'")


# ---------------------------------------------------------------- search

def rated_for_search(spark: SparkSession, base: str, missing_title: str) -> DataFrame:
    return R.rated_products(entries_from(spark, base), means_from(spark, base), missing_title)


def title_search_regex(spark: SparkSession, base: str, term: str = DEFAULT_REGEX_TERM) -> DataFrame:
    return R.search_regex(rated_for_search(spark, base, "keep"), term)


def title_search_like_first20(spark: SparkSession, base: str, term: str = DEFAULT_LIKE_TERM) -> DataFrame:
    hits = R.search_like(rated_for_search(spark, base, "drop"), term)
    top = R.first_ranked(hits, 20, [F.asc("prod_id"), F.asc("name"), F.asc("rating")])
    return top.select("rank", "prod_id", "name", "rating")


def title_search_indexed(spark: SparkSession, base: str, term: str = DEFAULT_REGEX_TERM) -> DataFrame:
    """Store an index of the rated products' titles and search it for a regular expression.

    Later searches go on with ``title_index.search_titles`` on the same folder and read a few blocks each."""
    index = work_path(spark, "title_search_indexed")
    store_titles(rated_for_search(spark, base, "keep"), index)
    return search_titles(spark, index, term)


def search_report_lines(hits: DataFrame) -> DataFrame:
    """'ProdId: <id>, Name: <name>, Rating: <rating>' per hit."""
    return hits.select(F.concat(F.lit("ProdId: "), F.col("prod_id"), F.lit(", Name: "), F.col("name"),
                                F.lit(", Rating: "), double_text(F.col("rating"))).alias("line"))


def title_search_report(spark: SparkSession, base: str, term: str = DEFAULT_REGEX_TERM) -> DataFrame:
    # A title may hold a line end, so the result is the lines as computed, not the report file's lines.
    lines = stage(search_report_lines(title_search_regex(spark, base, term)), "title_search_report", "lines")
    K.write_text_lines(lines, os.path.join(work_path(spark, "title_search_report"), "report"), single_file=False)
    return lines


# ---------------------------------------------------------------- summaries

def _typed_reviews(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    return V.valid_reviews(_review_lines(spark, base), list(columns))


def rating_histogram(spark: SparkSession, base: str) -> DataFrame:
    return R.rating_histogram(V.review_keys(_review_lines(spark, base)))


def product_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    return R.product_rating_summary(_typed_reviews(spark, base, "asin", "overall", "reviewer_id"))


def top_rated_products(spark: SparkSession, base: str, k: int = 10, min_reviews: int = 5) -> DataFrame:
    return R.top_rated_products(V.review_keys(_review_lines(spark, base)), entries_from(spark, base),
                                k, min_reviews)


def reviewer_activity(spark: SparkSession, base: str) -> DataFrame:
    return R.reviewer_activity(_typed_reviews(spark, base, "reviewer_id", "asin", "overall", "review_ts"))


def monthly_rating_trend(spark: SparkSession, base: str) -> DataFrame:
    return R.monthly_rating_trend(_typed_reviews(spark, base, "asin", "overall", "review_ts"))


def helpfulness_by_star(spark: SparkSession, base: str) -> DataFrame:
    return R.helpfulness_by_star(_typed_reviews(spark, base, "overall", "helpful_votes", "total_votes"))


def duplicate_review_lines(spark: SparkSession, base: str) -> DataFrame:
    return R.duplicate_lines(_review_lines(spark, base), J.strip_text(F.col("line")))


def catalog_category_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Mean rating, rated products and reviews per catalog category path."""
    return R.category_ratings(V.review_keys(_review_lines(spark, base)),
                              C.catalog_categories(_catalog_lines(spark, base)))


def review_upsert_latest(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the current review per (reviewer, product) into a review table."""
    latest = R.latest_review_per_reviewer(_typed_reviews(
        spark, base, "line_id", "reviewer_id", "asin", "overall", "review_ts", "review_seconds"))
    table = os.path.join(work_path(spark, "review_upsert_latest"), "reviews")
    order = [F.col("review_seconds").isNotNull(), F.col("review_seconds"), F.col("line_id")]
    return upsert(spark, table, latest, ["reviewer_id", "prod_id"], order).drop("review_seconds")


# ---------------------------------------------------------------- expected-result SQL (DuckDB)
# Each constant states, over the input tables registered as views, exactly what
# the job of the same subject returns; the tests run both and compare.

VALID_REVIEWS_CTE = r"""
WITH trimmed AS (
  SELECT line_id, file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM review_lines
), valid AS (
  SELECT line_id, file_name, s,
         s->>'$.asin' AS asin,
         CAST(s->>'$.overall' AS DOUBLE) AS overall,
         CASE WHEN json_type(s, '$.reviewerID') = 'VARCHAR' THEN s->>'$.reviewerID' END AS reviewer_id,
         CASE WHEN json_type(s, '$.unixReviewTime') IN ('UBIGINT', 'BIGINT')
              THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(CAST(s->>'$.unixReviewTime' AS BIGINT)) END AS review_ts
  FROM trimmed
  WHERE s <> '' AND left(s, 1) = '{' AND json_valid(s)
    AND json_type(s, '$.asin') = 'VARCHAR'
    AND json_type(s, '$.overall') IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
)
"""

MEAN_RATING_PER_PRODUCT_SQL = VALID_REVIEWS_CTE + """
SELECT asin AS prod_id, avg(overall) AS rating FROM valid GROUP BY asin
"""

REVIEWS_PER_STAR_SQL = VALID_REVIEWS_CTE + """
SELECT asin AS prod_id, overall, count(*) AS reviews FROM valid GROUP BY asin, overall
"""

REVIEWER_ACTIVITY_SQL = VALID_REVIEWS_CTE + """
SELECT reviewer_id, count(*) AS reviews, count(DISTINCT asin) AS products, avg(overall) AS mean_given,
       min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
FROM valid WHERE reviewer_id IS NOT NULL GROUP BY reviewer_id
"""

MONTHLY_RATING_SQL = VALID_REVIEWS_CTE + """
SELECT asin AS prod_id, CAST(date_trunc('month', review_ts) AS DATE) AS month, count(*) AS reviews,
       avg(overall) AS rating
FROM valid WHERE review_ts IS NOT NULL GROUP BY ALL
"""

HELPFULNESS_PER_STAR_SQL = VALID_REVIEWS_CTE + """
, voted AS (
  SELECT overall, CAST(s->>'$.helpful[0]' AS BIGINT) AS h, CAST(s->>'$.helpful[1]' AS BIGINT) AS t
  FROM valid
  WHERE json_type(s, '$.helpful') = 'ARRAY' AND json_array_length(s, '$.helpful') = 2
    AND json_type(s, '$.helpful[0]') IN ('UBIGINT', 'BIGINT') AND json_type(s, '$.helpful[1]') IN ('UBIGINT', 'BIGINT')
)
SELECT overall, count(*) AS reviews, sum(h) AS helpful_votes, sum(t) AS total_votes,
       CAST(sum(h) AS DOUBLE) / sum(t) AS ratio
FROM voted WHERE t > 0 GROUP BY overall
"""

DUPLICATE_LINES_SQL = r"""
WITH t AS (SELECT line_id, file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM review_lines)
SELECT min(line_id) AS first_line_id, count(*) AS copies, count(DISTINCT file_name) AS files
FROM t WHERE s <> '' GROUP BY s HAVING count(*) >= 2
"""

LINE_STATUS_COUNTS_SQL = r"""
WITH t AS (SELECT file_name, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM review_lines),
c AS (
  SELECT file_name,
    CASE WHEN s = '' THEN 'blank'
         WHEN NOT (left(s, 1) = '{' AND json_valid(s)) THEN 'bad_json'
         WHEN json_type(s, '$.asin') IS NULL OR json_type(s, '$.asin') = 'NULL' THEN 'missing_asin'
         WHEN json_type(s, '$.asin') <> 'VARCHAR' THEN 'bad_asin'
         WHEN json_type(s, '$.overall') IS NULL OR json_type(s, '$.overall') = 'NULL' THEN 'missing_overall'
         WHEN json_type(s, '$.overall') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_overall'
         ELSE 'valid' END AS status
  FROM t)
SELECT file_name, status, count(*) AS lines FROM c GROUP BY ALL
"""

TYPED_REVIEWS_SQL = VALID_REVIEWS_CTE + """
, typed AS (
  SELECT *, json_type(s, '$.helpful') = 'ARRAY' AND json_array_length(s, '$.helpful') = 2
            AND json_type(s, '$.helpful[0]') IN ('UBIGINT', 'BIGINT')
            AND json_type(s, '$.helpful[1]') IN ('UBIGINT', 'BIGINT') AS helpful_ok
  FROM valid)
SELECT line_id, file_name, asin, overall, reviewer_id,
       CASE WHEN helpful_ok THEN CAST(s->>'$.helpful[0]' AS BIGINT) END AS helpful_votes,
       CASE WHEN helpful_ok THEN CAST(s->>'$.helpful[1]' AS BIGINT) END AS total_votes,
       review_ts,
       CASE WHEN json_type(s, '$.summary') = 'VARCHAR' THEN s->>'$.summary' END AS summary,
       CASE WHEN json_type(s, '$.reviewText') = 'VARCHAR' THEN s->>'$.reviewText' END AS review_text
FROM typed
"""

LATEST_REVIEW_PER_REVIEWER_SQL = VALID_REVIEWS_CTE + """
SELECT reviewer_id, prod_id, overall, review_ts, line_id FROM (
  SELECT reviewer_id, asin AS prod_id, overall, review_ts, line_id,
         row_number() OVER (PARTITION BY reviewer_id, asin
                            ORDER BY review_ts IS NOT NULL DESC, review_ts DESC, line_id DESC) AS rn
  FROM valid WHERE reviewer_id IS NOT NULL)
WHERE rn = 1
"""
