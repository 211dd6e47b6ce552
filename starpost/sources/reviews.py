"""Review lines: validate and type raw JSON-lines review records.

A review is a line that, stripped of surrounding white space, is exactly one
JSON object whose ``asin`` is a JSON string and whose ``overall`` is a JSON
number.  Every line gets one status, the first that applies:

    blank, bad_json, missing_asin, bad_asin, missing_overall, bad_overall, valid

Parsing is JVM-side (Variant); the typed columns below come from one parse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.functions import jsontypes as J
from starpost.functions.rows import keep_where

#: Seconds since 1970 that a timestamp can show; reviews with other times keep their other columns.
YEARS_1_TO_9999 = (-62_135_596_800, 253_402_300_799)
STATUSES = ("blank", "bad_json", "missing_asin", "bad_asin", "missing_overall", "bad_overall", "valid")


def classify_review_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``status`` and the typed review columns to each raw line.

    Added columns: status, asin, overall, reviewer_id, helpful_votes,
    total_votes, review_seconds (the time as given), review_ts, summary,
    review_text.  Typed columns are null for lines that are not valid reviews.
    """
    text = J.strip_text(F.col(line_col))
    staged = lines.withColumn("_text", text).withColumn("_v", J.parse_object(F.col("_text")))
    v = F.col("_v")
    asin_t = J.value_type(v, "$.asin")
    overall_t = J.value_type(v, "$.overall")
    status = (
        F.when(F.col("_text") == "", "blank")
        .when(v.isNull(), "bad_json")
        .when(asin_t.isNull() | (asin_t == "VOID"), "missing_asin")
        .when(asin_t != "STRING", "bad_asin")
        .when(overall_t.isNull() | (overall_t == "VOID"), "missing_overall")
        .when(~J.is_number(overall_t), "bad_overall")
        .otherwise("valid")
    )
    staged = staged.withColumn("status", status)
    valid = F.col("status") == "valid"
    helpful_ok = (J.value_type(v, "$.helpful") == "ARRAY<BIGINT>") & (
        F.size(F.try_variant_get(v, "$.helpful", "array<bigint>")) == 2)
    helpful_0 = F.try_variant_get(v, "$.helpful[0]", "bigint")
    helpful_1 = F.try_variant_get(v, "$.helpful[1]", "bigint")
    helpful_ok = helpful_ok & helpful_0.isNotNull() & helpful_1.isNotNull()
    seconds = J.long_at(v, "$.unixReviewTime")
    return staged.select(
        *[c for c in lines.columns],
        "status",
        F.when(valid, F.try_variant_get(v, "$.asin", "string")).alias("asin"),
        F.when(valid, F.try_variant_get(v, "$.overall", "double")).alias("overall"),
        F.when(valid, J.string_at(v, "$.reviewerID")).alias("reviewer_id"),
        F.when(valid & helpful_ok, helpful_0).alias("helpful_votes"),
        F.when(valid & helpful_ok, helpful_1).alias("total_votes"),
        F.when(valid, seconds).alias("review_seconds"),
        F.when(valid & seconds.between(*YEARS_1_TO_9999), F.timestamp_seconds(seconds)).alias("review_ts"),
        F.when(valid, J.string_at(v, "$.summary")).alias("summary"),
        F.when(valid, J.string_at(v, "$.reviewText")).alias("review_text"),
    )


def valid_reviews(lines: DataFrame, columns: list[str] | None = None, line_col: str = "line") -> DataFrame:
    """Only the valid reviews, typed.  ``columns`` names those to build; the rest of a line is then never decoded.
    By default: the input columns (minus the raw line), asin, overall, reviewer_id, helpful_votes, total_votes,
    review_seconds, review_ts, summary and review_text."""
    typed = classify_review_lines(lines, line_col)
    keep = columns or [c for c in typed.columns if c not in ("status", line_col)]
    return keep_where(typed.select("status", *keep), F.col("status") == "valid", keep)


def review_keys(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The cheapest typed view for rating math: (asin, overall) of valid reviews only.

    It parses each line once and reads only the two fields, so column pruning
    keeps the plan narrow."""
    text = J.strip_text(F.col(line_col))
    v = J.parse_object(text)
    staged = lines.select(v.alias("_v"))
    v = F.col("_v")
    ok = (J.value_type(v, "$.asin") == "STRING") & J.is_number(J.value_type(v, "$.overall"))
    return keep_where(staged, ok, [
        F.try_variant_get(v, "$.asin", "string").alias("asin"),
        F.try_variant_get(v, "$.overall", "double").alias("overall"),
    ])


def review_outcomes(lines: DataFrame, columns: list[str], line_col: str = "line") -> DataFrame:
    """Every non-blank line with its ``status`` and the typed ``columns``; the raw line stays only where it isn't a review."""
    written = lines.where(J.strip_text(F.col(line_col)) != "")
    raw = F.when(F.col("status") != "valid", F.col(line_col)).alias(line_col)
    return classify_review_lines(written, line_col).select("line_id", "file_name", "status", *columns, raw)
