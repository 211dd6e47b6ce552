"""Catalog lines: one Python dict literal per line (``str(dict)`` output, not JSON).

Decoding follows Python's literal grammar exactly (see functions.pyliteral).
A line that is not a dict literal yields no entry and goes to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starpost.functions import pyliteral as L
from starpost.functions.rows import keep_where

CATALOG_KEYS = ["asin", "title", "price", "categories"]


def decode_catalog_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every input row plus ``decoded`` (bool), ``error``, ``prod_id`` (asin if a
    string), ``name`` (title if a string), ``title_type``, ``price`` (double if
    a number) and ``categories`` (list of category paths, each a list of names)."""
    d = L.dict_fields(F.col(line_col), CATALOG_KEYS)
    staged = lines.withColumn("_d", d)
    dc = F.col("_d")
    return staged.select(
        *lines.columns,
        dc["decoded"].alias("decoded"),
        dc["error"].alias("error"),
        L.string_field(dc, "asin").alias("prod_id"),
        L.string_field(dc, "title").alias("name"),
        dc["title__type"].alias("title_type"),
        L.number_field(dc, "price").alias("price"),
        F.when(dc["categories__type"] == "list",
               F.from_json(dc["categories__text"], "array<array<string>>")).alias("categories"),
    )


def catalog_entries(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decodable catalog lines: line_id, file_name, prod_id, name, price.
    prod_id / name are null when asin / title is absent or not a string."""
    return keep_where(decode_catalog_lines(lines, line_col), F.col("decoded"),
                      ["line_id", "file_name", "prod_id", "name", "price"])


def catalog_categories(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Decodable lines with a string asin: line_id, prod_id, categories."""
    return keep_where(decode_catalog_lines(lines, line_col), F.col("decoded") & F.col("prod_id").isNotNull(),
                      ["line_id", "prod_id", "categories"])


def also_bought_lists(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Dict literals with a string asin: line_id, prod_id, also_bought (the products listed in ``related``)."""
    staged = lines.select("line_id", L.id_and_listed(F.col(line_col), "asin", ["related", "also_bought"]).alias("_d"))
    return keep_where(staged, F.col("_d.id").isNotNull(),
                      ["line_id", F.col("_d.id").alias("prod_id"), F.col("_d.listed").alias("also_bought")])
