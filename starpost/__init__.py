"""starpost: product-rating and social-stream analytics on Spark DataFrames.

Batch jobs turn raw review lines and catalog lines into mean ratings, rated
product tables and title searches.  Stream jobs turn raw post documents and
message-queue records into windowed and running counts, leaderboards and
enrichment joins.  Every job is a DataFrame plan; Python runs on executors only
to decode Python dict literals and to print doubles the way Python does.
"""

__all__ = ["session"]
