"""Helpers for the redirects that administrators maintain manually, where later records supersede earlier ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def get_latest_redirects(redirects: DataFrame) -> DataFrame:
    """Return the latest redirect for each ``from_id``, breaking ties by highest ``to_id``; nulls sort lowest.

    ``n_rows`` is the row count per ``from_id``. The aggregation is order-independent, so it also works on a stream.
    """
    return (
        redirects.groupBy("from_id")
        .agg(
            F.max(struct("noted_at", "to_id")).alias("current"),
            count("*").alias("n_rows"),
        )
        .select("from_id", "current.to_id", "current.noted_at", "n_rows")
    )


def filter_valid_redirects(redirects: DataFrame) -> DataFrame:
    """Filter out self-redirects and rows with a null ``from_id`` or ``to_id``."""
    return redirects.filter(col("to_id") != col("from_id"))
