"""Labels from manual page reviews, and the train/test split by run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct


def page_labels(reviews: DataFrame) -> DataFrame:
    """Return each response's latest conclusive review as ``label``. Ties resolve to genuine."""
    return (
        reviews.filter(col("is_genuine").isin(0, 1))
        .groupBy("response_id")
        .agg(F.max(struct("reviewed_at", "is_genuine"))["is_genuine"].alias("label"))
    )


def is_held_out(responses: DataFrame, n_runs: int) -> Column:
    """Check whether a row belongs to one of the latest ``n_runs`` runs in ``responses``."""
    latest_runs = (
        responses.select("run_seq").distinct().orderBy(desc("run_seq")).take(n_runs)
    )
    return col("run_seq").isin([row.run_seq for row in latest_runs])
