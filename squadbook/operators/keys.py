"""Data quality checks that compensate for Parquet's lack of key constraints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate values of ``keys``, each with its row count ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n")).filter(F.col("n") > 1)


def count_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of a table as multisets of rows and return one row of counts.

    A changed row counts as one removed and one added. The comparison is null-safe.
    """
    combined = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    row_counts = combined.groupBy(*before.columns).agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    )
    old_count, new_count = F.col("old"), F.col("new")
    metrics = {
        "rows_before": old_count,
        "rows_after": new_count,
        "rows_added": F.greatest(new_count - old_count, F.lit(0)),
        "rows_removed": F.greatest(old_count - new_count, F.lit(0)),
    }
    return row_counts.agg(
        *(
            F.coalesce(F.sum(value), F.lit(0)).alias(name)
            for name, value in metrics.items()
        )
    )
