"""Landing areas for raw JSON feeds, with one directory per feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook.sources.schemas import FEEDS

# Spark's default format truncates to milliseconds, which could change which response is latest.
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass(frozen=True)
class LandingArea:
    """JSON Lines files under ``<feed>/``, partitioned by ``gw`` if the feed has gameweeks.

    Each line wraps one response, so files hold many documents and stay splittable, and a malformed
    body cannot corrupt adjacent records.
    """

    spark: SparkSession
    path: str

    def __getitem__(self, feed: str) -> DataFrame:
        reader = self.spark.read.schema(FEEDS[feed].ddl)
        responses = reader.json(
            f"{self.path}/{feed}", timestampFormat=_TIMESTAMP_FORMAT
        )
        return responses.select(*FEEDS[feed].columns)

    def land(self, feed: str, responses: DataFrame) -> None:
        """Append ``responses``, including failed ones, to a feed as new files."""
        writer = responses.write.partitionBy(
            ["gw"] if "gw" in responses.columns else []
        )
        writer.json(
            f"{self.path}/{feed}", mode="append", timestampFormat=_TIMESTAMP_FORMAT
        )


@dataclass(frozen=True)
class SavedResponses:
    """Raw downloaded responses stored one per file, suitable for smaller leagues.

    Partition directories encode the request, as in ``entry_feed/gw=3/ent_id=42/any-name.json``,
    and the file's modification time is used as the request time.
    """

    spark: SparkSession
    path: str

    def __getitem__(self, feed: str) -> DataFrame:
        file_columns = {
            "fetch_id": F.xxhash64("_metadata.file_path"),
            "fetched_at": F.col("_metadata.file_modification_time"),
            "body": F.col("value"),
        }
        columns = FEEDS[feed].columns
        partition_fields = [
            f"{name} {dtype}"
            for name, dtype in columns.items()
            if name not in file_columns
        ]
        reader = self.spark.read.schema(", ".join(["value string", *partition_fields]))
        raw_df = reader.text(f"{self.path}/{feed}", wholetext=True)
        return raw_df.withColumns(file_columns).select(*columns)
