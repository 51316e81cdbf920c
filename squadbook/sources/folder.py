"""Read-only access to feeds and tables by name."""

from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from squadbook.sources.schemas import SCHEMAS


class Tables(Protocol):
    """A mapping from table name to DataFrame, such as a data folder, a store or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class DataFolder:
    """A folder with one Parquet file or directory, ``<name>.parquet``, per feed or table."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name].ddl).parquet(
            f"{self.path}/{name}.parquet"
        )


@dataclass(frozen=True)
class StreamFolder:
    """A folder whose ``<feed>.parquet`` directories are read as streaming file sources.

    ``batch_size`` caps the input bytes per micro-batch, so a backlog is processed incrementally.
    ``state_partitions`` is the number of state store partitions and defaults to one per core.
    Spark fixes this number on the job's first run.
    """

    spark: SparkSession
    path: str
    batch_size: int = 64 * 1024**3
    state_partitions: int | None = None

    def __getitem__(self, name: str) -> DataFrame:
        reader = self._session.readStream.schema(SCHEMAS[name].ddl)
        return reader.option("maxBytesPerTrigger", self.batch_size).parquet(
            self._directory(name)
        )

    def land(self, name: str, responses: DataFrame) -> None:
        """Append ``responses`` to a feed as new files."""
        responses.write.mode("append").parquet(self._directory(name))

    @cached_property
    def _session(self) -> SparkSession:
        """A dedicated streaming session, so its shuffle partition count affects no other query."""
        session = self.spark.newSession()
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return session

    def _directory(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"
