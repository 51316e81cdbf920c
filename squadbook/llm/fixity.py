"""Fixity audit of two replicas of a WARC collection using Merkle trees.

Each leaf hashes the ordered offsets and digests of the records that start in one byte range.
Internal nodes hash their children the same way, up to one root per file. Each replica is read once
to build its trees. The audit compares the roots and descends only into mismatched branches, so
after the first comparison the cost is proportional to the amount of corruption.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadbook.llm.warc import list_records
from squadbook.operators.joins import broadcast_if_small
from squadbook.scratch import materialize, tidy


@dataclass(frozen=True)
class TreeShape:
    """Merkle tree dimensions: bytes per leaf, children per node and height above the leaves.

    The defaults fit a 2 GiB file; the root of a larger file just has more children.
    """

    range_bytes: int = 1 << 16
    fan_out: int = 32
    height: int = 3

    def leaf(self) -> Column:
        """Return the position of the leaf that contains a record."""
        return F.floor(F.col("offset") / self.range_bytes)

    def parent(self, level: int) -> Column:
        """Return the parent position of a node at ``level``."""
        if level + 1 == self.height:
            return F.lit(0).cast("long")
        return F.floor(F.col("position") / self.fan_out)


@dataclass(frozen=True)
class Replica:
    """A replica's ``records``, as returned by ``list_records``, and its Merkle tree ``nodes``.

    Both can be saved as a baseline for auditing a later state of the collection.
    """

    records: DataFrame
    nodes: DataFrame
    shape: TreeShape

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, shape: TreeShape = TreeShape()
    ) -> "Replica":
        records_df = materialize(list_records(spark, folder))
        return cls(
            records_df, materialize(build_merkle_trees(records_df, shape)), shape
        )


def build_merkle_trees(records_df: DataFrame, shape: TreeShape) -> DataFrame:
    """Return each node's ``file``, ``position``, ``sha256`` and ``level``. Leaves are level 0."""
    level_dfs = [
        _build_parent_nodes(records_df, "offset", shape.leaf()).repartition("file")
    ]
    for level in range(shape.height):
        level_dfs.append(
            _build_parent_nodes(level_dfs[-1], "position", shape.parent(level))
        )
    numbered_dfs = (
        nodes_df.withColumn("level", F.lit(level))
        for level, nodes_df in enumerate(level_dfs)
    )
    return reduce(lambda acc, df: acc.unionByName(df), numbered_dfs)


@tidy
def audit(primary: Replica, copy: Replica) -> DataFrame:
    """Return one row for each ``file`` and ``offset`` where the replicas' records differ.

    ``fault`` says whether the record is ``changed``, ``missing`` or ``extra`` in the copy. Records
    shifted by inserted or deleted bytes are missing at their old offset and extra at their new one.
    ``damaged`` names the side with an unreadable record: ``primary``, ``copy``, ``both`` or null.
    ``record_id`` and ``url`` come from a readable side, and each side has a length and a digest.
    Identical or empty replicas produce no rows.
    """
    shape = primary.shape
    if copy.shape != shape:
        raise ValueError("The trees of the two replicas must have the same shape.")
    nodes_df = primary.nodes.unionByName(copy.nodes)
    mismatched_df = _differing(nodes_df.filter(F.col("level") == shape.height))
    for level in reversed(range(shape.height)):
        children_df = _filter_by_parents(
            nodes_df.filter(F.col("level") == level), shape.parent(level), mismatched_df
        )
        mismatched_df = _differing(children_df)

    def select_candidate_records(replica: Replica, name: str) -> DataFrame:
        records_df = _filter_by_parents(replica.records, shape.leaf(), mismatched_df)
        return records_df.select("file", "offset", F.struct("*").alias(name))

    primary_record = F.col("primary")
    copy_record = F.col("copy")
    fault = (
        F.when(copy_record.isNull(), "missing")
        .when(primary_record.isNull(), "extra")
        .otherwise("changed")
    )
    damaged_side = (
        F.when(~primary_record["readable"] & ~copy_record["readable"], "both")
        .when(~primary_record["readable"], "primary")
        .when(~copy_record["readable"], "copy")
    )
    joined_df = select_candidate_records(primary, "primary").join(
        select_candidate_records(copy, "copy"), ["file", "offset"], "full"
    )
    return joined_df.filter(
        ~primary_record["sha256"].eqNullSafe(copy_record["sha256"])
    ).select(
        "file",
        "offset",
        fault.alias("fault"),
        damaged_side.alias("damaged"),
        *(
            F.coalesce(primary_record[name], copy_record[name]).alias(name)
            for name in ("record_id", "url")
        ),
        *(
            primary_record[name].alias(f"primary_{name}")
            for name in ("length", "sha256")
        ),
        *(copy_record[name].alias(f"copy_{name}") for name in ("length", "sha256")),
    )


@tidy
def audit_folders(
    spark: SparkSession, primary: str, copy: str, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Read two folders of WARC files and ``audit`` them, matching files by relative path."""
    return audit(Replica.read(spark, primary, shape), Replica.read(spark, copy, shape))


def _build_parent_nodes(
    children_df: DataFrame, order: str, parent_position: Column
) -> DataFrame:
    """Hash child rows into their parent nodes.

    The column name ``order`` is hashed too, for domain separation of leaves and internal nodes.
    """
    sorted_children = F.sort_array(F.collect_list("child"))
    entries = F.transform(
        sorted_children, lambda child: F.concat_ws(":", child[order], child["sha256"])
    )
    digest = F.sha2(F.concat_ws(" ", F.lit(order), entries), 256).alias("sha256")
    child = F.struct(order, "sha256").alias("child")
    rows = children_df.select("file", parent_position.alias("position"), child)
    return rows.groupBy("file", "position").agg(digest)


def _differing(nodes: DataFrame) -> DataFrame:
    digests_match = (F.count("*") == 2) & (F.min("sha256") == F.max("sha256"))
    compared_df = nodes.groupBy("file", F.col("position").alias("parent")).agg(
        digests_match.alias("agreed")
    )
    return materialize(compared_df.filter(~F.col("agreed")).drop("agreed"))


def _filter_by_parents(
    rows: DataFrame, parent_position: Column, parents_df: DataFrame
) -> DataFrame:
    keyed_df = rows.withColumn("parent", parent_position)
    return keyed_df.join(
        broadcast_if_small(parents_df), ["file", "parent"], "left_semi"
    ).drop("parent")
