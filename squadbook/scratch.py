"""Intermediate results persisted to shared cluster storage so they survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from squadbook.folders import get_filesystem_and_path

# Maps each scratch directory in the current scope to its cleanup callback.
_scope_cleanups: ContextVar[dict[str, Callable[[], None]] | None] = ContextVar(
    "made", default=None
)


def new_scratch_dir(
    spark: SparkSession, prefix: str, before_removal: Callable[[], None] = lambda: None
) -> str:
    """Name an unused folder under the shared folder given by ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    scratch_dir = (
        f"{_get_shared_root(spark)}/squadbook-{app_id}/{prefix}-{uuid.uuid4().hex}"
    )

    def cleanup() -> None:
        before_removal()
        file_system, path = get_filesystem_and_path(spark, scratch_dir)
        file_system.delete(path, True)

    if (cleanups := _scope_cleanups.get()) is not None:
        cleanups[scratch_dir] = cleanup
    return scratch_dir


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch directory as Parquet and read it back.

    This truncates the lineage like a checkpoint. Unlike a checkpoint, the copy is compressed,
    supports column pruning and provides size statistics for join planning. ``spark`` is the
    session used to read it back and defaults to the session of ``df``.
    """
    spark = spark or df.sparkSession
    scratch_dir = new_scratch_dir(spark, "rows")
    df.write.parquet(scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a block or decorated function on exit."""
    cleanups: dict[str, Callable[[], None]] = {}
    token = _scope_cleanups.set(cleanups)
    try:
        yield
    finally:
        _scope_cleanups.reset(token)
        for cleanup in cleanups.values():
            cleanup()


def tidy(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to delete its scratch directories, except those its result reads.

    The retained directories are transferred to the caller's scope, if there is one.
    """

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_cleanups = _scope_cleanups.get()
        with scratch_scope():
            result = build(*args, **kwargs)
            cleanups = _scope_cleanups.get()
            paths = _get_scanned_paths(result) if cleanups else ""
            retained = {
                d: cleanups.pop(d)
                for d in list(cleanups)
                if d.rpartition("/")[2] in paths
            }
        if outer_cleanups is not None:
            outer_cleanups.update(retained)
        return result

    return wrapper


def _get_scanned_paths(df: DataFrame) -> str:
    """Return the paths scanned by ``df`` and its subqueries as a space-separated string."""
    plan = df._jdf.queryExecution().analyzed()
    trees = [plan, *_seq_to_list(plan.subqueriesAll())]
    leaves = [leaf for tree in trees for leaf in _seq_to_list(tree.collectLeaves())]
    relations = [
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    ]
    file_relations = [
        r for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
    ]
    return " ".join(
        relation.location().rootPaths().mkString(" ") for relation in file_relations
    )


def _seq_to_list(sequence: JavaObject) -> list[JavaObject]:
    return [sequence.apply(index) for index in range(sequence.size())]


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_root().name
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="squadbook-", ignore_cleanup_errors=True)
