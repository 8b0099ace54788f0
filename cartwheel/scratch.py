"""Store intermediate results in the cluster's shared folder so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cartwheel.files import to_absolute_uri, resolve_hadoop_path
from cartwheel.session import is_single_process

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanups: ContextVar[list[Callable[[], object]] | None] = ContextVar(
    "cleanups", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, defaulting to one under Spark's warehouse."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    warehouse = to_absolute_uri(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if warehouse.startswith("file:") and not is_single_process(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(f"{warehouse}/_scratch")
    return context.getCheckpointDir()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch data created inside a block when the block exits successfully."""
    cleanups: list[Callable[[], object]] = []
    token = _cleanups.set(cleanups)
    try:
        yield
    finally:
        _cleanups.reset(token)
    for cleanup in reversed(cleanups):
        cleanup()


def register_cleanup(cleanup: Callable[[], object]) -> None:
    """Register a cleanup callback with the enclosing `scratch_scope`, if any."""
    cleanups = _cleanups.get()
    if cleanups is not None:
        cleanups.append(cleanup)


class ScratchFolder:
    """A uniquely named temporary folder. It is the only kind of path that the library deletes.

    By default it is located in the shared folder and cleaned up by the enclosing scope. If `parent`
    is given, it is located there instead and must be removed explicitly.
    """

    def __init__(
        self, spark: SparkSession, purpose: str, parent: str | None = None
    ) -> None:
        self._spark = spark
        self._path = f"{parent or get_shared_folder(spark)}/cartwheel-{purpose}-{uuid.uuid4().hex}"
        if not parent:
            register_cleanup(self.remove)

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        file_system, path = resolve_hadoop_path(self._spark, self._path)
        file_system.delete(path, True)


@dataclass(frozen=True)
class Snapshot:
    """A materialized DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    measures: dict[str, Any]
    folder: ScratchFolder


def snapshot(
    rows: DataFrame, parent: str | None = None, /, **measures: Column
) -> Snapshot:
    """Materialize `rows` in the shared folder or `parent`, computing `measures` in the same pass.

    Unlike an RDD checkpoint, a Parquet copy supports column pruning and gives the planner accurate
    size statistics, which matters when the result is joined repeatedly.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, "rows", parent)
    observation = Observation()
    metrics = [measure.alias(name) for name, measure in measures.items()]
    (rows.observe(observation, *metrics) if metrics else rows).write.parquet(
        folder.path
    )
    materialized = spark.read.schema(rows.schema).parquet(folder.path)
    return Snapshot(materialized, observation.get if metrics else {}, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage to truncate lineage and avoid recomputation."""
    return snapshot(rows).rows
