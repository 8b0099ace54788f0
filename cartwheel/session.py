"""SparkSession setup for the CLI, and temporary config overrides for existing sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Streams produce many small files alongside a few large ones. Spark's default open cost of 4 MB
# per file skews the scan: most tasks get only small files and one task gets all the large ones.
SMALL_FILE_SCANS = {"spark.sql.files.openCostInBytes": "128k"}


def open_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs, preserving the deployment's own settings."""
    builder = SparkSession.builder.appName(name).config(map=dict(settings or {}))
    spark = builder.getOrCreate()
    defaults = {
        **SMALL_FILE_SCANS,
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # By default, Spark launches one file listing task per table partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_task_count(spark)
        ),
    }
    for key, value in filter_unset_settings(spark, defaults).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `settings` that are not explicitly set in the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for wide stages that adaptive query execution can't size."""
    cores = spark.sparkContext.defaultParallelism
    if is_single_process(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return cores
    return max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
