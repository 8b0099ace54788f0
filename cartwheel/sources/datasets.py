"""Read shop table exports from a dataset folder, each a Parquet file or folder `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schema
from cartwheel.files import path_exists
from cartwheel.sources.tables import read_folder

TABLES = {
    "topic_log": schema.RECORD,
    "checkpoint_offsets": schema.POSITION,
    "raw_events": schema.RAW,
    "bare_events": schema.BARE_EVENT,
    "silver_events": schema.SILVER,
    "shop_activity": schema.ACTIVITY,
}

# For these tables, a lake root can be used in place of a dataset folder.
_LAKE_FOLDERS = {"raw_events": "raw/events", "silver_events": "silver/events"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the dataset's tables with its declared schema."""
    if name in _LAKE_FOLDERS and path_exists(
        spark, f"{data_dir}/{_LAKE_FOLDERS[name]}"
    ):
        return read_folder(spark, f"{data_dir}/{_LAKE_FOLDERS[name]}", TABLES[name])
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the dataset's tables as a stream, without copying it."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    return spark.readStream.schema(TABLES[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged silver events, the input to all reports and models."""
    return read_table(spark, data_dir, "silver_events")
