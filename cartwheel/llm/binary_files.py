"""Binary file I/O using Spark's built-in writer and reader, on any Hadoop-compatible file system.

Spark's commit protocol publishes each task's files exactly once, even if the task is retried.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, substring, substring_index

from cartwheel.files import resolve_hadoop_path

# The text writer copies bytes unchanged but appends a line separator to every row, so file formats
# must terminate their records with this byte.
LAST_BYTE = b"\0"


def write_files(
    records: DataFrame, directory: str, suffix: str, records_per_file: int = 0
) -> None:
    """Write each partition's concatenated `content` to a new directory; fail if it exists."""
    content = col("content")
    body = substring(content, 1, octet_length(content) - len(LAST_BYTE)).cast("string")
    writer = records.select(body).write.option("maxRecordsPerFile", records_per_file)
    writer.text(directory, compression="none", lineSep=LAST_BYTE.decode())

    file_system, path = resolve_hadoop_path(records.sparkSession, directory)
    for status in file_system.listStatus(path):
        stem, _, extension = status.getPath().toString().rpartition(".")
        if extension == "txt":
            _, target_path = resolve_hadoop_path(records.sparkSession, stem + suffix)
            if not file_system.rename(status.getPath(), target_path):
                raise OSError(f"{stem}.txt can't be given its suffix {suffix}.")


def read_files(spark: SparkSession, directory: str, pattern: str) -> DataFrame:
    """Read the name (`file`) and full `content` of each non-empty file matching `pattern`."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(directory)
    )
    file_name = substring_index("path", "/", -1)
    return files.filter(col("length") > 0).select(file_name.alias("file"), "content")
