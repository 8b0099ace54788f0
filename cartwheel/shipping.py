"""Make this package importable in the executors' Python workers."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from cartwheel.files import to_absolute_uri, write_bytes
from cartwheel.scratch import get_shared_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's source files to the executors, once per application.

    Skipped if the package was imported from an archive, as `--py-files` has already distributed it.
    """
    package_dir = Path(__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    # Avoid a scratch folder: executors added later still need to fetch the archive.
    location = to_absolute_uri(
        spark, f"{get_shared_folder(spark)}/cartwheel-{uuid.uuid4().hex}.zip"
    )
    write_bytes(spark, location, buffer.getvalue())
    spark.sparkContext.addPyFile(location)
    _shipped_contexts.add(spark.sparkContext)
