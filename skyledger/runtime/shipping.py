"""Distribution of this package to executors, for jobs that run Python code inside tasks."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from skyledger.runtime.checkpoints import new_folder
from skyledger.runtime.files import Location

_PACKAGE = Path(__file__).resolve().parents[1]

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute this package so Python workers can import it even if it isn't installed on the executors."""
    with _lock:
        # If the package isn't a directory, it was imported from an archive that spark-submit already distributed.
        if spark.sparkContext in _shipped_contexts or not _PACKAGE.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
                )
        target = Location(spark, f"{new_folder(spark, _PACKAGE.name)}.zip")
        target.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.absolute())
        _shipped_contexts.add(spark.sparkContext)
