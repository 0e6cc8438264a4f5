"""Distribution of this package to the executors for tasks that run Python code."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from chirptally.sources.folders import write_shared_file

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make the package importable on all executors, including those added later.

    A package loaded from an archive is skipped, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    sc.addPyFile(
        write_shared_file(spark, _PACKAGE_DIR.name, ".zip", zip_buffer.getvalue())
    )
    _shipped_contexts.add(sc)
