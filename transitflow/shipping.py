"""Ship the code that runs inside Python tasks with the tasks themselves.

Functions handed to ``mapInArrow``, ``mapInPandas``, pandas UDFs and
``applyInPandasWithState`` are pickled and run by the executors' Python
workers. By default a module-level function is pickled by reference, so every
worker would have to import ``transitflow``. Registering a module here makes
its functions travel by value, so executors need only PySpark, pandas and
pyarrow.

Functions whose modules keep something between tasks (a vocabulary, a cache)
must be imported by the workers instead; ``ship_package`` sends the package.
"""

from __future__ import annotations

import sys
import tempfile
import zipfile
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_shipped: set[str] = set()


def by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to Python workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of the session's workers, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="transitflow-")).resolve() / "transitflow.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for path in sorted(package.rglob("*.py")):
            z.write(path, path.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)
