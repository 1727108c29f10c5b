"""Make this package importable on the executors."""

from __future__ import annotations

import os
import tempfile
import zipfile

import lowflow
from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors through Spark, once per application.

    Python tasks then import it as a module, so what they cache stays in a worker between tasks.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    top = os.path.dirname(os.path.abspath(lowflow.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lowflow-code-"), f"lowflow-{context.applicationId}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(top):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(top)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
