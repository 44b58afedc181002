"""Sending this library to the executors, which then import it like any module.

Modules imported by the tasks keep what they have learned (encoded words, loaded
tokenizers) for the next task of the same Python worker.
"""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import registerkit

_sent: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Add the package to the application's Python files, once per application."""
    context = spark.sparkContext
    if context.applicationId in _sent:
        return
    package = Path(registerkit.__file__).parent
    archive = os.path.join(tempfile.mkdtemp(prefix="registerkit-"), "registerkit.zip")
    with zipfile.ZipFile(archive, "w") as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    context.addPyFile(archive)
    _sent.add(context.applicationId)
