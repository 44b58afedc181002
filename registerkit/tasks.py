"""Shipping task-side Python with the job.

Functions that run inside Spark tasks (``mapInPandas`` steps) are serialized by
value, so executors run them without this package being installed there.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_job(module_name: str) -> None:
    """Serialize the functions of ``module_name`` by value when Spark sends them to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
