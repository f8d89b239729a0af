"""Shipping of Python code that runs inside Spark tasks.

Functions handed to ``mapInPandas`` are pickled by reference by default,
which requires the package to be installed on every executor.  Modules
that define such functions register here so their functions travel with
the job by value instead; numpy and pandas are imported on the executor.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value in task closures."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
