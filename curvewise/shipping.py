"""Shipping executor-side Python with the tasks.

A few modules define functions that run inside Spark tasks (number
rendering, streaming state updates, key-value clients).  Registering them
for pickling by value sends their code with each task, so executors need
not have this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
