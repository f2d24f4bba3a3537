"""Ship executor-side Python code with the task instead of by import.

Functions passed to ``mapInPandas`` are pickled by reference to their module
by default, which requires the package to be installed on every executor.
Registering the module for pickling by value sends its code with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    module = sys.modules[module_name]
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        # Already registered.
        pass
