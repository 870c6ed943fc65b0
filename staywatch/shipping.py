"""Serialization of Python code for executors that do not have the package installed."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so its functions are serialized with the tasks that call them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
