"""Serialization of the few Python functions that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle the module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
