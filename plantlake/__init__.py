"""Spark jobs that turn landed plant and weather data into linked assets, events and files."""

import sys

from pyspark import cloudpickle

from plantlake.lake import Lake
from plantlake.session import build_session

__all__ = ["Lake", "build_session"]

# Pickle this package's functions by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
