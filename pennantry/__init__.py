"""Spark reports and analytics for head-to-head points leagues."""

import sys

from pyspark import cloudpickle

from pennantry.rules import Rules
from pennantry.runtime import build_session
from pennantry.sources.database import Database
from pennantry.sources.season import Season

# Pickle task-side helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Database", "Rules", "Season", "build_session"]
