"""Registry of built-in queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from civiclake.analysis import queries as analysis
from civiclake.changes import queries as changes
from civiclake.jobs import queries as jobs
from civiclake.models import queries as models
from civiclake.plans import queries as plans
from civiclake.quality import queries as quality
from civiclake.sources import queries as sources
from civiclake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (sources, jobs, plans, quality, changes, analysis, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
