"""Predefined jobs. Each takes (spark, data_dir), runs over a ``Dataset`` and returns a DataFrame.

Jobs that write tables or topics use a new workspace in the shared directory and never modify the
dataset. The ``sql`` directory has a DuckDB reference query for each job with deterministic output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rotorline.plans import analysis, audits, drills, exports, live, publishing, upkeep

Job = Callable[[SparkSession, str], DataFrame]
