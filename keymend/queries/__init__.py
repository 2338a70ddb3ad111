"""Built-in queries. Each takes ``spark`` and ``data_dir``, a folder of Parquet tables, and returns a DataFrame.

List them with ``python -m keymend queries``. The ``sql`` folder contains reference SQL for most of them.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keymend.queries import (
    diagnosis,
    jobs,
    maps,
    operators,
    redirects,
    streams,
    tables,
    verification,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            diagnosis,
            maps,
            tables,
            jobs,
            verification,
            redirects,
            operators,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
