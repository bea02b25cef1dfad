"""Tables that jobs write on their way, and the names of their columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from tidewater.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table and read again: it survives lost executors and takes less room than a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def own_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Leave names that start with ``_`` to ``operator(docs, ...)``.

    Columns of ``docs`` with such names carry others meanwhile, and have their own again in the result.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **options) -> DataFrame:
        prefix = "held"
        while any(c.lower().startswith(prefix) for c in docs.columns):
            prefix += "0"
        held = {c: f"{prefix}_{i}" for i, c in enumerate(docs.columns) if c.startswith("_")}
        return operator(docs.withColumnsRenamed(held), *args, **options).withColumnsRenamed({new: old for old, new in held.items()})

    return run
