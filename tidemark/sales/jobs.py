"""Registry of all sales schema jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from tidemark.sales import (
    analysis,
    feed,
    history,
    loading,
    monitoring,
    parity,
    publishing,
    streams,
)

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading,
        feed,
        history,
        parity,
        analysis,
        monitoring,
        streams,
        publishing,
    )
    for name, function in getmembers(module, isfunction)
    if "data_dir" in signature(function).parameters
}
