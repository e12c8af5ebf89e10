"""Registry of predefined queries by name, used by the CLI."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import (
    estimates,
    file_jobs,
    intake,
    learning,
    recommendations,
    selection,
    similarity,
    streams,
    text,
    vectors,
)

QUERY_MODULES = (
    file_jobs,
    intake,
    selection,
    text,
    vectors,
    similarity,
    recommendations,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name) for module in QUERY_MODULES for name in module.__all__
}
