"""Location of the built-in queries' side outputs: models, quarantined records and checkpoints."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from platewise.sources.scratch import scratch_folder

_persistent_output_folder: ContextVar[str | None] = ContextVar(
    "kept_outputs", default=None
)


@contextmanager
def keeping_outputs(folder: str | None) -> Iterator[None]:
    """Persist the side outputs of the query run inside the block to ``folder``. Streams and merges resume from it."""
    token = _persistent_output_folder.set(folder)
    try:
        yield
    finally:
        _persistent_output_folder.reset(token)


def output_folder(spark: SparkSession) -> str:
    """Return the folder set by the enclosing ``keeping_outputs``, or else a new temporary scratch folder."""
    return _persistent_output_folder.get() or scratch_folder(spark, "output")
