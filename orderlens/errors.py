"""Error handling for input problems that the user can fix."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class SourceError(Exception):
    """An input is missing, cannot be read or lacks a column that the job needs."""


@contextmanager
def reading(name: str) -> Iterator[None]:
    """Re-raise Spark exceptions as a `SourceError` that includes the source name."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        reason = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        raise SourceError(f"Source {name} cannot be read: {reason}") from error
