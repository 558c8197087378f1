"""Versioned model storage. Each training run adds a numbered version and never overwrites an existing one."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from orderlens.errors import SourceError
from orderlens.storage.files import SUCCESS_MARKER, is_complete, list_names, write_text


def _list_versions(spark: SparkSession, model_dir: str) -> list[int]:
    return sorted(
        int(name) for name in list_names(spark, model_dir) if name.isdecimal()
    )


@contextmanager
def new_version(spark: SparkSession, model_dir: str) -> Iterator[str]:
    """Yield the directory for a new model version. It becomes the latest version only if the block succeeds."""
    version_dir = f"{model_dir}/{max(_list_versions(spark, model_dir), default=0) + 1}"
    yield version_dir
    write_text(spark, f"{version_dir}/{SUCCESS_MARKER}", "")


def get_latest_version_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the directory of the latest successfully saved model version."""
    for version in reversed(_list_versions(spark, model_dir)):
        if is_complete(spark, f"{model_dir}/{version}"):
            return f"{model_dir}/{version}"
    raise SourceError(f"There is no finished model at {model_dir}. Train it first.")
