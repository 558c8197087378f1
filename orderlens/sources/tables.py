"""Look up the marketplace tables by name."""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from orderlens.errors import reading
from orderlens.sources.schemas import TABLE_SCHEMAS, to_ddl

# Any mapping of table name to DataFrame is accepted, so tables can also come from a catalog or a test.
Tables = Mapping[str, DataFrame]


def parquet_path(folder: str, name: str) -> str:
    """Return the path of a Parquet table under `folder`, either a single file or a directory of part files."""
    return f"{folder}/{name}.parquet"


class ParquetTables(Mapping[str, DataFrame]):
    """The Parquet tables in a directory, each loaded on first access with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
            with reading(name):
                self._opened[name] = reader.parquet(parquet_path(self._folder, name))
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def override_tables(tables: Tables, **overrides: DataFrame) -> Tables:
    """Return a view of `tables` with the given tables overridden."""
    return ChainMap(overrides, tables)
