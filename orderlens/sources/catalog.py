"""Source discovery, type casting and up-front schema validation for an export directory."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, lit, xxhash64

from orderlens.errors import SourceError, reading
from orderlens.functions.columns import alias_columns
from orderlens.functions.times import parse_timestamp
from orderlens.parallel import map_concurrently
from orderlens.sources.csv_files import read_fields, cast_field
from orderlens.sources.schemas import SOURCE_SCHEMAS, TABLE_SCHEMAS, TIME_COLUMNS
from orderlens.sources.tables import Tables
from orderlens.storage.files import exists

# Suffixes of a source file or directory, in lookup order. All but the first are read as CSV.
_SUFFIXES = (".parquet", ".csv", ".csv.gz", "")


@dataclass(frozen=True)
class Source:
    """A source table in an export. `fields` holds all raw columns from its files, still as strings for CSV."""

    name: str
    fields: DataFrame
    is_text: bool
    time_layouts: Sequence[str] = ()

    @property
    def declared(self) -> list[str]:
        """Names of the declared schema columns that are present in the files."""
        return [
            column
            for column in TABLE_SCHEMAS[self.name]
            if column in self.fields.columns
        ]

    def given(self, column: str) -> Column:
        """Return the column's raw value, or null if the value is missing."""
        return cast_field(column, "string") if self.is_text else col(f"`{column}`")

    def value(self, column: str) -> Column:
        """Cast a column to its declared type, parsing timestamps. Missing or unparsable values become null."""
        if column not in self.declared:
            return self.given(column)
        if column in TIME_COLUMNS:
            return parse_timestamp(column, self.time_layouts)
        data_type = TABLE_SCHEMAS[self.name][column]
        return (
            cast_field(column, data_type)
            if self.is_text
            else col(column).cast(data_type)
        )

    def is_unparsable(self, column: str) -> Column:
        """Return whether the raw value is present but cannot be parsed as its declared type."""
        return self.given(column).isNotNull() & self.value(column).isNull()

    def columns(self) -> dict[str, Column]:
        """Return typed expressions for declared columns. Timestamps stay strings, with alternate formats normalised."""

        def normalise_timestamp(column: str) -> Column:
            normalised = (
                [self.value(column).cast("string")] if self.time_layouts else []
            )
            return coalesce(*normalised, self.given(column))

        return {
            column: (
                normalise_timestamp(column)
                if column in TIME_COLUMNS
                else self.value(column)
            )
            for column in self.declared
        }

    def table(self) -> DataFrame:
        """Return the source as a DataFrame projected to its `columns`."""
        return self.fields.select(*alias_columns(self.columns()))


@dataclass(frozen=True)
class Export:
    """A directory of CSV or Parquet sources, each a single file or a directory of part files.

    A source's file name defaults to its table name unless overridden in `file_names`. CSV sources listed in
    `single_line` skip multiline detection and must not have line breaks within fields. `time_layouts` lists, per
    source, the timestamp formats accepted in addition to yyyy-MM-dd HH:mm:ss.
    """

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    single_line: Collection[str] = ()
    time_layouts: Mapping[str, Sequence[str]] = field(default_factory=dict)

    @classmethod
    def of(cls, export: "Export | str") -> "Export":
        """Return an `Export` unchanged, or create one with default settings from a directory path."""
        return cls(export) if isinstance(export, str) else export

    def path(self, spark: SparkSession, name: str) -> str:
        """Resolve the path of a source. Raises `SourceError` if it is missing."""
        candidates = (
            [self.file_names[name]]
            if name in self.file_names
            else [name + suffix for suffix in _SUFFIXES]
        )
        for candidate in candidates:
            if exists(spark, f"{self.folder}/{candidate}"):
                return f"{self.folder}/{candidate}"
        raise SourceError(
            f"Source {name} is missing: {self.folder} holds no {' or '.join(candidates)}."
        )

    def open(
        self, spark: SparkSession, names: Sequence[str] = tuple(SOURCE_SCHEMAS)
    ) -> list[Source]:
        """Open the named sources. Raises `SourceError` if one is missing, unreadable or has no declared columns."""
        return map_concurrently(spark, lambda name: self._open_one(spark, name), names)

    def fingerprint(self, spark: SparkSession, names: Sequence[str]) -> str:
        """Return a fingerprint that changes when source files are added, removed or modified, or read options change."""
        paths = [self.path(spark, name) for name in names]
        files_df = spark.read.option("recursiveFileLookup", True).load(
            paths, format="binaryFile"
        )
        (digest,) = files_df.agg(
            bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
        return repr(
            (
                digest,
                sorted(self.single_line),
                [list(self.time_layouts.get(name, ())) for name in names],
            )
        )

    def _open_one(self, spark: SparkSession, name: str) -> Source:
        path = self.path(spark, name)
        is_csv = not path.endswith(".parquet")
        with reading(name):
            raw_df = (
                read_fields(spark, path, name not in self.single_line)
                if is_csv
                else spark.read.parquet(path)
            )
        timestamp_strings = {
            column: col(column).cast("string")
            for column in raw_df.columns
            if column in TIME_COLUMNS
        }
        source = Source(
            name,
            raw_df.withColumns(timestamp_strings),
            is_csv,
            self.time_layouts.get(name, ()),
        )
        if not source.declared:
            raise SourceError(
                f"Source {name} cannot be read: {path} has none of its columns."
            )
        return source


def open_sources(
    spark: SparkSession,
    export: Export | str,
    names: Sequence[str] = tuple(SOURCE_SCHEMAS),
) -> dict[str, DataFrame]:
    """Load the named sources as DataFrames, each with only the declared columns present in its files."""
    return {
        source.name: source.table() for source in Export.of(export).open(spark, names)
    }


def require_columns(sources: Tables, required: Collection[str]) -> None:
    """Raise `SourceError` if any source is missing a required column declared in its schema."""
    for name, df in sources.items():
        missing_columns = [
            column
            for column in TABLE_SCHEMAS[name]
            if column in required and column not in df.columns
        ]
        if missing_columns:
            raise SourceError(
                f"Source {name} lacks the column {', '.join(missing_columns)}."
            )


def with_declared_columns(name: str, df: DataFrame) -> DataFrame:
    """Add any missing declared columns as typed nulls."""
    missing_columns = {
        column: data_type
        for column, data_type in TABLE_SCHEMAS[name].items()
        if column not in df.columns
    }
    return df.withColumns(
        {
            column: lit(None).cast(data_type)
            for column, data_type in missing_columns.items()
        }
    )
