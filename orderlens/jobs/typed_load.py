"""Load exports as typed tables and report every value that fails to parse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)

from orderlens.errors import reading
from orderlens.operators.joins import union_by_name
from orderlens.parallel import map_concurrently
from orderlens.sources.catalog import Export, Source
from orderlens.sources.schemas import SOURCE_SCHEMAS
from orderlens.storage.scratch import Workspace, save_table

UNPARSABLE_TABLE = "unparsable_values"
PROFILE_TABLE = "load_profile"


def _parse_source(source: Source) -> DataFrame:
    """Parse each record into a typed `row` struct and a `rejected` array (per field: raw text if unparsable, else null)."""
    columns = source.fields.columns
    typed_row = struct(*(source.value(column).alias(column) for column in columns))
    rejected_values = array(
        *(
            when(source.is_unparsable(name), source.given(name).cast("string"))
            for name in columns
        )
    )
    return source.fields.select(
        typed_row.alias("row"), rejected_values.alias("rejected")
    )


def _get_unparsable_values(source: Source, parsed_df: DataFrame) -> DataFrame:
    rejected_by_column = explode(
        map_from_arrays(lit(source.fields.columns), "rejected")
    ).alias("column_name", "value")
    return parsed_df.select(
        lit(source.name).alias("source"), rejected_by_column
    ).dropna()


def _profile_source(source: Source, parsed_df: DataFrame) -> DataFrame:
    column_metrics = (
        struct(
            lit(source.name).alias("source"),
            lit(column).alias("column_name"),
            lit(column in source.declared).alias("declared"),
            count("*").alias("n_rows"),
            lit(len(source.fields.columns)).alias("n_columns"),
            count_if(
                col("row")[column].isNull() & col("rejected")[index].isNull()
            ).alias("n_missing"),
            count(col("rejected")[index]).alias("n_unparsable"),
        )
        for index, column in enumerate(source.fields.columns)
    )
    return parsed_df.agg(array(*column_metrics).alias("columns")).select(
        inline("columns")
    )


def load_typed(
    spark: SparkSession,
    export: Export | str,
    output_dir: str,
    source_names: Sequence[str] = tuple(SOURCE_SCHEMAS),
) -> DataFrame:
    """Write each named source to Parquet with parsed numbers and timestamps, and return the saved `load_profile`.

    Undeclared columns remain strings. Missing and unparsable values become null, and no records are dropped.
    The profile counts both per column, and `unparsable_values` lists each value that failed to parse.
    All sources are parsed before the previous load is overwritten.
    """
    sources = Export.of(export).open(spark, source_names)
    with Workspace(spark, "typed-load") as workspace:

        def parse(source: Source) -> tuple[Source, DataFrame]:
            with reading(source.name):
                return source, workspace.save(_parse_source(source), source.name)

        parsed_sources = map_concurrently(spark, parse, sources)
        tables = {
            **{
                source.name: parsed_df.select("row.*")
                for source, parsed_df in parsed_sources
            },
            UNPARSABLE_TABLE: union_by_name(
                _get_unparsable_values(*parsed_source)
                for parsed_source in parsed_sources
            ),
            PROFILE_TABLE: union_by_name(
                _profile_source(*parsed_source) for parsed_source in parsed_sources
            ),
        }
        return map_concurrently(
            spark, lambda name: save_table(tables[name], f"{output_dir}/{name}"), tables
        )[-1]
