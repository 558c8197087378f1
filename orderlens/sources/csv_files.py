"""Read and write standard CSV: UTF-8, a header row, minimal quoting, and quotes escaped by doubling."""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    from_csv,
    inline,
    lit,
    rint,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.sources.csv_records import toggles_quote_state, read_lines, read_records
from orderlens.sources.schemas import Schema
from orderlens.storage.files import check_replaceable

# Exact matches of these tokens are read as null, as are empty fields.
NULL_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def cast_field(column_name: str, data_type: str) -> Column:
    """Cast a string column to `data_type`, returning null for missing, invalid or non-finite values."""
    raw_value = col(f"`{column_name}`")
    as_double = raw_value.try_cast("double")
    if data_type == "double":
        return when(F.abs(as_double) < float("inf"), as_double)
    if data_type in ("int", "bigint"):
        # Tools without nullable integers write 3 as 3.0.
        return coalesce(
            raw_value.try_cast(data_type),
            when(as_double == rint(as_double), as_double).try_cast(data_type),
        )
    return when(~raw_value.isin("", *NULL_TOKENS), raw_value).try_cast(data_type)


def _parse_records(records: DataFrame, column_names: list[str]) -> DataFrame:
    # Prepend an empty field so the parser does not strip a byte order mark from the start of a record.
    schema = ", ".join(
        f"field_{index} string" for index in range(len(column_names) + 1)
    )
    fields = from_csv(
        concat(lit(","), "record"),
        schema,
        {**_DIALECT, "mode": "FAILFAST", "lineSep": "\n"},
    )
    # The inline generator makes Spark parse each record once instead of once per field.
    return records.select(inline(array(fields))).drop("field_0").toDF(*column_names)


def read_fields(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read all columns as strings, taking their names from the header. Large files are read in parallel.

    Unless `line_breaks` is False, the files are first scanned for multiline fields. Records are reassembled from
    their lines only if such a field is found.
    """
    lines = read_lines(spark, path)
    header = lines.first()
    if header is None:
        return spark.range(0).select()
    schema = StructType(
        [StructField(name, StringType()) for name in next(csv.reader([header.value]))]
    )
    if line_breaks and not lines.filter(toggles_quote_state()).isEmpty():
        return _parse_records(read_records(lines, header.value), schema.names)
    return (
        spark.read.schema(schema)
        .options(**_DIALECT, mode="FAILFAST", enforceSchema=False)
        .csv(path)
    )


def _infer_schema(raw_df: DataFrame) -> Schema:
    """Infer each column's type as the narrowest of bigint, double and string that fits all of its values."""

    def infer_column_type(column_name: str) -> Column:
        non_null_count = count(cast_field(column_name, "string"))
        return (
            when(non_null_count == 0, "string")
            .when(
                count(col(f"`{column_name}`").try_cast("bigint")) == non_null_count,
                "bigint",
            )
            .when(count(cast_field(column_name, "double")) == non_null_count, "double")
            .otherwise("string")
        )

    return (
        dict(
            zip(
                raw_df.columns,
                raw_df.agg(*map(infer_column_type, raw_df.columns)).first(),
            )
        )
        if raw_df.columns
        else {}
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read a CSV file or a directory of part files, returning the schema columns present in the header.

    Columns are matched by name, so their order and any extra columns are ignored. Strings are never trimmed. The
    read fails if a record has the wrong number of fields or a part file's header differs from the first. Without a
    schema, all columns are read and their types are inferred in an extra pass. For `line_breaks`, see `read_fields`.
    """
    raw_df = read_fields(spark, path, line_breaks)
    types = schema or _infer_schema(raw_df)
    return raw_df.select(
        *(
            cast_field(name, types[name]).alias(name)
            for name in types
            if name in raw_df.columns
        )
    )


def write_csv(
    df: DataFrame, folder: str, byte_order_mark: bool = False, codec: str | None = None
) -> None:
    """Overwrite `folder` with CSV part files, each with a header and with nulls written as empty fields.

    Spreadsheet programs need the `byte_order_mark` to recognise UTF-8. A `codec`, such as gzip, compresses each file.
    """
    check_replaceable(df.sparkSession, folder)
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], f"\N{BYTE ORDER MARK}{df.columns[0]}")
    df.write.mode("overwrite").options(**_DIALECT, lineSep="\n").csv(
        folder, compression=codec
    )
