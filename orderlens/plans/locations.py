"""Aggregate noisy geolocation points into one outlier-resistant location per zip prefix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from orderlens.operators.grouping import filter_not_null
from orderlens.operators.quantiles import histogram, quantile

ZIP_PREFIX_COLUMN = "zip_code_prefix"

# Sort each prefix's points in blocks of about ten metres, so that even a skewed prefix is spread across tasks.
_BLOCK_DEGREES = 1e-4


def _distinct_valid_points(geolocation: DataFrame) -> DataFrame:
    """Return distinct rows with a non-null zip prefix and coordinates. Duplicates would bias the median."""
    columns = (
        col(f"geolocation_{name}").alias(name)
        for name in (ZIP_PREFIX_COLUMN, "lat", "lng", "city", "state")
    )
    return filter_not_null(
        geolocation.select(*columns), ZIP_PREFIX_COLUMN, "lat", "lng"
    ).distinct()


def zip_prefix_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute `n_points` and the exact median `lat` and `lng` per zip prefix. The median is robust to outliers."""
    coordinates = _distinct_valid_points(geolocation).unpivot(
        ZIP_PREFIX_COLUMN, ["lat", "lng"], "axis", "degrees"
    )
    medians = (
        histogram(coordinates, "degrees", [ZIP_PREFIX_COLUMN, "axis"], _BLOCK_DEGREES)
        .groupBy(ZIP_PREFIX_COLUMN, "axis")
        .agg(F.sum("n").alias("n"), quantile("degrees", 0.5).alias("median"))
    )
    axis_columns = (
        F.max(when(col("axis") == axis, col("median"))).alias(axis)
        for axis in ("lat", "lng")
    )
    return medians.groupBy(ZIP_PREFIX_COLUMN).agg(
        F.max("n").alias("n_points"), *axis_columns
    )


def _most_frequent_names(geolocation: DataFrame) -> DataFrame:
    """Return the most frequent `city` and `state` per zip prefix. Ties are broken by name, ascending."""
    fields = ["city", "state"]
    names = (
        _distinct_valid_points(geolocation)
        .unpivot(ZIP_PREFIX_COLUMN, fields, "field", "name")
        .dropna(subset="name")
    )
    counts = names.groupBy(ZIP_PREFIX_COLUMN, "field", "name").agg(
        count("*").alias("n")
    )
    sort_key = struct(-col("n"), "name")
    mode_columns = (
        F.min(when(col("field") == field, sort_key))["name"].alias(field)
        for field in fields
    )
    return counts.groupBy(ZIP_PREFIX_COLUMN).agg(*mode_columns)


def zip_prefix_locations(geolocation: DataFrame) -> DataFrame:
    """Return one row per zip prefix with its coordinates, city and state, so that joins to it do not fan out."""
    return zip_prefix_coordinates(geolocation).join(
        _most_frequent_names(geolocation), ZIP_PREFIX_COLUMN, "left"
    )
