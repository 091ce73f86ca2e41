"""Daily column profiles for detecting drift in source completeness and value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
)

from airstrata.functions.clock import poll_date
from airstrata.functions.values import finite_or_null
from airstrata.schemas import REPORT_COLUMNS


def profile_columns(
    bronze_df: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Compute null, NaN, empty and exact distinct counts and the finite range per poll date and column.

    A single scan unpivots all columns into one value histogram, from which every metric is
    derived.
    """
    fields = [bronze_df.schema[name] for name in columns]
    column_index = F.col("column_index")
    row_count = F.col("rows")
    bigint_value = F.col("whole")
    double_value = F.col("real")
    string_value = F.col("text")

    def is_of_type(data_type: type) -> Column:
        return column_index.isin(
            [
                i
                for i, field in enumerate(fields)
                if isinstance(field.dataType, data_type)
            ]
        )

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    stack_args = [
        expr
        for i, field in enumerate(fields)
        for expr in (F.lit(i), *_typed_value_columns(field))
    ]
    stacked = F.stack(F.lit(len(fields)), *stack_args).alias(
        "column_index", "whole", "real", "text"
    )
    is_null = bigint_value.isNull() & double_value.isNull() & string_value.isNull()
    is_empty = (is_of_type(StringType) & (F.trim(string_value) == "")) | (
        is_of_type(ArrayType) & (string_value == "[]")
    )
    numeric_value = F.coalesce(
        bigint_value.cast("double"), finite_or_null(double_value)
    )
    return (
        bronze_df.withColumn("poll_date", poll_date())
        .select("poll_date", stacked)
        .groupBy("poll_date", column_index, bigint_value, double_value, string_value)
        .agg(F.count("*").alias("rows"))
        .groupBy(
            "poll_date", F.get(F.lit(list(columns)), column_index).alias("column_name")
        )
        .agg(
            F.sum(row_count).alias("row_count"),
            count_rows_if(is_null).alias("null_count"),
            count_rows_if(F.isnan(double_value)).alias("nan_count"),
            count_rows_if(is_empty).alias("empty_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )


def _typed_value_columns(field: StructField) -> list[Column]:
    """Return bigint, double and string columns, populating only the one that holds the field losslessly."""
    if isinstance(field.dataType, IntegralType):
        target_type = "bigint"
    else:
        target_type = (
            "double" if isinstance(field.dataType, FractionalType) else "string"
        )
    return [
        (F.col(field.name) if dtype == target_type else F.lit(None)).cast(dtype)
        for dtype in ("bigint", "double", "string")
    ]
