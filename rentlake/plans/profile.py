"""A profile of every column of an extract, to notice a broken delivery before reports run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType, TimestampType


def _as_text(name: str, kind: DataType) -> Column:
    """A column's value as text; different values give different texts."""
    column = F.col(f"`{name}`")
    if isinstance(kind, (ArrayType, MapType, StructType)):
        return F.to_json(column, {"ignoreNullFields": "false"})
    if isinstance(kind, TimestampType):  # as text, an hour repeats when clocks are set back
        return F.unix_micros(column).cast("string")
    return column.cast("string")


def extract_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, different values, rows with the most frequent value, and
    rows whose text begins or ends with a blank (null for columns that aren't text).

    All columns of all tables are counted by value in one aggregation, so a value that fills a
    column leaves each task as one row. A table without rows gives its columns with zeros."""
    cells, columns = [], []
    for table, rows in tables.items():
        described = [
            F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"), _as_text(f.name, f.dataType).alias("value"))
            for f in rows.schema.fields
        ]
        cells.append(rows.select(F.inline(F.array(*described))))
        columns += [(table, f.name, isinstance(f.dataType, StringType)) for f in rows.schema.fields]
    column = ["table_name", "column_name"]
    present = F.col("value").isNotNull()
    padded = F.col("value").startswith(" ") | F.col("value").endswith(" ")
    counted = (
        reduce(DataFrame.unionByName, cells)
        .groupBy(*column, "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*column)
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(~present, F.col("n"))).alias("nulls"),
            F.count("value").alias("distinct_values"),
            F.max(F.when(present, F.col("n"))).alias("top_count"),
            F.sum(F.when(padded, F.col("n"))).alias("padded"),
        )
    )
    spark = next(iter(tables.values())).sparkSession
    listed = spark.createDataFrame(columns, "table_name string, column_name string, is_text boolean")
    numbers = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("row_count", "nulls", "distinct_values", "top_count")]
    return listed.join(counted, column, "left").select(
        *column, *numbers, F.when(F.col("is_text"), F.coalesce("padded", F.lit(0))).cast("bigint").alias("padded")
    )
