"""Helpers for flattening nested records and conforming DataFrames to a schema."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def column(name: str) -> Column:
    """Reference a column by its literal name, quoted so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).limit(0).select(), schema)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new incoming columns to the existing schema, preserving the existing column types."""
    existing_names = {name.lower() for name in existing.names}
    return StructType(
        existing.fields
        + [field for field in incoming if field.name.lower() not in existing_names]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match `schema`. Missing columns and values that fail to cast become null."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }

    def conform_column(name: str, data_type: DataType) -> Column:
        if name.lower() not in source_types:
            return F.lit(None).cast(data_type).alias(name)
        if source_types[name.lower()] == data_type.simpleString():
            return column(name)
        return column(name).try_cast(data_type).alias(name)

    return df.select(*(conform_column(field.name, field.dataType) for field in schema))


def flatten_records(df: DataFrame) -> DataFrame:
    """Flatten nested structs, so that `owner.user_id` becomes `owner_user_id`. Arrays are left unchanged."""

    def flatten_column(value: Column, name: str, data_type: DataType) -> list[Column]:
        if not isinstance(data_type, StructType):
            return [value.alias(name)]
        return [
            leaf
            for field in data_type
            for leaf in flatten_column(
                value[field.name], f"{name}_{field.name}", field.dataType
            )
        ]

    return df.select(
        *(
            leaf
            for field in df.schema
            for leaf in flatten_column(column(field.name), field.name, field.dataType)
        )
    )


def drop_by_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Drop every column whose name starts with `prefix`."""
    return df.drop(*(name for name in df.columns if name.startswith(prefix)))
