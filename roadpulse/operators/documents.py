"""Conditional updates of nested documents. Fields are referenced by dot-separated paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, struct, when
from pyspark.sql.types import StructType


def set_field(
    documents: DataFrame, path: str, value: Column, condition: Column
) -> DataFrame:
    """Set a field in the documents matching ``condition``, creating any null parent structs."""
    root_col, *nested_path = path.split(".")
    updated = _set_nested_field(
        col(root_col), documents.schema[root_col].dataType, nested_path, value
    )
    return documents.withColumn(
        root_col, when(condition, updated).otherwise(col(root_col))
    )


def increment(
    documents: DataFrame, path: str, amount: Column, condition: Column
) -> DataFrame:
    """Increment a numeric field by ``amount``, treating a null field as 0."""
    return set_field(documents, path, coalesce(col(path), lit(0)) + amount, condition)


def push(
    documents: DataFrame, path: str, items: Column, condition: Column
) -> DataFrame:
    """Append the elements of ``items`` to an array field, treating a null field as empty."""
    return set_field(
        documents, path, coalesce(concat(col(path), items), items), condition
    )


def delete_where(documents: DataFrame, condition: Column) -> DataFrame:
    """Drop the documents where ``condition`` is true, keeping those where it is false or null."""
    return documents.filter(~condition.eqNullSafe(True))


def _set_nested_field(
    parent: Column, schema: StructType, path: list[str], value: Column
) -> Column:
    if not path:
        return value
    name, *nested_path = path
    struct_of_nulls = struct(
        *[lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
    child = _set_nested_field(parent[name], schema[name].dataType, nested_path, value)
    return coalesce(parent, struct_of_nulls).withField(name, child)
