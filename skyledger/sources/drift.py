"""Read Parquet files with schema drift (added, dropped or retyped columns) as a single table.

Spark's `mergeSchema` adds missing columns but fails on type conflicts between files. This module groups files by
footer schema, scans each group natively, then widens the scans to common types and unions them.
Predicate pushdown and column pruning still apply to every scan.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.casts import decimal_number, integer_number
from skyledger.runtime.concurrency import side_by_side
from skyledger.runtime.files import Location, literal_path
from skyledger.runtime.frames import create_empty_df
from skyledger.sources.layouts import (
    SchemaGroup,
    get_cached_schema_groups,
    strict_reader,
)

_NESTED_TYPES = (ArrayType, MapType, StructType)


def read_with_schema_drift(
    spark: SparkSession,
    paths: Sequence[str],
    base_path: str | None = None,
    declared: StructType | None = None,
) -> DataFrame:
    """Read all files under `paths` with the union of their columns, matching names case-insensitively.

    The `declared` columns come first and keep their declared types; other columns take their widest type across the
    files. With `base_path`, `name=value` directories below it become partition columns.
    """
    return read_schema_groups(
        spark,
        [group for path in paths for group in get_cached_schema_groups(spark, path)],
        base_path,
        declared,
    )


def read_schema_groups(
    spark: SparkSession,
    groups: Iterable[SchemaGroup],
    base_path: str | None = None,
    declared: StructType | None = None,
) -> DataFrame:
    """Read files with known schemas, as in `read_with_schema_drift`. No footers are read before the scan."""
    declared, merged_groups = declared or StructType(), _merge_compatible_groups(groups)
    if not merged_groups:
        return create_empty_df(spark, declared)
    options = (
        {"basePath": base_path}
        if base_path and Location(spark, base_path).is_folder()
        else {}
    )

    def read_group(group: SchemaGroup) -> DataFrame:
        return (
            strict_reader(spark)
            .options(**options)
            .schema(group.schema)
            .parquet(*map(literal_path, group.paths))
        )

    group_dfs = list(side_by_side(spark, read_group, merged_groups).values())
    merged_schema = reduce(wider_type, [df.schema for df in group_dfs])
    declared_names = {name.lower() for name in declared.names}
    schema = StructType(
        [
            *declared,
            *[
                field
                for field in merged_schema
                if field.name.lower() not in declared_names
            ],
        ]
    )
    return reduce(DataFrame.union, [conform_to_schema(df, schema) for df in group_dfs])


def wider_type(left: DataType, right: DataType) -> DataType:
    """Return a common supertype: bigint for mixed integers, double for mixed numerics, and string as the fallback."""
    if left == right or isinstance(right, NullType):
        return left
    if isinstance(left, NullType):
        return right
    if isinstance(left, StructType) and isinstance(right, StructType):
        merged: dict[str, StructField] = {}
        for field in [*left, *right]:
            existing = merged.get(field.name.lower(), field)
            merged[field.name.lower()] = StructField(
                existing.name, wider_type(existing.dataType, field.dataType)
            )
        return StructType(list(merged.values()))
    if isinstance(left, ArrayType) and isinstance(right, ArrayType):
        return ArrayType(wider_type(left.elementType, right.elementType))
    if isinstance(left, IntegralType) and isinstance(right, IntegralType):
        return LongType()
    if isinstance(left, NumericType) and isinstance(right, NumericType):
        return DoubleType()
    return StringType()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project and cast `df` to `schema`. Missing columns and values that can't be cast become null."""
    source_schema = df.schema
    if source_schema == schema:
        return df
    if all(field in source_schema.fields for field in schema):
        return df.to(schema)
    return df.select(*_fields(df, source_schema, schema))


def _fields(
    parent: DataFrame | Column, source_schema: StructType, target_schema: StructType
) -> Iterator[Column]:
    source_fields = {field.name.lower(): field for field in source_schema}
    for field in target_schema:
        source_field = source_fields.get(field.name.lower())
        if source_field is None:
            yield F.lit(None).cast(field.dataType).alias(field.name)
        else:
            value = parent[
                (
                    source_field.name
                    if isinstance(parent, Column)
                    else f"`{source_field.name}`"
                )
            ]
            yield _cast_column(value, source_field.dataType, field.dataType).alias(
                field.name
            )


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if source_type == target_type:
        return value
    if isinstance(source_type, StructType) and isinstance(target_type, StructType):
        return F.when(
            value.isNotNull(), F.struct(*_fields(value, source_type, target_type))
        )
    if isinstance(source_type, ArrayType) and isinstance(target_type, ArrayType):
        return F.transform(
            value,
            lambda item: _cast_column(
                item, source_type.elementType, target_type.elementType
            ),
        )
    if isinstance(target_type, StringType):
        return (
            F.to_json(value)
            if isinstance(source_type, _NESTED_TYPES)
            else value.cast(target_type)
        )
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return value.try_cast(target_type)
    text = _cast_column(value, source_type, StringType())
    if isinstance(target_type, _NESTED_TYPES):
        return _cast_column(
            F.from_json(text, _with_string_leaves(target_type)),
            _with_string_leaves(target_type),
            target_type,
        )
    if isinstance(target_type, IntegralType):
        return integer_number(text, target_type.simpleString())
    return (
        decimal_number(text)
        if isinstance(target_type, DoubleType)
        else text.try_cast(target_type)
    )


def _with_string_leaves(data_type: DataType) -> DataType:
    """Replace leaf types with string, because Spark's JSON reader won't parse a value like 900.0 as an integer."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_string_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_string_leaves(data_type.elementType))
    return data_type if isinstance(data_type, MapType) else StringType()


def _merge_compatible_groups(groups: Iterable[SchemaGroup]) -> list[SchemaGroup]:
    """Merge schema groups whose shared columns all have matching types."""
    merged_groups: list[tuple[dict[str, StructField], list[str]]] = []
    for group in groups:
        group_fields = {field.name.lower(): field for field in group.schema}
        for fields, paths in merged_groups:
            if all(
                fields[name].dataType == group_fields[name].dataType
                for name in fields.keys() & group_fields.keys()
            ):
                fields.update(group_fields | fields)
                paths.extend(group.paths)
                break
        else:
            merged_groups.append((group_fields, list(group.paths)))
    return [
        SchemaGroup(StructType(list(fields.values())), tuple(paths))
        for fields, paths in merged_groups
    ]
