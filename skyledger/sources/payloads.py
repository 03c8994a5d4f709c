"""Parse saved HTTP responses into records using Spark's JSON functions and declared schemas.

A payload is a row of `PAYLOAD_SCHEMA`. A body that conforms to the declared schema is parsed exactly once. Only
nonconforming bodies are reparsed, to distinguish malformed JSON from an array with a few invalid elements.
"""

import json
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from skyledger.functions.casts import decimal_number, fetch_date, integer_number
from skyledger.functions.columns import is_true
from skyledger.functions.times import from_epoch
from skyledger.runtime.files import Location
from skyledger.sources.feeds import Feed

FAILED_OUTCOMES = ("http_error", "malformed", "api_error")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
# A random token generated per process, so it won't appear in any response body.
_SENTINEL = f"x{secrets.token_hex(8)}"

# Patterns for numbers that Spark would reformat, and for all other JSON tokens (strings, integers, etc.).
_LOSSY_NUMBER_PATTERN = (
    r"(?:-0|-?(?:0|[1-9]\d*+)(?=[.eE]))(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?!\s*+:)"
)
_OTHER_JSON_TOKEN_PATTERN = r"""[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE])"""


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read payloads from a directory with one response body per file, using modification times as fetch times.

    The payload ID is a hash of the body and the file's relative path, so a directory that is moved, or copied with
    its timestamps preserved, isn't ingested again.
    """
    depth = len(list(filter(None, Location(spark, path).absolute().split("/"))))
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/*){{{depth}}}", ""
    )
    modified_at = from_epoch(F.unix_seconds("_metadata.file_modification_time")).cast(
        "string"
    )
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64(relative_path, "value").alias("payload_id"),
        F.concat(F.translate(modified_at, " ", "T"), F.lit("+00:00")).alias(
            "fetched_at"
        ),
        F.lit(200).alias("http_status"),
        F.col("value").alias("body"),
    )


def parse(
    payloads_df: DataFrame, feed: Feed, record_type: DataType | None = None
) -> DataFrame:
    """Add `outcome` and `records` columns to each payload. `records` is null unless the outcome is 'ok'.

    The outcome is the first match among 'http_error' (no 2xx status), 'malformed' (the body isn't valid JSON in the
    feed's format), 'api_error' (the feed's error key is present), 'empty' (no records) and 'ok'.
    `record_type` overrides the feed's declared record schema.
    """
    preserve_numbers = feed.verbatim_numbers and record_type is None
    body_json = (
        _escape_lossy_numbers(F.col("body"), feed)
        if preserve_numbers
        else F.col("body")
    )
    record_type = record_type or _record_read_type(feed)
    is_http_success = is_true(F.col("http_status").between(200, 299))
    wrapped_json = F.col("_sealed")
    parsed_struct = F.col("_strict")
    parsed_variant = F.col("_loose")
    conforms = parsed_struct["misfit"].isNull()
    parsed_body = F.when(
        conforms, _parse_conforming_body(parsed_struct, feed)
    ).otherwise(
        _parse_nonconforming_body(wrapped_json, parsed_variant, feed, record_type)
    )
    body = F.col("_body")
    outcome = (
        F.when(~is_http_success, "http_error")
        .when(~is_true(body["valid"]), "malformed")
        .when(body["failed"], "api_error")
        .when(F.array_size(body["records"]) > 0, "ok")
        .otherwise("empty")
    )
    return (
        payloads_df.withColumn(
            "_sealed", F.when(is_http_success, _wrap_with_sentinel(body_json, feed))
        )
        .withColumn(
            "_strict",
            F.from_json(
                wrapped_json, _wrapped_schema(feed, record_type), _STRICT_JSON_OPTIONS
            ),
        )
        .withColumn("_loose", F.when(~conforms, F.try_parse_json(wrapped_json)))
        .withColumn("_body", parsed_body)
        .select(
            *payloads_df.columns,
            outcome.alias("outcome"),
            F.when(outcome == "ok", body["records"]).alias("records"),
        )
    )


def explode_records(parsed_df: DataFrame, feed: Feed, *extra_cols: str) -> DataFrame:
    """Explode parsed payloads into one raw row per record, with fetch time, source, date and any `extra_cols`."""
    record = F.col("record")
    if feed.positional:
        values = [
            _parse_text_cell(F.get(record, index), field.dataType)
            for index, field in enumerate(feed.record)
        ]
    else:
        raw_values = [
            _unescape_numbers(record[feed.json_name(field.name)], field.dataType)
            for field in feed.record
        ]
        values = [
            _convert_field(value, field.dataType)
            for value, field in zip(raw_values, feed.record)
        ]
    # A plain explode would make Spark infer a filter on `records` and reparse every body to evaluate it.
    records_df = parsed_df.select(
        "fetched_at", *extra_cols, F.explode_outer("records").alias("record")
    ).filter(record.isNotNull())
    return records_df.select(
        *[value.alias(name) for name, value in zip(feed.record.names, values)],
        F.col("fetched_at").alias("_fetched_at"),
        F.lit(feed.source).alias("_source"),
        fetch_date("fetched_at").alias("date"),
        *extra_cols,
    )


def _wrap_with_sentinel(body: Column, feed: Feed) -> Column:
    """Wrap the body in a JSON array, followed by a sentinel element.

    Spark's JSON readers ignore anything after the first value. The sentinel is the array's second and last element
    only if the body is exactly one complete value. Without the random token, a body can neither forge the sentinel
    nor redefine the array.
    """
    records = [
        (
            [_SENTINEL]
            if feed.positional
            else {feed.json_name(feed.record.names[0]): _SENTINEL}
        )
    ]
    sentinel_json = json.dumps({feed.list_key: records} if feed.list_key else records)
    return F.concat(F.lit(f'{{"{_SENTINEL}":['), body, F.lit(f",{sentinel_json}]}}"))


def _has_valid_sentinel(bodies: Column) -> Column:
    return (F.array_size(bodies) == 2) & F.to_json(F.get(bodies, 1)).contains(
        f'"{_SENTINEL}"'
    )


def _escape_lossy_numbers(body: Column, feed: Feed) -> Column:
    """Escape numbers that Spark would reformat as sentinel-prefixed strings, without changing JSON validity.

    A -0 in an integer field is left unescaped, since a string wouldn't parse as an integer.
    """
    integer_keys = "|".join(
        feed.json_name(field.name)
        for field in feed.record
        if isinstance(field.dataType, IntegralType)
    )
    skip_pattern = (
        rf'"(?:{integer_keys})"\s*+:\s*+-0(?![.eE])|{_OTHER_JSON_TOKEN_PATTERN}'
    )
    return F.regexp_replace(
        body,
        rf"\G((?:{skip_pattern})*+)({_LOSSY_NUMBER_PATTERN})",
        f'$1"{_SENTINEL}$2"',
    )


def _unescape_numbers(value: Column, data_type: DataType) -> Column:
    """Restore escaped numbers to their original text, including those embedded in a field's JSON string."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _unescape_numbers(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _unescape_numbers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    if data_type in (StringType(), DoubleType()):
        unescaped = F.regexp_replace(value, f'"?{_SENTINEL}([^"]*+)"?', "$1")
        return F.when(value.contains(_SENTINEL), unescaped).otherwise(value)
    return value


def _record_read_type(feed: Feed) -> DataType:
    """Return the read schema, with positional values and doubles as strings because feeds mix numbers and strings."""
    if feed.positional:
        return ArrayType(StringType())
    return StructType(
        [
            StructField(
                feed.json_name(field.name),
                StringType() if field.dataType == DoubleType() else field.dataType,
            )
            for field in feed.record
        ]
    )


def _wrapped_schema(feed: Feed, record_type: DataType) -> StructType:
    body_type: DataType = ArrayType(record_type)
    if feed.list_key:
        # VariantType distinguishes an explicit null from a missing key.
        error_fields = (
            [StructField(feed.error_key, VariantType())] if feed.error_key else []
        )
        body_type = StructType([StructField(feed.list_key, body_type), *error_fields])
    return StructType().add(_SENTINEL, ArrayType(body_type)).add("misfit", StringType())


def _extract_records(parsed_struct: Column, feed: Feed) -> Column:
    body = F.get(parsed_struct[_SENTINEL], 0)
    return body[feed.list_key] if feed.list_key else body


def _build_body_struct(valid: Column, failed: Column, records: Column) -> Column:
    return F.struct(
        valid.alias("valid"), failed.alias("failed"), records.alias("records")
    )


def _parse_conforming_body(parsed_struct: Column, feed: Feed) -> Column:
    body = F.get(parsed_struct[_SENTINEL], 0)
    return _build_body_struct(
        valid=_has_valid_sentinel(parsed_struct[_SENTINEL]) & body.isNotNull(),
        failed=body[feed.error_key].isNotNull() if feed.error_key else F.lit(False),
        records=F.filter(
            _extract_records(parsed_struct, feed), lambda record: record.isNotNull()
        ),
    )


def _parse_nonconforming_body(
    wrapped_json: Column, parsed_variant: Column, feed: Feed, record_type: DataType
) -> Column:
    """Validate the body as a variant, then parse each record individually, skipping non-record elements."""

    def get_path(path: str, data_type: str = "variant") -> Column:
        return F.try_variant_get(parsed_variant, path, data_type)

    def starts_with(value: Column, bracket: str) -> Column:
        return F.to_json(value).startswith(bracket)

    body_path = f"$.{_SENTINEL}[0]"
    elements = get_path(
        f"{body_path}.{feed.list_key}" if feed.list_key else body_path, "array<variant>"
    )
    raw_elements = _extract_records(
        F.from_json(
            wrapped_json, _wrapped_schema(feed, StringType()), _STRICT_JSON_OPTIONS
        ),
        feed,
    )
    bracket = "[" if feed.positional else "{"
    raw_records = F.zip_with(
        elements,
        raw_elements,
        lambda element, text: F.when(starts_with(element, bracket), text),
    )
    return _build_body_struct(
        valid=_has_valid_sentinel(get_path(f"$.{_SENTINEL}", "array<variant>"))
        & starts_with(get_path(body_path), "{" if feed.list_key else "["),
        failed=(
            get_path(f"{body_path}.{feed.error_key}").isNotNull()
            if feed.error_key
            else F.lit(False)
        ),
        records=F.transform(
            F.array_compact(raw_records), lambda text: F.from_json(text, record_type)
        ),
    )


def _convert_field(value: Column, data_type: DataType) -> Column:
    return decimal_number(value) if data_type == DoubleType() else value


def _parse_text_cell(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return integer_number(value, data_type.simpleString())
    if isinstance(data_type, BooleanType):
        return F.when(value.isin("true", "false"), value == "true")
    if isinstance(data_type, ArrayType):
        return F.from_json(value, data_type)
    return _convert_field(value, data_type)
