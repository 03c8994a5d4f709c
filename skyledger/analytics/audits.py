"""Checks on what the feeds deliver: mixed types, values that casts lose, outages, delays and vanishing fields."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, VariantType

from skyledger.functions.casts import (
    PLACEHOLDERS,
    decimal_number,
    fetch_date,
    parse_fetch_time,
    nearest_int,
    wall_clock,
    null_if_placeholder,
)
from skyledger.functions.columns import alias_columns, zero_if_null
from skyledger.functions.measures import percent, sum_columns
from skyledger.functions.times import DAY, MICROS_PER_SECOND, to_epoch, to_epoch_micros
from skyledger.operators.quantiles import quantile, with_positions
from skyledger.operators.sequences import Sequences
from skyledger.operators.slicing import TimeSlicing
from skyledger.runtime.frames import create_summary_df
from skyledger.runtime.sizing import repartition_for_parallelism
from skyledger.sources import payloads
from skyledger.sources.feeds import (
    FLIGHTS,
    POSITIONS,
    VOLATILE_FLIGHT_FIELDS,
    WEATHER,
    Feed,
)

# Two runs are an outage apart if more than this many polling periods lie between them.
GAP_THRESHOLD_PERIODS = 1.5

# The JSON type of a value, by the first character of its text.
_JSON_TYPES = {
    "string_values": '"',
    "number_values": "-0123456789",
    "boolean_values": "tf",
    "nested_values": "{[",
}

# The raw flight columns that staging casts to timestamps and to integers.
_FLIGHT_TIMES = "dep_time dep_time_utc dep_estimated dep_actual arr_time arr_time_utc arr_estimated arr_actual".split()
_FLIGHT_INTEGERS = "duration delayed dep_delayed arr_delayed".split()


def audit_field_types(schedule_payloads: DataFrame) -> DataFrame:
    """For each run and field, its records by the field's JSON type, and whether only text can hold them all.

    Numbers with gaps still fit a numeric column. The volatile fields are kept as text whatever they hold.
    """
    parsed = payloads.parse(
        repartition_for_parallelism(schedule_payloads),
        FLIGHTS,
        MapType(StringType(), VariantType()),
    )
    records = parsed.select(
        "fetched_at", F.explode_outer("records").alias("record")
    ).dropna(subset="record")
    fields = records.select(
        "fetched_at",
        F.posexplode_outer(_deduplicate_json_entries(F.col("record"))).alias(
            "position", "field"
        ),
    )
    typed = fields.select(
        "fetched_at",
        "position",
        F.col("field.key").alias("field_name"),
        F.substring(F.to_json("field.value"), 1, 1).alias("opening"),
    )
    # Every record has exactly one first row, even one without fields, so these add up to the run's records.
    first_rows = F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("first_rows")
    by_type = {
        name: F.count_if(F.col("opening").isin(*openings))
        for name, openings in _JSON_TYPES.items()
    }
    counted = typed.groupBy("fetched_at", "field_name").agg(
        *alias_columns(by_type), first_rows
    )

    nulls = F.sum("first_rows").over(Window.partitionBy("fetched_at")) - sum(
        map(F.col, _JSON_TYPES)
    )
    kinds = sum((F.col(name) > 0).cast("int") for name in (*_JSON_TYPES, "null_values"))
    numbers_with_gaps = (
        (kinds == 2) & (F.col("number_values") > 0) & (F.col("null_values") > 0)
    )
    return (
        counted.withColumn("null_values", nulls)
        .withColumn(
            "coerced",
            F.col("field_name").isin(*VOLATILE_FLIGHT_FIELDS)
            | ((kinds >= 2) & ~numbers_with_gaps),
        )
        .dropna(subset="field_name")
        .drop("first_rows")
    )


def _deduplicate_json_entries(record: Column) -> Column:
    """The entries of a parsed JSON object. Of a key that was written twice the last counts, as it does in landing."""
    keys = F.map_keys(record)
    entries = F.map_entries(record)
    last_only = F.filter(
        entries,
        lambda entry, index: ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        ),
    )
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), last_only).otherwise(
        entries
    )


def audit_staging_casts(raw_flights: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """For every column that staging casts, how many raw values are missing, lost, rounded or read cleanly."""
    flights = audit_table_casts(
        raw_flights, FLIGHTS.raw_table, _FLIGHT_TIMES, _FLIGHT_INTEGERS
    )
    return flights.union(
        audit_table_casts(raw_weather, WEATHER.raw_table, ["reporttime"], ["wspd"])
    )


def audit_table_casts(
    rows: DataFrame, table_name: str, times: Sequence[str], integers: Sequence[str]
) -> DataFrame:
    """The cast outcomes of the given time and integer columns, one row each, in a single pass.

    The same times and delays recur all over a table, so values are counted first and each is cast only once.
    """
    names = [*times, *integers]
    types = dict(rows.dtypes)

    def cell(name: str) -> Column:
        text, number = (
            (name, F.lit(None)) if types[name] == "string" else (F.lit(None), name)
        )
        return F.struct(
            *alias_columns({"column_name": F.lit(name), "text": text, "number": number})
        )

    occurrences = (
        rows.select(F.inline(F.array(*map(cell, names))))
        .groupBy("column_name", "text", "number")
        .count()
    )
    # A column has its row even if the table has none.
    zeros = create_summary_df(
        rows.sparkSession,
        "column_name string, count bigint",
        [(name, 0) for name in names],
    )

    text = F.col("text")
    is_time = F.col("column_name").isin(*times)
    number = F.coalesce("number", decimal_number(text))
    outcome = (
        F.when(text.isNull() & F.col("number").isNull(), "null")
        .when(text.isin(*PLACEHOLDERS), "placeholder")
        .when(is_time & wall_clock(text).isNotNull(), "clean")
        .when(is_time | nearest_int(number).isNull(), "unreadable")
        .when(nearest_int(number) != number, "rounded")
        .otherwise("clean")
    )
    judged = occurrences.unionByName(zeros, allowMissingColumns=True).withColumn(
        "outcome", outcome
    )
    counts = {
        f"{kind}_values": zero_if_null(
            F.sum(F.when(F.col("outcome") == kind, F.col("count")))
        )
        for kind in ("null", "placeholder", "unreadable", "rounded", "clean")
    }
    return judged.groupBy(F.lit(table_name).alias("table_name"), "column_name").agg(
        *alias_columns(counts)
    )


def feed_gaps(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """The stretches between two runs of a feed in which scheduled polls left no rows, and how many polls that is."""
    stamps = [
        rows.select(
            F.lit(feed.name).alias("feed"),
            F.lit(feed.poll_seconds).alias("period"),
            "_fetched_at",
        )
        for feed, rows in raw.items()
    ]
    started = parse_fetch_time("_fetched_at")
    runs = reduce(DataFrame.union, stamps).distinct()
    timed = runs.select(
        "feed", "period", to_epoch(started).alias("second"), started.alias("started")
    )

    def periods(before: Column, after: Column) -> Column:
        micros = to_epoch_micros(after["started"]) - to_epoch_micros(before["started"])
        return micros / MICROS_PER_SECOND / F.col("period")

    in_order = Sequences(
        timed, ["feed", "period"], ["second", "started"], TimeSlicing(DAY)
    )
    return in_order.pairs(
        lambda before, after: periods(before, after) > GAP_THRESHOLD_PERIODS
    ).select(
        "feed",
        F.col("previous.started").alias("gap_start"),
        F.col("current.started").alias("gap_end"),
        (F.floor(periods(F.col("previous"), F.col("current")) + 0.5) - 1).alias(
            "missed_runs"
        ),
    )


def compute_feed_latency(raw_weather: DataFrame, raw_positions: DataFrame) -> DataFrame:
    """How old reports and positions were when fetched, in whole seconds, per feed and day of the fetch.

    `untimed_rows` have no time of their own and so no age. `late_rows` were written on a later day than fetched.
    """

    def ages(feed: Feed, rows: DataFrame, event_time: str) -> DataFrame:
        fetched_on = fetch_date("_fetched_at")
        return rows.select(
            F.lit(feed.name).alias("feed"),
            fetched_on.alias("fetch_date"),
            (to_epoch(parse_fetch_time("_fetched_at")) - F.col(event_time)).alias(
                "age"
            ),
            (F.col("date") > fetched_on).alias("is_late"),
        )

    day = ("feed", "fetch_date")
    both = ages(WEATHER, raw_weather, "obstime").union(
        ages(POSITIONS, raw_positions, "time_position")
    )
    histogram = both.groupBy(*day, "age").agg(
        F.count("*").alias("row_count"), F.count_if("is_late").alias("late_rows")
    )
    by_day = with_positions(histogram, day, "age", "row_count").groupBy(*day)
    return by_day.agg(
        *sum_columns("row_count", "late_rows"),
        zero_if_null(F.sum(F.when(F.col("age").isNull(), F.col("row_count")))).alias(
            "untimed_rows"
        ),
        quantile("age", 0.5).alias("median_age_seconds"),
        quantile("age", 0.99).alias("p99_age_seconds"),
        F.max("age").alias("max_age_seconds"),
    )


def compute_column_fill_rates(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Per feed, raw column and date, the share of rows with a real value, and its change from the date before.

    Files are read by column name, so a field that a feed drops or renames turns into nulls without any error. It
    shows here as a fall in `change_points`. Placeholders such as 'None' count as missing.
    """

    def filled_rows(field: StructField) -> Column:
        value = (
            null_if_placeholder(field.name)
            if field.dataType == StringType()
            else F.col(field.name)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count(value).alias("filled_rows")
        )

    def counted(feed: Feed) -> DataFrame:
        columns = F.array(*map(filled_rows, feed.record)).alias("columns")
        by_date = (
            raw[feed].groupBy("date").agg(F.count("*").alias("row_count"), columns)
        )
        return by_date.select(
            F.lit(feed.name).alias("feed"), "date", F.inline("columns"), "row_count"
        )

    filled = percent("filled_rows", "row_count")
    before = F.lag(filled).over(
        Window.partitionBy("feed", "column_name").orderBy("date")
    )
    rates = {"filled_pct": filled, "change_points": filled - before}
    return reduce(DataFrame.union, map(counted, raw)).withColumns(rates)
