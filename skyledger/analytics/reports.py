"""Fields derived from staged METAR reports. Both functions are row-level transformations and need no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import metar
from skyledger.functions.aviation import FLIGHT_CATEGORIES
from skyledger.functions.casts import null_if_placeholder
from skyledger.functions.columns import alias_columns


def ceiling_and_gusts(weather: DataFrame) -> DataFrame:
    """Derive the ceiling, numeric visibility, gust speed and flight category of each staged observation."""
    return weather.select(
        "icao_id",
        "obs_timestamp",
        "flight_category",
        metar.ceiling_ft("cloud_layers").alias("ceiling_ft"),
        metar.visibility_miles("visibility").alias("visibility_miles"),
        metar.gust_knots("raw_observation").alias("wind_gust_knots"),
    ).withColumn(
        "derived_category", metar.flight_category("ceiling_ft", "visibility_miles")
    )


def decode_reports(weather: DataFrame) -> DataFrame:
    """Parse each staged observation's raw METAR text and use it to fill in values missing from the feed.

    Feed values take precedence because they are usually more precise. `repaired_fields` lists the fields that were
    filled in from the parsed text.
    """
    category = F.upper(F.trim("flight_category"))
    feed_columns = {
        "temp_c": "temp_c",
        "dewpoint_c": "dewpoint_c",
        "wind_dir": null_if_placeholder("wind_dir"),
        "wind_speed_knots": "wind_speed_knots",
        "wind_gust_knots": "wind_gust_knots",
        "visibility_miles": metar.visibility_miles("visibility"),
        "weather_phenomena": null_if_placeholder("weather_phenomena"),
        "ceiling_ft": metar.ceiling_ft("cloud_layers"),
        "altimeter_hpa": "altimeter_hpa",
        "sea_level_pressure_hpa": "sea_level_pressure_hpa",
        "flight_category": F.when(category.isin(*FLIGHT_CATEGORIES), category),
    }
    key_columns = ("icao_id", "obs_timestamp", "fetched_at")
    body = F.col("body")
    remarks = F.col("remarks")
    groups = F.col("groups")
    parsed = (
        weather.withColumn("report", metar.normalize_report("raw_observation"))
        .select(
            *key_columns,
            F.struct(*alias_columns(feed_columns)).alias("feed"),
            *alias_columns(metar.split_sections("report")),
        )
        .withColumn("groups", metar.extract_groups(body, remarks))
        .withColumns(
            {**metar.parse_body(body, groups), **metar.parse_remarks(remarks, groups)}
        )
        .drop("body", "groups")
    )
    ceiling = metar.ceiling_ft("cloud_layers")
    decoded = parsed.withColumns(
        {
            "temp_c": F.coalesce("exact_temp_c", "temp_c"),
            "dewpoint_c": F.coalesce("exact_dewpoint_c", "dewpoint_c"),
            "wind_dir": F.when(F.col("wind.is_variable"), "VRB").otherwise(
                F.col("wind.degrees").cast("string")
            ),
            "wind_speed_knots": F.col("wind.speed_knots"),
            "wind_gust_knots": F.col("wind.gust_knots"),
            "weather_phenomena": F.nullif(
                F.array_join("phenomena.text", " "), F.lit("")
            ),
            "ceiling_ft": ceiling,
            "flight_category": metar.flight_category(ceiling, "visibility_miles"),
        }
    ).drop("wind", "exact_temp_c", "exact_dewpoint_c")
    feed = F.col("feed")
    repaired_fields = [
        F.when(feed[name].isNull() & F.col(name).isNotNull(), name)
        for name in feed_columns
    ]
    return decoded.select(
        *key_columns,
        *alias_columns({name: F.coalesce(feed[name], name) for name in feed_columns}),
        F.array_compact(F.array(*repaired_fields)).alias("repaired_fields"),
        *[
            name
            for name in decoded.columns
            if name not in (*key_columns, *feed_columns, "feed")
        ],
    )
