"""Column expressions for parsing raw METAR weather reports.

A report is a sequence of space-separated groups. The body ends where the trend forecast or remarks begin. Groups in
those sections can resemble body groups and must not be parsed as such.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.casts import regexp_extract_or_null, finite_or_null
from skyledger.functions.columns import (
    ColumnOrName,
    as_column,
    alias_columns,
    zero_if_null,
)

CEILING_COVERS = ("BKN", "OVC", "OVX")

_KNOTS_PER_MPS = 1.943844
_METRES_PER_MILE = 1609.344
_HPA_PER_INCH_OF_MERCURY = 33.863886
_CAVOK_METRES = 10_000

# Patterns for body groups, as defined by the WMO code form and the US surface observation handbook.
_DESCRIPTORS = "MI|PR|BC|DR|BL|SH|TS|FZ"
_PHENOMENA = "DZ|RA|SN|SG|IC|PL|GR|GS|UP|BR|FG|FU|VA|DU|SA|HZ|PY|PO|SQ|FC|SS|DS"
_HEADER = r"^\s*(?:(?:METAR|SPECI)\s+)?(?:COR\s+)?([A-Z][A-Z0-9]{3})(?!\S)"
_TIME = r"(\d\d)(\d\d)(\d\d)Z"
_MODIFIERS = "AUTO|COR|CAVOK|CLR|SKC|NSC|NCD"
_WIND = r"(\d{3}|VRB)(\d{2,3})(?:G(\d{2,3}))?(KT|MPS)"
_WIND_RANGE = r"(\d{3})V(\d{3})"
_MILES = r"([MP])?(?:(\d{1,3})|(?:(\d) )?(\d{1,2})/(\d{1,2}))SM"
_METRES = r"(\d{4})(?:NDV)?"
_RUNWAY_RANGE = r"R(\d\d[LCR]?)/[MP]?(\d{4})(?:V[MP]?(\d{4}))?(FT)?(?:/?[UDN])?"
_WEATHER = rf"([+-]|VC)?(?=[A-Z]{{2}})({_DESCRIPTORS})?((?:{_PHENOMENA})*+)"
_SKY = r"(FEW|SCT|BKN|OVC|VV)(\d{3}|///)(CB|TCU)?"
_TEMPERATURES = r"(M?\d\d)/(M?\d\d)?"
_PRESSURE = r"([AQ])(\d{4})"
_MISSING_GROUP = r"[AQ]?/{2,}(?:KT|MPS|SM)?"
_BODY_GROUPS = (
    _TIME,
    _MODIFIERS,
    _WIND,
    _WIND_RANGE,
    _MILES,
    _METRES,
    _RUNWAY_RANGE,
    _WEATHER,
    _SKY,
    _TEMPERATURES,
    _PRESSURE,
    _MISSING_GROUP,
)

# Patterns for groups in the remarks section.
_STATION_TYPE = r"(AO[12]A?)"
_SEA_LEVEL_PRESSURE = r"SLP(\d{3})"
_EXACT_TEMPERATURES = r"T([01]\d{3})([01]\d{3})?"
_PEAK_WIND = r"PK WND (\d{3})(\d{2,3})/\d{2,4}"
_RUNWAY_WIND = rf"RWY(\d\d[LCR]?) {_WIND}"
_PRECIPITATION = r"P(\d{4})"


def ceiling_ft(cloud_layers: ColumnOrName) -> Column:
    """Return the base of the lowest broken, overcast or obscured cloud layer."""
    return F.array_min(
        F.filter(cloud_layers, lambda layer: layer["cover"].isin(*CEILING_COVERS))[
            "base"
        ]
    )


def visibility_miles(text: ColumnOrName) -> Column:
    """Parse the feed's visibility string, such as '0.25' or '10+', as a double."""
    return finite_or_null(
        regexp_extract_or_null(text, r"^(\d+(?:\.\d+)?)\+?\z").try_cast("double")
    )


def gust_knots(report: ColumnOrName) -> Column:
    """Extract the first gust speed reported in knots before the remarks section."""
    before_remarks = F.substring_index(
        F.concat(F.lit(" "), report, F.lit(" ")), " RMK ", 1
    )
    return regexp_extract_or_null(
        before_remarks, r" (?:\d{3}|VRB)\d{2,3}G(\d{2,3})KT(?![^ ])"
    ).cast("int")


def flight_category(ceiling: ColumnOrName, visibility: ColumnOrName) -> Column:
    """Derive the flight category from ceiling (feet) and visibility (miles). Null if both are missing."""
    ceiling = as_column(ceiling)
    visibility = as_column(visibility)
    return (
        F.when((ceiling < 500) | (visibility < 1), "LIFR")
        .when((ceiling < 1000) | (visibility < 3), "IFR")
        .when((ceiling <= 3000) | (visibility <= 5), "MVFR")
        .when(ceiling.isNotNull() | visibility.isNotNull(), "VFR")
    )


def normalize_report(report: ColumnOrName) -> Column:
    """Uppercase the report and collapse repeated whitespace to match the METAR format."""
    return F.regexp_replace(
        F.translate(report, string.ascii_lowercase, string.ascii_uppercase),
        r"\s\s+",
        " ",
    )


def split_sections(report: ColumnOrName) -> dict[str, Column]:
    """Split a report into its `station`, `is_corrected` flag, and `body`, `trend` and `remarks` sections."""
    before_remarks = F.regexp_replace(report, rf"(?s){_token_pattern('RMK')}.*", "")
    trend_pattern = rf"(?s)({_token_pattern('NOSIG|BECMG|TEMPO')}.*)"
    return {
        "station": regexp_extract_or_null(report, _HEADER),
        "is_corrected": _has_group(before_remarks, "COR"),
        "body": F.regexp_replace(
            F.regexp_replace(before_remarks, trend_pattern, ""), _HEADER, ""
        ),
        "trend": F.trim(regexp_extract_or_null(before_remarks, trend_pattern)),
        "remarks": F.trim(
            regexp_extract_or_null(report, rf"(?s){_token_pattern('RMK')}\s*(.*)")
        ),
    }


def extract_groups(body: Column, remarks: Column) -> Column:
    """Extract the text of each multi-field group into a struct, so the report is scanned only once per group."""
    groups = {
        "time": _extract_part(body, _TIME, 0),
        "wind": _extract_part(body, _WIND, 0),
        "wind_range": _extract_part(body, _WIND_RANGE, 0),
        "miles": _extract_part(body, _MILES, 0),
        "temperatures": _extract_part(body, _TEMPERATURES, 0),
        "pressure": _extract_part(body, _PRESSURE, 0),
        "exact_temperatures": _extract_part(remarks, _EXACT_TEMPERATURES, 0),
        "peak_wind": _extract_part(remarks, _PEAK_WIND, 0),
        "runway_wind": _extract_part(remarks, _RUNWAY_WIND, 0),
    }
    return F.struct(*alias_columns(groups))


def parse_body(body: Column, groups: Column) -> dict[str, Column]:
    """Parse the report body into fields and list any unparsed groups. `groups` is the output of `extract_groups`."""
    unparsed_text = F.regexp_replace(body, _token_pattern("|".join(_BODY_GROUPS)), "")
    pressure = _number(groups["pressure"], _PRESSURE, 2)
    return {
        "report_day": _number(groups["time"], _TIME, 1),
        "report_hour": _number(groups["time"], _TIME, 2),
        "report_minute": _number(groups["time"], _TIME, 3),
        "is_automated": _has_group(body, "AUTO"),
        "wind": _parse_wind(groups["wind"], _WIND, 1),
        "wind_varies_from": _number(groups["wind_range"], _WIND_RANGE, 1),
        "wind_varies_to": _number(groups["wind_range"], _WIND_RANGE, 2),
        "visibility_miles": _parse_visibility(body, groups["miles"]),
        "runway_visual_ranges": F.transform(
            _extract_all(body, _RUNWAY_RANGE), _parse_runway_range
        ),
        "phenomena": F.transform(_extract_all(body, _WEATHER), _parse_phenomenon),
        "is_sky_clear": _has_group(body, "CAVOK|CLR|SKC|NSC|NCD"),
        "cloud_layers": F.transform(_extract_all(body, _SKY), _parse_cloud_layer),
        "temp_c": _parse_whole_degrees(
            _extract_part(groups["temperatures"], _TEMPERATURES, 1)
        ),
        "dewpoint_c": _parse_whole_degrees(
            _extract_part(groups["temperatures"], _TEMPERATURES, 2)
        ),
        "altimeter_hpa": F.when(groups["pressure"].startswith("Q"), pressure).otherwise(
            F.round(pressure * (_HPA_PER_INCH_OF_MERCURY / 100), 1)
        ),
        "has_failed_sensor": _has_group(body, _MISSING_GROUP),
        "unread_groups": F.regexp_extract_all(unparsed_text, F.lit(r"\S+"), 0),
    }


def parse_remarks(remarks: Column, groups: Column) -> dict[str, Column]:
    """Parse the coded remarks, leaving free text unparsed. `groups` is the output of `extract_groups`."""
    # SLP encodes only the last three digits of the pressure in tenths of hPa; infer whether it is 9xx or 10xx hPa.
    pressure_tenths = _number(remarks, _SEA_LEVEL_PRESSURE, 1)
    return {
        "station_type": _extract_part(remarks, _STATION_TYPE, 1),
        "sea_level_pressure_hpa": (
            pressure_tenths + F.when(pressure_tenths < 550, 10_000).otherwise(9_000)
        )
        / 10,
        "exact_temp_c": _parse_signed_tenths(
            _number(groups["exact_temperatures"], _EXACT_TEMPERATURES, 1)
        ),
        "exact_dewpoint_c": _parse_signed_tenths(
            _number(groups["exact_temperatures"], _EXACT_TEMPERATURES, 2)
        ),
        "peak_wind_degrees": _number(groups["peak_wind"], _PEAK_WIND, 1),
        "peak_wind_knots": _number(groups["peak_wind"], _PEAK_WIND, 2),
        "wind_runway": _extract_part(groups["runway_wind"], _RUNWAY_WIND, 1),
        "runway_wind": _parse_wind(groups["runway_wind"], _RUNWAY_WIND, 2),
        "hourly_precipitation_in": _number(remarks, _PRECIPITATION, 1) / 100,
        "needs_maintenance": _has_group(remarks, r"\$"),
    }


def _token_pattern(group: str) -> str:
    return rf"(?<!\S)(?:{group})(?!\S)"


def _has_group(text: Column, group: str) -> Column:
    return text.rlike(_token_pattern(group))


def _extract_all(text: Column, group: str) -> Column:
    return F.regexp_extract_all(text, F.lit(_token_pattern(group)), 0)


def _extract_part(text: Column, group: str, capture_index: int) -> Column:
    return regexp_extract_or_null(text, _token_pattern(group), capture_index)


def _number(text: Column, group: str, capture_index: int) -> Column:
    return _extract_part(text, group, capture_index).try_cast("int")


def _parse_whole_degrees(code: Column) -> Column:
    """Parse a two-digit temperature, where an M prefix indicates a negative value."""
    return F.translate(code, "M", "-").cast("int").cast("double")


def _parse_signed_tenths(code: Column) -> Column:
    """Parse a four-digit temperature in tenths of a degree, where a leading 1 indicates a negative value."""
    return F.when(code >= 1000, 1000 - code).otherwise(code) / 10


def _parse_wind(text: Column, group: str, first_capture_index: int) -> Column:
    direction, speed, gust, unit = (
        _extract_part(text, group, first_capture_index + offset) for offset in range(4)
    )
    knots_per_unit = F.when(unit == "MPS", _KNOTS_PER_MPS).otherwise(1.0)
    wind_fields = {
        "degrees": F.nullif(direction, F.lit("VRB")).cast("int"),
        "is_variable": direction == "VRB",
        "speed_knots": F.rint(speed.cast("int") * knots_per_unit).cast("int"),
        "gust_knots": F.rint(gust.cast("int") * knots_per_unit).cast("int"),
    }
    return F.when(text.isNotNull(), F.struct(*alias_columns(wind_fields)))


def _parse_visibility(body: Column, miles_group: Column) -> Column:
    whole_miles, integer_part, numerator, denominator = (
        _number(miles_group, _MILES, index) for index in range(2, 6)
    )
    metres = F.coalesce(
        _number(body, _METRES, 1), F.when(_has_group(body, "CAVOK"), _CAVOK_METRES)
    )
    fractional_miles = zero_if_null(integer_part) + F.try_divide(numerator, denominator)
    return F.coalesce(
        whole_miles, fractional_miles, F.round(metres / _METRES_PER_MILE, 2)
    )


def _parse_runway_range(group: Column) -> Column:
    return F.struct(
        _extract_part(group, _RUNWAY_RANGE, 1).alias("runway"),
        _number(group, _RUNWAY_RANGE, 2).alias("range"),
        _number(group, _RUNWAY_RANGE, 3).alias("varies_to"),
        F.coalesce(_extract_part(group, _RUNWAY_RANGE, 4), F.lit("M")).alias("unit"),
    )


def _parse_phenomenon(group: Column) -> Column:
    intensity = F.when(group.startswith("-"), "light").when(
        group.startswith("+"), "heavy"
    )
    return F.struct(
        group.alias("text"),
        intensity.when(group.startswith("VC"), "vicinity")
        .otherwise("moderate")
        .alias("intensity"),
        _extract_part(group, _WEATHER, 2).alias("descriptor"),
        F.regexp_extract_all(
            F.regexp_extract(group, _token_pattern(_WEATHER), 3), F.lit(".."), 0
        ).alias("kinds"),
    )


def _parse_cloud_layer(group: Column) -> Column:
    # Map vertical visibility (VV) to OVX, the feed's code for an obscured sky.
    return F.struct(
        F.replace(_extract_part(group, _SKY, 1), F.lit("VV"), F.lit("OVX")).alias(
            "cover"
        ),
        (_number(group, _SKY, 2) * 100).cast("bigint").alias("base"),
        _extract_part(group, _SKY, 3).alias("cloud_type"),
    )
