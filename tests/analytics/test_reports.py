"""Tests for weather report decoding. All reports are synthetic."""

from skyledger.analytics.reports import decode_reports
from tests.support.rows import make_weather_report, staged_weather


def assert_decoded(
    spark, raw_text: str | None, feed: dict | None = None, **expected
) -> None:
    row = make_weather_report(rawob=raw_text, fltcat=None, temp=None, wspd=None) | (
        feed or {}
    )
    decoded = decode_reports(staged_weather(spark, [row])).first()
    assert {name: decoded[name] for name in expected} == expected


def test_decodes_us_report_with_remarks(spark):
    assert_decoded(
        spark,
        "SPECI COR KATL 281153Z AUTO 27015G28KT 240V300 1 1/2SM R09L/2000V4000FT +TSRAGR VCFG FEW004 BKN008CB "
        "M01/M03 A2992 RMK AO2 PK WND 28045/1135 SLP132 P0012 T10061028 OVC001 $",
        station="KATL",
        is_corrected=True,
        is_automated=True,
        report_day=28,
        report_minute=53,
        wind_dir="270",
        wind_speed_knots=15,
        wind_gust_knots=28,
        wind_varies_to=300,
        visibility_miles=1.5,
        runway_visual_ranges=[("09L", 2000, 4000, "FT")],
        phenomena=[
            ("+TSRAGR", "heavy", "TS", ["RA", "GR"]),
            ("VCFG", "vicinity", None, ["FG"]),
        ],
        cloud_layers=[("FEW", 400, None), ("BKN", 800, "CB")],
        ceiling_ft=800,
        flight_category="IFR",
        temp_c=-0.6,
        dewpoint_c=-2.8,
        altimeter_hpa=1013.2,
        sea_level_pressure_hpa=1013.2,
        peak_wind_knots=45,
        hourly_precipitation_in=0.12,
        needs_maintenance=True,
        unread_groups=[],
    )


def test_decodes_metric_report_and_separates_trend_from_current_conditions(spark):
    assert_decoded(
        spark,
        "XAAA 281200Z VRB02MPS CAVOK 21/ Q1009 WHAT? TEMPO 0400 FG VV001",
        wind_dir="VRB",
        wind_speed_knots=4,
        visibility_miles=6.21,
        is_sky_clear=True,
        phenomena=[],
        flight_category="VFR",
        temp_c=21.0,
        dewpoint_c=None,
        altimeter_hpa=1009.0,
        trend="TEMPO 0400 FG VV001",
        unread_groups=["WHAT?"],
    )


def test_raw_text_fills_only_missing_feed_fields(spark):
    assert_decoded(
        spark,
        "KATL 281153Z 09010KT M1/4SM 05/04 RMK " + "PLAIN WORDS " * 500 + "SLP987",
        feed={
            "temp": 5.3,
            "wdir": "None",
            "wspd": 11.0,
            "visib": "0.25",
            "fltcat": " lifr",
        },
        temp_c=5.3,
        wind_dir="90",
        flight_category="LIFR",
        sea_level_pressure_hpa=998.7,
        repaired_fields=["dewpoint_c", "wind_dir", "sea_level_pressure_hpa"],
    )


def test_preserves_row_when_raw_text_is_null(spark):
    assert_decoded(
        spark,
        None,
        feed={"temp": 5.3},
        temp_c=5.3,
        flight_category=None,
        repaired_fields=[],
    )


def test_decodes_lowercase_report_with_extra_spaces_and_failed_sensors(spark):
    assert_decoded(
        spark,
        "metar  katl  281153z  /////kt  1  1/2sm  ovc004  a////  rmk  pk  wnd  28045/35",
        station="KATL",
        wind_speed_knots=None,
        visibility_miles=1.5,
        ceiling_ft=400,
        altimeter_hpa=None,
        peak_wind_knots=45,
        has_failed_sensor=True,
        unread_groups=[],
    )
