"""Tests for payload parsing. All response bodies are synthetic, and many are intentionally malformed."""

import json
import os
import shutil
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skyledger.sources import payloads
from skyledger.sources.feeds import FEEDS, FLIGHTS, PAYLOAD_SCHEMA, POSITIONS, WEATHER
from tests.support.rows import (
    DAY,
    epoch,
    make_df,
    make_payload,
    make_response,
    run,
    values,
)


def parse_bodies(spark, feed, bodies):
    return payloads.parse(
        make_df(
            spark, PAYLOAD_SCHEMA, [make_payload(*args) for args in enumerate(bodies)]
        ),
        feed,
    )


def collect_outcomes(spark, feed, bodies) -> dict:
    return dict(parse_bodies(spark, feed, bodies).select("body", "outcome").collect())


def parse_records(spark, feed, *bodies):
    return payloads.explode_records(parse_bodies(spark, feed, bodies), feed)


def test_schedule_outcome_depends_on_entire_body(spark):
    expected = {
        '{"response": [{}]}': "ok",
        '\n{\n "response": [\n  {"status": "error"}\n ]\n}\n': "ok",
        '{"response": [7, null, "x", [], {}]}': "ok",
        '{"request": {"error": 1}, "response": [{}]}': "ok",
        '{"response": [{}], "error": null}': "api_error",
        '{"response": 7, "error": "limit"}': "api_error",
        '{"response": []}': "empty",
        '{"response": null}': "empty",
        '{"response": {"flight_iata": "X1"}}': "empty",
        '{"response": [7, "{}"]}': "empty",
        "{}": "empty",
        '{"response": [{}]': "malformed",
        '{"response": [{}]} trailing': "malformed",
        '{"response": [{}]}, {"response": [{}]}': "malformed",
        "{'response': [{}]}": "malformed",
        '{"response": [{"duration": NaN}]}': "malformed",
        '[{"response": [{}]}]': "malformed",
        "<html>busy</html>": "malformed",
        "null": "malformed",
        '""': "malformed",
        "": "malformed",
        None: "malformed",
    }
    assert collect_outcomes(spark, FLIGHTS, expected) == expected


def test_weather_expects_array_and_positions_expect_nested_arrays_in_object(spark):
    weather = {
        "[{}]": "ok",
        "[]": "empty",
        "[[{}]]": "empty",
        '{"error": "down"}': "malformed",
    }
    states = {
        '{"states": [[]]}': "ok",
        '{"states": [{}, 1]}': "empty",
        '{"error": 1}': "empty",
        "[[]]": "malformed",
    }
    assert collect_outcomes(spark, WEATHER, weather) == weather
    assert collect_outcomes(spark, POSITIONS, states) == states


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_rejects_json_injection_that_closes_wrapper(spark, feed):
    body = json.dumps(make_response(feed, [{"flight_iata": "B"}]))
    suffixes = [
        '],"x":[1',
        f'],"bodies":[{body}',
        f',{body}],"x":[1',
        f",{body}]}}",
        '],"sealed":true}',
        "]}",
        ',"x":1',
    ]
    assert set(
        collect_outcomes(spark, feed, [body + suffix for suffix in suffixes]).values()
    ) == {"malformed"}


def reference_outcome(feed, body: str) -> tuple[str, int | None]:
    try:
        document = json.loads(body)
    except ValueError:
        return "malformed", None
    if not isinstance(document, dict if feed.list_key else list):
        return "malformed", None
    if feed.error_key and feed.error_key in document:
        return "api_error", None
    elements = document.get(feed.list_key) if feed.list_key else document
    record_type = list if feed.positional else dict
    count = (
        sum(isinstance(element, record_type) for element in elements)
        if isinstance(elements, list)
        else 0
    )
    return ("ok", count) if count else ("empty", None)


@pytest.mark.parametrize(
    "feed, body",
    [
        (
            FLIGHTS,
            '{"errors":{"a":1},"response":[{"live":{"a":"\\""},"dep_time_ts":15},{"duration":1.5},[{}]],"b":2}',
        ),
        (
            WEATHER,
            '[{"visib":1.50,"obsTime":15,"clouds":[{"cover":"OVC","base":100}]},{"wdir":-10,"clouds":[]}]',
        ),
        (POSITIONS, '{"time":10,"states":[["ab",null,1.5,[1,2],true],[],["cd"]]}'),
    ],
    ids=["flights", "weather", "positions"],
)
def test_outcomes_match_python_json_for_truncations_and_single_character_edits(
    spark, feed, body
):
    splits = [(body[:offset], body[offset:]) for offset in range(len(body) + 1)]
    mutations = {
        part for head, tail in splits for part in (head, tail, head + tail[1:])
    }
    mutations |= {
        head + char + tail[skip:]
        for head, tail in splits
        for char in '{}[],:"0.e\\ \n'
        for skip in (0, 1)
    }
    rows = (
        parse_bodies(spark, feed, mutations)
        .select("body", "outcome", F.array_size("records"))
        .collect()
    )
    assert [row for row in rows if row[1:] != reference_outcome(feed, row.body)] == []


def test_http_error_takes_precedence_over_valid_body(spark):
    rows = [
        make_payload(payload_id, [{}], status=status)
        for payload_id, status in enumerate([199, 200, 299, 300, None])
    ]
    actual = values(
        payloads.parse(make_df(spark, PAYLOAD_SCHEMA, rows), WEATHER),
        "http_status",
        "outcome",
    )
    assert actual == [
        (199, "http_error"),
        (200, "ok"),
        (299, "ok"),
        (300, "http_error"),
        (None, "http_error"),
    ]


def test_schedule_type_mismatch_affects_only_its_own_column(spark):
    records = [
        {
            "flight_iata": "X1",
            "flight_number": 12,
            "duration": "95.5",
            "dep_time_ts": 5,
            "live": {"alt": [1]},
        },
        {
            "flight_iata": "X2",
            "flight_number": True,
            "duration": "n/a",
            "dep_time_ts": "soon",
            "unknown": 1,
        },
        {
            "dep_time_ts": {"at": 5},
            "duration": [95],
            "flight_iata": "X3",
            "live": "None",
        },
        {"flight_iata": "X4", "duration": 95, "dep_time_ts": 5.5},
    ]
    df = parse_records(spark, FLIGHTS, {"response": records})
    assert values(df, "flight_iata", "flight_number", "duration", "dep_time_ts") == [
        ("X1", "12", 95.5, 5),
        ("X2", "true", None, None),
        ("X3", None, None, None),
        ("X4", None, 95.0, None),
    ]
    live_by_flight = dict(values(df, "flight_iata", "live"))
    assert (json.loads(live_by_flight["X1"]), live_by_flight["X3"]) == (
        {"alt": [1]},
        "None",
    )
    assert set(values(df, "_fetched_at", "_source", "date")) == {
        (run(), FLIGHTS.source, DAY)
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_field_value_does_not_affect_other_fields_or_next_record(spark, feed):
    samples = {
        "string": "x",
        "double": 1.5,
        "long": 7,
        "integer": 7,
        "boolean": True,
        "array": [],
    }
    baseline = {field.name: samples[field.dataType.typeName()] for field in feed.record}
    nested = [
        {},
        {"base": {"a": [1]}},
        [1, "x"],
        [[{}]],
        [{"base": [1], "cover": {}}, {"base": "x"}],
        [None, {}],
    ]
    mutations = [
        (name, value)
        for name in baseline
        for value in [None, "", "x", -1, 2.5, 10**30, False, *nested]
    ]
    bodies = [
        make_response(feed, [baseline | {name: value}, baseline])
        for name, value in mutations
    ]
    changed_fields = defaultdict(list)
    for row in payloads.explode_records(
        parse_bodies(spark, feed, bodies), feed, "payload_id"
    ).collect():
        changed_fields[row.payload_id].append(
            {name for name in baseline if row[name] != baseline[name]}
        )
    for payload_id, (name, value) in enumerate(mutations):
        assert changed_fields[payload_id] in ([{name}, set()], [set(), set()]), (
            name,
            value,
        )


def test_preserves_numeric_literals_in_schedule_string_columns(spark):
    numbers = [
        "12.50",
        "12345678.0",
        "1e2",
        "-0",
        "-0.0E+0",
        "123456789012345678901234567890",
    ]
    live = r'{"at":1709121600.5,"path":[1.10,{"z":-0}],"note":"1.10 \\\\\" 2.50"}'
    records = [
        f'{{"dep_time_ts": -0, "delayed" : {number}, "duration": {number}, "status": "{number}", "live": {live}}}'
        for number in numbers
    ]
    # The trailing non-object element makes the second body's array mixed-type.
    bodies = [
        f'{{"response": [{", ".join(records)}{suffix}]}}' for suffix in ("", ", 1.5")
    ]
    actual = values(
        parse_records(spark, FLIGHTS, *bodies),
        "delayed",
        "duration",
        "status",
        "live",
        "dep_time_ts",
    )
    assert actual == sorted(
        (number, float(number), number, live, 0) for number in numbers * 2
    )


def test_preserves_numeric_literal_at_end_of_large_body(spark):
    padding = json.dumps({"codes": ['"\\', 1] * 200_000, "note": "\n" * 500_000})
    body = f'{{"request": {padding}, "response": [{{"delayed": 12.50}}]}}'
    assert values(parse_records(spark, FLIGHTS, body), "delayed") == [("12.50",)]


def test_preserves_numeric_literals_in_weather_string_columns(spark):
    body = """[{"icaoId": "KATL", "wdir": 270, "visib": 2.50, "clouds": [{"cover": "FEW"}, {"base": 900}]},
               {"icaoId": "KORD", "wdir": "VRB", "visib": "10+", "clouds": []}, {"icaoid": "KJFK"}]"""
    assert values(
        parse_records(spark, WEATHER, body), "icaoid", "wdir", "visib", "clouds"
    ) == [
        ("KATL", "270", "2.50", [("FEW", None), (None, 900)]),
        ("KORD", "VRB", "10+", []),
        (None, None, None, None),
    ]


def test_parses_state_vectors_with_missing_extra_or_mistyped_fields(spark):
    valid = [
        "AB12cd",
        "XQN1  ",
        "Åland",
        1,
        2,
        -84,
        33.5,
        900.0,
        False,
        80,
        90,
        0,
        [3, 1],
        950,
        "0700",
        True,
        2,
    ]
    mistyped = [
        "bad",
        None,
        None,
        "soon",
        2.5,
        "west",
        [33],
        {},
        "yes",
        80,
        90,
        0,
        "none",
        950,
        7700,
        1,
        2**40,
    ]
    df = parse_records(
        spark, POSITIONS, {"states": [[*valid, "extra"], mistyped, ["short", "XQN2"]]}
    )
    assert values(df, *POSITIONS.record.names) == [
        tuple(valid),
        ("bad", *[None] * 8, 80, 90, 0, None, 950, "7700", None, None),
        ("short", "XQN2", *[None] * 15),
    ]


def test_response_files_use_modification_time_as_fetched_at(spark, tmp_path):
    file = tmp_path / "answer.json"
    file.write_text(json.dumps([{"icaoId": "KATL"}, {"icaoId": "KORD"}], indent=2))
    os.utime(file, (epoch(5), epoch(5)))
    df = payloads.explode_records(
        payloads.parse(payloads.read_response_files(spark, str(tmp_path)), WEATHER),
        WEATHER,
    )
    assert values(df, "icaoid", "_fetched_at") == [("KATL", run(5)), ("KORD", run(5))]


def test_payload_ids_are_stable_when_response_directory_is_copied(spark, tmp_path):
    for day in ("monday", "tuesday"):
        (tmp_path / "saved" / day).mkdir(parents=True)
        (tmp_path / "saved" / day / "answer.json").write_text("[]")
    copy_dir = shutil.copytree(tmp_path / "saved", tmp_path / "new place" / "copy")
    original, copied = (
        values(payloads.read_response_files(spark, str(path)))
        for path in (tmp_path / "saved", copy_dir)
    )
    assert original == copied and len({row[0] for row in original}) == 2
