import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.queries import feeds, warehouse
from skyledger.sources import layouts
from skyledger.sources.drift import read_with_schema_drift
from skyledger.sources.feeds import WEATHER
from tests.support.compare import assert_same_rows
from tests.support.plans import scan_details
from tests.support.rows import DAY, day, run, values


def write(path: Path, **columns) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def test_merges_columns_by_name_and_widens_types(spark, tmp_path):
    write(
        tmp_path / "a [old].parquet",
        id=pa.array([1], pa.int32()),
        delay=[-12],
        number=[7],
        gone=[True],
    )
    write(tmp_path / "b new.parquet", number=["7A"], added=["x"], delay=[0.5], id=[2])
    df = read_with_schema_drift(spark, [str(tmp_path)])
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,delay:double,number:string,gone:boolean,added:string>"
    )
    assert values(df) == [(1, -12.0, "7", True, None), (2, 0.5, "7A", None, "x")]


def test_pushes_down_filters_and_prunes_columns_for_every_layout(spark, tmp_path):
    write(tmp_path / "a.parquet", code=["ATL"], delay=[1])
    write(tmp_path / "b.parquet", code=["ORD"], delay=["n/a"])
    df = (
        read_with_schema_drift(spark, [str(tmp_path)])
        .filter(F.col("code") == "ATL")
        .select("code")
    )
    assert scan_details(df, "PushedFilters").count("EqualTo(code,ATL)") == 2
    assert "delay" not in scan_details(df, "ReadSchema")


def test_reads_footers_of_many_files_in_spark_tasks(spark, tmp_path):
    for i in range(300):
        write(tmp_path / f"{i:03}.parquet", value=[i if i % 7 else str(i)])
    assert sorted(
        int(text)
        for (text,) in read_with_schema_drift(spark, [str(tmp_path)]).collect()
    ) == list(range(300))


def test_raw_store_reads_files_with_different_inferred_schemas(lake):
    table_dir = Path(lake.raw.table(WEATHER).path)
    write(
        table_dir / f"date={DAY}" / "first.parquet",
        icaoId=["KATL"],
        obsTime=[1709121600.0],
        wdir=[270],
        wxString=pa.nulls(1),
        clouds=[[{"base": 900.0, "cover": "OVC"}]],
    )
    write(
        table_dir / f"date={day(1)}" / "second.parquet",
        icaoId=["KORD"],
        obsTime=[1709208000],
        wdir=["VRB"],
        wxString=["-SN"],
        clouds=[[]],
    )
    df = lake.raw.read(WEATHER)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in WEATHER.raw_schema
    ]
    assert values(df, "icaoid", "obstime", "wdir", "wxstring", "clouds", "date") == [
        ("KATL", 1709121600, "270", None, [("OVC", 900)], DAY),
        ("KORD", 1709208000, "VRB", "-SN", [], day(1)),
    ]
    assert all(
        "second" in file for file in lake.raw.read(WEATHER, first=day(1)).inputFiles()
    )


def test_discovers_layouts_on_hadoop_only_filesystem(spark, configure, data_dir):
    configure(
        "fs.viewfs.mounttable.drift.link./tables", Path(data_dir).resolve().as_uri()
    )
    assert_same_rows(
        feeds.drift_union(spark, "viewfs://drift/tables"),
        feeds.drift_union(spark, data_dir),
    )


def test_unpartitioned_table_supports_mixed_and_newly_added_layouts(
    spark, data_dir, tmp_path
):
    table_dir = tmp_path / "raw_flights.parquet"
    write(
        table_dir / "first.parquet",
        flight_iata=["MADE UP"],
        flight_number=[0.5],
        _fetched_at=[run()],
    )
    assert values(warehouse.stg_flights(spark, str(tmp_path)), "flight_number") == [
        ("0.5",)
    ]
    for name in ("raw_flights", "raw_flights_early"):
        shutil.copy(f"{data_dir}/{name}.parquet", table_dir)
    flights = (
        feeds.drift_union(spark, data_dir)
        .select("flight_iata", "dep_time_utc")
        .dropna(subset="flight_iata")
    )
    assert (
        warehouse.stg_flights(spark, str(tmp_path)).count()
        == flights.distinct().count() + 1
    )


def test_rediscovers_layouts_only_for_changed_partitions(lake, monkeypatch):
    table = lake.raw.table(WEATHER)
    scanned_paths = []
    find_layouts = layouts.find_layouts
    for i, (date, direction) in enumerate([(DAY, 270), (DAY, "VRB"), (day(1), 90)]):
        write(Path(table.day_path(date)) / f"{i}.parquet", wdir=[direction])
    lake.raw.read(WEATHER)
    monkeypatch.setattr(
        layouts,
        "find_layouts",
        lambda *args: scanned_paths.extend(args[1]) or find_layouts(*args),
    )
    assert lake.raw.read(WEATHER).count() == 3 and scanned_paths == []
    write(Path(table.day_path(day(1))) / "late.parquet", wdir=[10])
    assert values(lake.raw.read(WEATHER), "wdir") == [
        ("10",),
        ("270",),
        ("90",),
        ("VRB",),
    ]
    assert scanned_paths == [table.day_path(day(1))]


def test_corrupt_file_raises_even_with_ignore_corrupt_files_enabled(
    spark, configure, tmp_path
):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    write(tmp_path / "good.parquet", value=[1])
    # This file is intentionally corrupt.
    (tmp_path / "broken.parquet").write_text("no Parquet at all")
    with pytest.raises(Exception, match="broken.parquet"):
        read_with_schema_drift(spark, [str(tmp_path)])
