import pytest
from pyspark.sql import functions as F

from skyledger.storage.folders import (
    IncompleteFolderError,
    BlueGreenFolder,
    read_folder,
    replace_folder,
)
from tests.support.rows import values


def failing_rows(spark):
    return spark.range(1).select(F.raise_error("lost input").cast("bigint").alias("id"))


def test_read_folder_raises_after_failed_write(spark, tmp_path):
    path = str(tmp_path / "mart")
    assert (
        values(replace_folder(spark.range(2), path))
        == values(read_folder(spark, path))
        == [(0,), (1,)]
    )
    with pytest.raises(Exception, match="lost input"):
        replace_folder(failing_rows(spark), path)
    with pytest.raises(IncompleteFolderError):
        read_folder(spark, path)


def test_blue_green_folder_serves_current_version_until_next_is_committed(
    spark, tmp_path
):
    folder = BlueGreenFolder(spark, str(tmp_path / "board"))
    schema = spark.range(0).schema
    assert values(folder.read(schema)) == []
    for version in range(3):
        folder.replace(spark.range(version, version + 1))
        assert values(folder.read(schema)) == [(version,)]
    with pytest.raises(Exception, match="lost input"):
        folder.replace(failing_rows(spark))
    snapshot_df = folder.read(schema)
    folder.replace(spark.range(9, 10))
    assert (values(snapshot_df), values(folder.read(schema))) == ([(2,)], [(9,)])
