import zipfile

from pyspark import SparkFiles

from skyledger.runtime.shipping import ship_package


def test_package_is_distributed_to_executors_only_once(spark):
    for _ in range(2):
        ship_package(spark)
    [archive_name] = [
        file.rpartition("/")[2]
        for file in spark.sparkContext.listFiles
        if "/skyledger-" in file
    ]
    with zipfile.ZipFile(SparkFiles.get(archive_name)) as archive:
        assert "skyledger/runtime/shipping.py" in archive.namelist()
