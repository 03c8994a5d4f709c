"""Test that an interrupted pipeline resumes after its last completed stage, using stubs that record their calls."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_rerun_skips_completed_stages_unless_inputs_change(
    spark, tmp_path, monkeypatch
):
    for table in ("documents", "labels"):
        spark.range(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    stage_exprs = {
        "double": F.col("id") * 2,
        "raise": F.raise_error("stopped").cast("bigint"),
    }
    calls = []

    def make_stub_stage(name: str):
        def run_stage(spark, docs, sf_dir):
            calls.append(name)
            return docs.withColumn("id", stage_exprs[name])

        return name, run_stage

    def run_pipeline() -> list[int]:
        calls.clear()
        return sorted(
            row.id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), str(tmp_path / "work")
            ).collect()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_exprs))
    )
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    stage_exprs["raise"] = F.col("id") + 1
    assert (run_pipeline(), calls) == ([1, 3, 5], ["raise"])
    assert (run_pipeline(), calls) == ([1, 3, 5], [])

    spark.range(3, 4).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    assert (run_pipeline(), calls) == ([1, 3, 5, 7], ["double", "raise"])
