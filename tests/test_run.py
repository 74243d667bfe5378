import os

from shapemeter import run


def test_runner_writes_a_job_result(spark, data_root, scratch):
    out = os.path.join(scratch, "by_type")
    run.main(["area_by_type", f"{data_root}/sf0.001", out])
    written = spark.read.parquet(out)
    assert set(written.columns) >= {"kind", "rows", "total_area"}
    assert written.count() > 0
