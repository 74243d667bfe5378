"""Physical plans: scoring stays in the JVM, scans read only needed columns."""
from shapemeter.plans import records as jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_total_area_is_one_scan_and_one_exchange(spark, data_root):
    text = plan(jobs.total_area(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "ExistingRDD" not in text
    # Only the final single-partition exchange of the partial sums.
    exchanges = [line for line in text.split("\n") if "Exchange" in line]
    assert len(exchanges) <= 1
    assert "diameter" not in text.split("ReadSchema")[1].split("\n")[0]


def test_status_filter_stays_above_the_number_binding(spark, data_root):
    df = jobs.area_histogram(spark, f"{data_root}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in text.split("\n") if "Filter" in line and "missing_type" in line]
    assert filters and all("translate" not in line for line in filters)


def test_review_sample_limits_before_the_shuffle(spark, data_root):
    text = plan(jobs.review_sample_by_status(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text
