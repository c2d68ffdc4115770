"""Landing pages holds few of them in memory at a time."""

import os

from pyspark.sql import functions as F

from biblioforge.sources import landing


def test_pages_do_not_reach_a_worker_in_arrow_batches(spark, tmp_path, monkeypatch):
    def plan(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return written(df, purpose)

    plans, written = [], landing.written
    monkeypatch.setattr(landing, "written", plan)
    pages = spark.range(300).select(F.timestamp_seconds(F.lit(0)).alias("run_ts"), F.col("id").cast("int").alias("page_no"),
                                    F.lit('{"a": 1}').alias("body"))
    landed = landing.land_pages(pages, str(tmp_path / "raw"), str(tmp_path / "manifest"))
    assert landed.agg(F.count("*"), F.sum("bytes")).first()[:] == (300, 300 * 7)
    assert len(os.listdir(tmp_path / "raw")) >= 300
    # Arrow batches have up to 10,000 rows.
    assert "BatchEvalPython" in plans[0] and "MapInPandas" not in plans[0]
