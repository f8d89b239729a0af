"""Physical plan properties: the flagship stays in the JVM, points are not
shuffled for the country join, top-K is limited before the shuffle, and
Parquet scans read only the columns they need."""

from geotally.operators.geo import assign_country
from geotally.plans import tag_reports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark):
    plan = _plan(tag_reports.top_tags_by_country(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<user_tags:string,longitude:string,latitude:string>" in plan


def test_points_are_not_shuffled_for_countries(spark):
    d = data_dir("sf0.01")
    pts = spark.range(0, 100000, 1, 8).selectExpr("id", "cast(id % 170 - 85 as double) as latitude",
                                                  "cast(id % 350 - 175 as double) as longitude")
    boxes = spark.read.parquet(f"{d}/country_boxes.parquet")
    plan = _plan(assign_country(pts, boxes))
    # the only exchanges build the small cell index; none carries the points
    lines = [line for line in plan.splitlines() if "Exchange" in line]
    assert all("BroadcastExchange" in line or "cell_lat" in line or "country_id" in line
               for line in lines), lines
    assert "BroadcastHashJoin" in plan
