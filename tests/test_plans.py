"""Physical plans: Python runs only where Spark has no native reader, and no job
pairs every row with every other (no cartesian or nested-loop joins)."""

import pytest

from riverbed.registry import JOBS

# Jobs that run streams or write files are checked by their own tests.
WRITING = {
    "bike_clean_trips", "sales_customer_export", "sales_warehouse_load", "message_decode_quarantine",
    "trips_publish_json", "names_figure_enrichment", "station_info_ingest", "station_status_ingest",
    "station_latest_status", "tick_events_ingest", "tick_minute_counts", "green_trip_events",
}
PYTHON_ALLOWED = {"name_meaning_extract"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", sorted(set(JOBS) - WRITING))
def test_plan_stays_in_the_jvm(spark, sf_dir, name):
    plan = JOBS[name](spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    if name not in PYTHON_ALLOWED:
        assert not any(node in plan for node in PYTHON_NODES), name
    assert not any(node in plan for node in PAIRING_NODES), name
