"""Physical plans of the batch jobs stay scalable."""

import contextlib
import io
import os

import pytest

from metrogrid.plans import jobs

BATCH_JOBS = [
    "parse_ride_lines", "rejected_ride_lines", "decode_ride_messages", "corrupt_ride_messages",
    "dedupe_ride_messages", "late_ride_messages", "ride_events_quarantine",
    "accident_events_quarantine", "ride_cleansing", "ride_cleansing_from_lines",
    "average_ride_speed", "popular_places", "sliding_cell_counts", "pair_trips", "trip_speeds",
    "clean_trip_speeds", "unpaired_ride_events", "ride_route_cells", "accident_intervals",
    "alerts_on_ride_start", "alerts_on_accident_open", "accident_delays", "alerted_trip_speeds",
    "ride_event_quality_hourly", "cell_speed_profile",
]
# Per-row Python, all-pairs products and loops over a whole side.
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_all_pairs(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert not [op for op in FORBIDDEN if op in text]


@pytest.mark.parametrize("name", ["popular_places", "clean_trip_speeds", "ride_cleansing",
                                  "ride_route_cells"])
def test_area_filter_reaches_the_scan(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line and "start_lon" in line]
    assert pushed and "GreaterThanOrEqual(start_lon,-74.3)" in pushed[0]


def test_projection_is_pruned(spark, folder):
    text = plan_text(jobs.sliding_cell_counts(spark, folder))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and "passenger_cnt" not in schemas[0] and "travel_distance" not in schemas[0]


@pytest.mark.parametrize("name", ["alerts_on_ride_start", "alerts_on_accident_open", "accident_delays",
                                  "alerted_trip_speeds", "open_ride_backlog"])
def test_rides_are_not_shuffled_by_cell(spark, folder, name):
    # A ride has dozens of cells, so this would take many times the input on disk.
    text = plan_text(getattr(jobs, name)(spark, folder))
    assert "Scan parquet" in text and "Scan ExistingRDD" not in text
    assert not [line for line in text.splitlines() if "hashpartitioning(" in line and "cell_id" in line and "ride_id" in line]
