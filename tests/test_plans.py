"""Physical plans: pruned scans, no Python evaluation, and windows that never gather a whole table."""

from __future__ import annotations

import re

import pytest

from dockflow.plans import exports, files, fleet, loads, network, slices, trips
from tests.conftest import data_dir

# Jobs whose result is computed lazily (nothing is written when the plan is built).
READ_ONLY = [
    trips.station_flow_by_month, trips.station_flow_by_year_month, trips.departure_counts_by_month,
    trips.return_counts_by_month, trips.daily_averages_by_month, trips.daily_averages_by_year_month,
    trips.top_routes_by_month, trips.station_net_flow_daily, trips.hourly_departure_profile,
    trips.station_flow_by_city, trips.temperature_band_usage, trips.round_trip_share_by_month,
    trips.station_activity_span, trips.late_trip_rows, trips.station_pair_matrix, trips.hot_station_share,
    trips.monthly_trip_summary, trips.trips_unknown_stations, trips.station_name_variants,
    trips.duplicate_trip_rows, trips.parse_trip_records, trips.trip_time_consistency,
    trips.station_capacity_pressure, files.route_arrivals, files.pair_files, files.pair_files_substring,
    files.pending_files, files.pair_arrival_gaps, files.land_latest_objects, files.notification_status,
    files.notification_keys, files.handle_notifications, files.duplicate_notifications,
    files.queue_redelivery_report, loads.landed_data_rows, loads.count_file_drift, loads.kv_table_sizes,
    network.approx_distinct_stations_by_month, network.approx_duration_quantiles_by_month,
    network.sample_trips_by_month, network.approx_distinct_routes_daily, network.duration_distance_fit,
    network.trip_duration_anomalies, slices.pack_trip_items, slices.month_slice_scan,
]

# Jobs allowed a single-partition step that is not a global aggregate, and why: a running
# maximum over block maxima (one row per id block).
SINGLE_PARTITION_OK = {"late_trip_rows"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unbounded_single_partition(plan: str) -> list[str]:
    """Single-partition exchanges whose input is not a partial global aggregate.

    A global aggregate sends one bounded buffer per task to a single partition, which is fine
    at any scale; anything else gathered there grows with the data.
    """
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if not re.search(r"HashAggregate\(keys=\[\], functions=\[partial_", child):
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("job", READ_ONLY, ids=lambda j: j.__name__)
def test_plan_is_jvm_only_and_distributed(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert not re.search(r"EvalPython|InPandas|MapInArrow|PythonUDF", plan)
    if job.__name__ not in SINGLE_PARTITION_OK:
        assert _unbounded_single_partition(plan) == []


def test_flagship_reads_three_columns(spark):
    df = trips.station_flow_by_month(spark, data_dir("sf0.001"))
    text = _plan(df)
    schemas = re.findall(r"ReadSchema: (struct<[^]]*?>)", text)
    assert schemas == ["struct<departure:string,departure_name:string,return_name:string>"]


def test_late_rows_windows_are_partitioned_by_block(spark):
    plan = _plan(trips.late_trip_rows(spark, data_dir("sf0.001")))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\]", plan)
    assert any("block" in w for w in windows)


def _grouped_by(plan: str) -> list[str]:
    """What each aggregate of the plan groups by and computes, without column numbers."""
    return [re.sub(r"#\d+L?", "", a) for a in re.findall(r"Aggregate\((keys=\[.*)", plan)]


def test_substring_pairs_are_never_gathered_again(spark):
    groups = _grouped_by(_plan(files.pair_files_substring(spark, data_dir("sf0.001"))))
    assert groups and not any("data_event_id" in g and "count_key" in g for g in groups)


def test_stations_trips_are_counted_by_bare_ids(spark):
    groups = _grouped_by(_plan(trips.station_activity_span(spark, data_dir("sf0.001"))))
    by_id = [g for g in groups if re.match(r"keys=\[[^]]*\bid\b", g)]
    assert by_id and all("functions=[]" in g and "departure_at" not in g for g in by_id)


def test_copies_of_trips_in_use_are_found_by_parsed_times(spark):
    groups = _grouped_by(_plan(fleet.bikes_in_use(spark, data_dir("sf0.001"))))
    by_id = [g for g in groups if re.match(r"keys=\[[^]]*\bid\b", g)]
    assert by_id and not any(re.search(r"\b(departure|return_time)\b(?!_)", g.split("]")[0]) for g in by_id)
    assert not any(re.match(r"keys=\[(day, )?at\b", g) for g in groups)


def test_exported_trips_are_not_shuffled_as_bodies(spark, tmp_path):
    slices.land_months(spark.read.parquet(data_dir("sf0.001") + "/trip_records.parquet").limit(300), str(tmp_path))
    plan = _plan(exports.landing_items(spark, str(tmp_path)))
    groups = _grouped_by(plan)
    assert not any(re.match(r"keys=\[[^]]*\bbody\b", g) and "count_month" not in g for g in groups), groups
    assert "SortMergeJoin" not in plan
