"""Trip jobs against their DuckDB statements, on generated tables and on odd rows."""

import pytest

from dockflow.plans import trips as jobs
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (jobs.station_flow_by_month, jobs.STATION_FLOW_BY_MONTH_SQL),
    (jobs.station_flow_by_year_month, jobs.STATION_FLOW_BY_YEAR_MONTH_SQL),
    (jobs.departure_counts_by_month, jobs.DEPARTURE_COUNTS_BY_MONTH_SQL),
    (jobs.return_counts_by_month, jobs.RETURN_COUNTS_BY_MONTH_SQL),
    (jobs.daily_averages_by_month, jobs.DAILY_AVERAGES_BY_MONTH_SQL),
    (jobs.daily_averages_by_year_month, jobs.DAILY_AVERAGES_BY_YEAR_MONTH_SQL),
    (jobs.top_routes_by_month, jobs.TOP_ROUTES_BY_MONTH_SQL),
    (jobs.station_net_flow_daily, jobs.STATION_NET_FLOW_DAILY_SQL),
    (jobs.hourly_departure_profile, jobs.HOURLY_DEPARTURE_PROFILE_SQL),
    (jobs.station_flow_by_city, jobs.STATION_FLOW_BY_CITY_SQL),
    (jobs.temperature_band_usage, jobs.TEMPERATURE_BAND_USAGE_SQL),
    (jobs.round_trip_share_by_month, jobs.ROUND_TRIP_SHARE_BY_MONTH_SQL),
    (jobs.station_activity_span, jobs.STATION_ACTIVITY_SPAN_SQL),
    (jobs.late_trip_rows, jobs.LATE_TRIP_ROWS_SQL),
    (jobs.station_pair_matrix, jobs.STATION_PAIR_MATRIX_SQL),
    (jobs.hot_station_share, jobs.HOT_STATION_SHARE_SQL),
    (jobs.monthly_trip_summary, jobs.MONTHLY_TRIP_SUMMARY_SQL),
    (jobs.trips_unknown_stations, jobs.TRIPS_UNKNOWN_STATIONS_SQL),
    (jobs.station_name_variants, jobs.STATION_NAME_VARIANTS_SQL),
    (jobs.duplicate_trip_rows, jobs.DUPLICATE_TRIP_ROWS_SQL),
    (jobs.parse_trip_records, jobs.PARSE_TRIP_RECORDS_SQL),
    (jobs.trip_time_consistency, jobs.TRIP_TIME_CONSISTENCY_SQL),
    (jobs.station_capacity_pressure, jobs.STATION_CAPACITY_PRESSURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_trip_job_matches_sql(spark, duck, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(folder), sql)
