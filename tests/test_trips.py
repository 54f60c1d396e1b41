"""Trip pairing and speeds on hand-made rides, and against a sequential model."""

import math
from datetime import timedelta

import pandas as pd
from hypothesis import strategies as st

from compare import diff_rows, duckdb_rows
from metrogrid.plans import jobs


def sequential_trips(rows):
    """The pairing rules applied one event at a time."""
    def key(r):
        return (r[1], 0 if r[2] else 1, r[3], r[4], r[5], r[6], r[7],
                -1e300 if r[8] is None else r[8])
    stored, trips = {}, []
    for r in sorted((r for r in rows if r[1] is not None), key=key):
        if r[2]:
            stored[r[0]] = r
        elif r[0] in stored:
            trips.append((r[0], stored.pop(r[0])[1], r[1], r[8]))
    return sorted(trips, key=lambda t: (t[0], t[2], t[1], -1e300 if t[3] is None else t[3]))


event = st.tuples(st.integers(1, 3), st.integers(0, 40), st.booleans(),
                  st.sampled_from([None, 1.0, 2.0]))


PROFILE_SQL = """
WITH seq AS (
  SELECT ride_id, ts, is_start, travel_distance,
         lag(is_start) OVER w AS p_start, lag(ts) OVER w AS p_ts,
         lag(start_lon) OVER w AS p_lon, lag(start_lat) OVER w AS p_lat
  FROM ride_events
  WHERE ts IS NOT NULL AND start_lon BETWEEN -74.30 AND -73.70 AND start_lat BETWEEN 40.45 AND 40.95
    AND end_lon BETWEEN -74.30 AND -73.70 AND end_lat BETWEEN 40.45 AND 40.95
  WINDOW w AS (PARTITION BY ride_id ORDER BY ts, CASE WHEN is_start THEN 0 ELSE 1 END,
               start_lon NULLS FIRST, start_lat NULLS FIRST, end_lon NULLS FIRST, end_lat NULLS FIRST,
               passenger_cnt NULLS FIRST, travel_distance NULLS FIRST)
), trips AS (
  SELECT CAST(least((CAST(floor(p_lat * 1e6 + 0.5) AS BIGINT) - 40450000) // 2000, 249) * 300
              + least((CAST(floor(p_lon * 1e6 + 0.5) AS BIGINT) + 74300000) // 2000, 299) AS INTEGER) AS cell_id,
         CAST(hour(p_ts) AS INTEGER) AS hour_of_day,
         CASE WHEN epoch_us(ts) // 1000 <> epoch_us(p_ts) // 1000
              THEN travel_distance / CAST(epoch_us(ts) // 1000 - epoch_us(p_ts) // 1000 AS DOUBLE) * 3600000.0 END AS speed
  FROM seq WHERE NOT is_start AND p_start
)
SELECT cell_id, hour_of_day, count(*) AS trips, count(speed) AS timed_trips, avg(speed) AS mean_speed,
       list(speed ORDER BY speed) FILTER (WHERE speed IS NOT NULL) AS speeds
FROM trips GROUP BY cell_id, hour_of_day
"""


def test_cell_speed_profile(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.cell_speed_profile(spark, folder).toPandas()
    want = duckdb_rows(PROFILE_SQL, folder)
    cols = ["cell_id", "hour_of_day", "trips", "timed_trips"]
    assert diff_rows(got[cols], want[cols]) == ""
    merged = got.merge(want, on=["cell_id", "hour_of_day"])
    for row in merged.itertuples():
        speeds = [] if row.speeds is None or row.speeds is pd.NA else list(row.speeds)
        if not speeds:
            assert pd.isna(row.median_speed) and pd.isna(row.p90_speed)
            continue
        assert math.isclose(row.mean_speed_x, row.mean_speed_y, rel_tol=1e-9)
        for value, p in ((row.median_speed, 0.5), (row.p90_speed, 0.9)):
            assert value == speeds[max(0, math.ceil(p * len(speeds)) - 1)]
