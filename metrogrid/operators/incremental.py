"""Trip pairing in steps: settle what is final, carry the rest as state.

A step takes the state carried from the previous step and the new events,
and a horizon: every event at or before the horizon is assumed known. It
emits the trips whose END is at or before the horizon and carries forward

* the events after the horizon, which later events may still reorder, and
* per ride, its last event at or before the horizon when that is a START
  (a START that may still be paired, possibly with a carried later event).

Without a horizon the step settles everything: it emits every trip and carries
only the STARTs that end their ride's sequence. Daily loads use that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.events import ride_fields_of_ord, ride_ord
from metrogrid.operators.sequence import DEFAULT_CHUNK_US, with_neighbors


def pairing_step(rows: DataFrame, horizon_us: int | None, order: Sequence[Column],
                 time_col: str, columns: Sequence[str],
                 chunk_us: int = DEFAULT_CHUNK_US,
                 event_time: bool = True) -> tuple[DataFrame, DataFrame]:
    """Return (trips, carried rows) for carried state plus new rows in `rows`.

    `order` orders one ride's events; `time_col` is the timestamp the order
    starts with and the horizon applies to. Trips have ride_id, start_ts,
    end_ts and travel_distance; carried rows keep `columns`.
    """
    t_us = F.unix_micros(F.col(time_col))
    # In event-time order a neighbour's kind and time follow from its order
    # value, so chunk edges can be aggregated.
    marked = with_neighbors(
        rows, ["ride_id"], order, t_us,
        {"is_start": F.col("is_start"), "ts": F.col("ts"), "t_us": t_us},
        prev=True, next=True, chunk_us=chunk_us,
        edge_ord=ride_ord() if event_time else None,
        payload_of=ride_fields_of_ord if event_time else None)
    settled = F.lit(True) if horizon_us is None else t_us <= F.lit(horizon_us)
    next_unsettled = (F.col("next").isNull() if horizon_us is None
                      else F.col("next").isNull() | (F.col("next.t_us") > F.lit(horizon_us)))
    trips = (marked.where(settled & ~F.col("is_start") & F.col("prev.is_start"))
                   .select("ride_id", F.col("prev.ts").alias("start_ts"),
                           F.col("ts").alias("end_ts"), "travel_distance"))
    carried = marked.where(~settled | (F.col("is_start") & next_unsettled)).select(*columns)
    return trips, carried
