"""Ride messages: encode/decode round trip, corrupt values, duplicates, lateness."""

from datetime import timedelta

from metrogrid.operators.cleansing import ride_cleansing
from metrogrid.schemas import RIDE_COLUMNS, TOPIC_MESSAGE
from metrogrid.sources.messages import (corrupt_ride_messages, decode_ride_messages,
                                        dedupe_ride_messages, late_ride_messages)

from helpers import T0, ride, rides_df


def as_topic(spark, kv, start=T0, step=timedelta(seconds=1)):
    rows = [(k, v, "rides-clean", 0, i, start + i * step, 1) for i, (k, v) in enumerate(kv)]
    return spark.createDataFrame(rows, TOPIC_MESSAGE)


def test_round_trip_keeps_rows_exactly(spark):
    rows = [ride(1, 0, True, passengers=None), ride(1, 30, False, distance=2.7182818284590455),
            ride(2, 5, True, start=(-74.3, 40.45), end=(-73.7, 40.95)),
            ride(3, 6, False, distance=-0.1)]
    msgs = ride_cleansing(rides_df(spark, rows)).collect()
    assert [m.key for m in msgs] == [b"1", b"1", b"2", b"3"]
    decoded = decode_ride_messages(as_topic(spark, [(m.key, m.value) for m in msgs]))
    back = sorted(tuple(r) for r in decoded.select(*RIDE_COLUMNS).collect())
    assert back == sorted(rows)


def test_out_of_box_rows_are_not_published(spark):
    rows = [ride(1, 0, True, start=(0.0, 0.0)), ride(2, 0, True, end=(-75.0, 40.5)),
            ride(3, 0, True, end=(float("nan"), 40.5)), ride(4, 0, True, end=(None, 40.5))]
    assert ride_cleansing(rides_df(spark, rows)).count() == 0


def test_corrupt_and_mistyped_values(spark):
    # Made-up message values for the test: good, mistyped, malformed, tombstone.
    kv = [(b"1", b' {"ride_id": 1, "ts": "2026-03-02T08:00:00.000Z", "is_start": true} \n'),
          (b"2", b'{"ride_id": "2", "ts": "2026-03-02 08:00:00", "is_start": "true", "start_lon": 1}'),
          (b"3", b"{oops"), (b"4", b'{"ride_id": 4, "ts": "2026-03-02T08:0'), (b"5", None),
          (None, b"[1, 2]")]
    topic = as_topic(spark, kv)
    decoded = {r.offset: r for r in decode_ride_messages(topic).collect()}
    assert set(decoded) == {0, 1}
    assert decoded[0].ride_id == 1 and decoded[0].is_start is True and decoded[0].ts == T0
    assert decoded[1].ride_id is None and decoded[1].ts is None and decoded[1].is_start is None
    assert decoded[1].start_lon == 1.0 and decoded[1].key == "2"
    corrupt = sorted((r.offset, r.reason) for r in corrupt_ride_messages(topic).collect())
    assert corrupt == [(2, "malformed"), (3, "malformed"), (4, "tombstone"), (5, "malformed")]


def test_dedupe_keeps_first_arrival(spark):
    kv = [(b"1", b"a"), (b"1", b"a"), (b"1", b"a "), (None, None), (None, None), (b"2", b"a")]
    topic = as_topic(spark, kv)
    got = sorted(r.offset for r in dedupe_ride_messages(topic).collect())
    assert got == [0, 2, 3, 5]
    again = dedupe_ride_messages(dedupe_ride_messages(topic))
    assert sorted(r.offset for r in again.collect()) == got


def test_late_messages(spark):
    def body(minute):
        ts = (T0 + timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
        return b'{"ride_id": 1, "ts": "' + ts.encode() + b'", "is_start": true}'
    kv = [(b"1", body(m)) for m in (0, 30, 25, 19, 40, 29, 29.5)]
    got = sorted((r.offset, r.lateness_ms) for r in late_ride_messages(as_topic(spark, kv)).collect())
    assert got == [(3, 11 * 60_000), (5, 11 * 60_000), (6, int(10.5 * 60_000))]


def test_only_single_strict_objects_are_decoded(spark):
    # Deliberately broken message values, made up for the test.
    from datetime import datetime

    from metrogrid.schemas import TOPIC_MESSAGE
    from metrogrid.sources.messages import corrupt_ride_messages, decode_ride_messages

    values = ['{"ride_id":1}', '{"ride_id":1}{"ride_id":2}', '{"ride_id":1} x}', "{'ride_id': 1}",
              '{"ride_id":1},{"ride_id":2}', ' {"ride_id": 7, "start_lon": "NaN", "end_lon": "Infinity"}\n']
    rows = [dict(key=None, value=bytearray(v.encode()), topic="t", partition=0, offset=i,
                 timestamp=datetime(2026, 3, 2), timestamp_type=1) for i, v in enumerate(values)]
    messages = spark.createDataFrame([tuple(r[c] for c in TOPIC_MESSAGE.fieldNames()) for r in rows], TOPIC_MESSAGE)
    decoded = {r.offset: r for r in decode_ride_messages(messages).collect()}
    assert sorted(decoded) == [0, 5]
    assert decoded[5].ride_id == 7 and decoded[5].start_lon is None and decoded[5].end_lon is None
    assert sorted(r.offset for r in corrupt_ride_messages(messages).collect()) == [1, 2, 3, 4]
