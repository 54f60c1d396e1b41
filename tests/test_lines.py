"""Raw ride-file lines: accepted events and quarantined lines with reasons."""

import os

import pytest
from pyspark.sql import functions as F

from metrogrid.plans import jobs
from metrogrid.schemas import RIDE_LINE
from metrogrid.sources.lines import parse_ride_lines, read_ride_files, rejected_ride_lines

from helpers import T0

# Made-up ride-file lines for the test, one per rule.
LINES = [
    "ride_id,time,kind,start_lon,start_lat,end_lon,end_lat,passenger_cnt,travel_distance",
    "1,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,1,",
    " 2 , 2026-03-02 08:00:00 ,end, -73.99 ,40.75,-73.97,40.76,\t1 ,1.50\r",
    "3,2026-03-02 08:00:00,start,,,,,,",
    "+4,2026-03-02 08:00:00,END,-73.99,40.75,-73.97,40.76,32767,-2",
    "",
    " \t ",
    "5,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,1",
    "6,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,1,,",
    "7,2026-02-31 08:00:00,START,-73.99,40.75,-73.97,40.76,1,",
    "8,1772438400000,START,-73.99,40.75,-73.97,40.76,1,",
    "9,2026-03-02 08:00:00,PAUSE,-73.99,40.75,-73.97,40.76,1,",
    "R10,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,1,",
    "11,2026-03-02 08:00:00,START,n/a,40.75,-73.97,40.76,1,",
    "12,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,40000,",
    "99999999999999999999,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,1,",
    " ride_id ,x",
    "1,2026-03-02 08:00:00,START,-73.99,40.75,-73.97,40.76,1,",
]


def lines_df(spark):
    return spark.createDataFrame([("f.csv", i + 1, l) for i, l in enumerate(LINES)], RIDE_LINE)


def test_accepted_lines(spark):
    got = {r.line_no: r for r in parse_ride_lines(lines_df(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 5, 18]
    assert got[3].ride_id == 2 and got[3].is_start is False and got[3].travel_distance == 1.5
    assert got[3].ts == T0 and got[3].passenger_cnt == 1 and got[3].start_lon == -73.99
    assert got[4].start_lon is None and got[4].passenger_cnt is None and got[4].is_start is True
    assert got[5].ride_id == 4 and got[5].passenger_cnt == 32767 and got[5].travel_distance == -2.0


def test_rejected_lines_have_reasons(spark):
    got = {r.line_no: r.reason for r in rejected_ride_lines(lines_df(spark)).collect()}
    assert got == {1: "header", 6: "empty", 7: "empty", 8: "field_count", 9: "field_count",
                   10: "bad_value", 11: "bad_value", 12: "bad_value", 13: "bad_value",
                   14: "bad_value", 15: "bad_value", 16: "bad_value", 17: "header"}


def test_every_line_lands_once(spark):
    df = lines_df(spark)
    assert parse_ride_lines(df).count() + rejected_ride_lines(df).count() == len(LINES)


def test_read_ride_files_numbers_lines(spark, scratch_dir):
    # Two made-up ride files: one ending in a newline, one not, one with CRLF.
    with open(os.path.join(scratch_dir, "a.csv"), "w", newline="") as f:
        f.write(LINES[0] + "\n" + LINES[1] + "\n\n" + LINES[3] + "\n")
    with open(os.path.join(scratch_dir, "b.csv"), "w", newline="") as f:
        f.write(LINES[0] + "\r\n" + LINES[4])
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line)
                 for r in read_ride_files(spark, scratch_dir).collect())
    assert got == [("a.csv", 1, LINES[0]), ("a.csv", 2, LINES[1]), ("a.csv", 3, ""),
                   ("a.csv", 4, LINES[3]), ("b.csv", 1, LINES[0] + "\r"), ("b.csv", 2, LINES[4])]
    parsed = parse_ride_lines(read_ride_files(spark, scratch_dir))
    assert sorted(r.ride_id for r in parsed.collect()) == [1, 3, 4]


def test_numbers_end_where_the_field_ends(spark):
    # Deliberately broken lines, made up for the test.
    from metrogrid.schemas import RIDE_LINE
    from metrogrid.sources.lines import parse_ride_lines, rejected_ride_lines

    good = "4,2026-03-02 08:00:00,END,-73.99,40.75,-73.97,40.76,{},1.5"
    lines = [good.format(2) + "\r", good.format(99999999999), good.format(2) + "\r\r", "\r\r",
             good.format("").replace("4,", "4\r,", 1)]
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], RIDE_LINE)
    assert [r.line_no for r in parse_ride_lines(df).collect()] == [0]
    assert {r.line_no: r.reason for r in rejected_ride_lines(df).collect()} == {
        1: "bad_value", 2: "bad_value", 3: "field_count", 4: "bad_value"}


@pytest.mark.parametrize("block", [1, 7, 40, 1000, 10**6])
def test_one_file_is_numbered_over_many_blocks(spark, scratch_dir, block):
    # Made-up lines: empty ones, carriage returns, letters of several bytes, a last line without newline.
    lines = [("é" * (i % 9) + "\r" * (i % 5 == 0)) if i % 7 else "" for i in range(60 if block < 40 else 3000)] + ["end"]
    with open(os.path.join(scratch_dir, "big.csv"), "w", newline="") as f:
        f.write("\n".join(lines))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in before:
            spark.conf.set(key, str(block))
        read = read_ride_files(spark, scratch_dir)
        got = read.select("line_no", "line", F.spark_partition_id().alias("task")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [(r.line_no, r.line) for r in sorted(got, key=lambda r: r.line_no)] == list(enumerate(lines, 1))
    assert len({r.task for r in got}) > 1 or block == 10**6


def test_archive_lands_every_line_once(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "rides.csv"), "w", newline="") as f:
        f.write("\n".join(LINES) + "\n")
    jobs.load_ride_archive(spark, f"{scratch_dir}/rides.csv", f"{scratch_dir}/events", f"{scratch_dir}/rejected")
    events, rejected = (spark.read.parquet(f"{scratch_dir}/{t}") for t in ("events", "rejected"))
    assert sorted(r.line_no for r in events.select("line_no").union(rejected.select("line_no")).collect()) == list(range(1, len(LINES) + 1))
    assert {r.line_no for r in events.collect()} == {2, 3, 4, 5, 18}
