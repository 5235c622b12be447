"""Sources: HTTP fetch on executors, snapshot objects, positional conform."""

import json
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from loadstone.operators.relational import conform
from loadstone.plans import flights
from loadstone.sources import http
from loadstone.sources.snapshots import read_snapshot, read_snapshots, snapshot_location
from loadstone.sources.tables import TAPS


def test_fetch_lands_every_body(spark):
    folder = tempfile.mkdtemp(prefix="fetch-")
    rows = []
    for i in range(5):
        path = os.path.join(folder, f"area{i}.json")
        with open(path, "w") as f:
            json.dump({"time": 1700000000 + i, "states": []}, f)
        rows.append((i, f"file://{path}"))
    urls = spark.createDataFrame(rows, "area_id long, url string")
    got = {r["area_id"]: r for r in http.fetch(urls, partitions=3).collect()}
    assert sorted(got) == list(range(5))
    assert all(r["http_status"] == 200 for r in got.values())
    assert json.loads(got[3]["body"])["time"] == 1700000003


def test_a_poll_is_fetched_once_and_ingested(spark, tmp_path):
    # An invented response for one aircraft.
    record = ["abc123", "CALL", "Here", 1, 2, 3.0, 4.0, 5.0, False, 6.0, 7.0, 8.0, None, 9.0, "0011", False, 0]
    body = tmp_path / "area.json"
    body.write_text(json.dumps({"time": 1700000000, "states": [record]}))
    urls = spark.createDataFrame([(1, f"file://{body}")], "area_id long, url string")
    first = http.land(urls, str(tmp_path / "landed"), "poll-1").collect()
    body.write_text("gone")
    landed = http.land(urls, str(tmp_path / "landed"), "poll-1")
    assert landed.collect() == first
    table, archive, quarantine = (str(tmp_path / n) for n in ("flights", "archive", "quarantine"))
    flights.ingest(spark, landed, table, archive, quarantine)
    assert [r["icao"] for r in flights.read_flights(spark, table).collect()] == ["abc123"]


def test_fetch_fails_on_a_missing_document(spark):
    urls = spark.createDataFrame([(1, "file:///nonexistent/area.json")], "area_id long, url string")
    with pytest.raises(Exception):
        http.fetch(urls).collect()


def test_a_failed_poll_stops_no_other(spark, tmp_path):
    # Invented responses: one good, one without records, one that isn't UTF-8, and requests that can't be answered.
    record = ["abc123", "CALL\u00a0", "Here", 1, 2, 3.0, 4.0, 5.0, False, 6.0, 7.0, 8.0, None, 9.0, "0011", False, 0]
    good = json.dumps({"time": 1700000000, "states": [record]}, ensure_ascii=False) + "\r\n \t"
    bodies = {1: good.encode(), 2: b'{"time": 1, "states": []}', 3: b"\xff\xfe{", 4: good.encode(), 5: b"not JSON", 6: b""}
    for number, body in bodies.items():
        (tmp_path / f"{number}.json").write_bytes(body)
    urls = {n: f"file://{tmp_path}/{n}.json" for n in bodies} | {7: "file:///nonexistent", 8: None, 9: "no url at all", 10: "http://host.invalid/x"}
    polls = spark.createDataFrame([(n, 5, url) for n, url in urls.items()], "fetch_id long, area_id long, url string")
    polls = polls.withColumn("fetched_at", F.timestamp_seconds("fetch_id"))
    report = {r.fetch_id: r for r in flights.poll_and_ingest(spark, polls, str(tmp_path / "out"), "run").collect()}
    assert {n: r.outcome for n, r in report.items()} == {
        1: "stored", 2: "empty", 3: "failed", 4: "rejected", 5: "malformed", 6: "malformed", 7: "failed", 8: "failed", 9: "failed", 10: "failed",
    }
    assert {n: r.body for n, r in report.items()} == {n: None if r.outcome == "failed" else bodies[n].decode() for n, r in report.items()}
    assert {n: r.n_stored for n, r in report.items() if r.n_stored} == {1: 1}
    assert flights.read_flights(spark, str(tmp_path / "out/flights")).count() == flights.read_archive(spark, str(tmp_path / "out/archive")).count() == 1


def test_each_url_is_read_once(spark, tmp_path):
    pipe = tmp_path / "once"
    os.mkfifo(pipe)  # gives its content to one reader only
    writer = threading.Thread(target=pipe.write_text, args=("{}",), daemon=True)
    writer.start()
    polls = spark.createDataFrame([(1, 1, f"file://{pipe}")], "fetch_id long, area_id long, url string").withColumn("fetched_at", F.now())
    landed = http.land_polls(polls, str(tmp_path / "landed"), "run")
    assert [landed.count(), landed.where("body = '{}' and http_status = 200").count()] == [1, 1]
    assert http.land_polls(polls, str(tmp_path / "landed"), "run").count() == 1


def test_snapshot_objects_round_trip(spark):
    bucket = tempfile.mkdtemp(prefix="bucket-")
    # Invented people rows with a repeat and nulls.
    v1 = [(1, "Ana", "Oak"), (1, "Ana", "Oak"), (2, None, None)]
    v2 = [(3, "Cy", "Fir")]
    for name, rows in (("people_v1", v1), ("people_v2", v2)):
        spark.createDataFrame(rows, "pid long, name string, address string").write.parquet(snapshot_location(bucket, name))
    assert sorted(read_snapshot(spark, bucket, "people_v1").collect()) == sorted(v1)
    assert len(read_snapshots(spark, bucket, ["people_v1", "people_v2"]).collect()) == 4
    with pytest.raises(ValueError):
        snapshot_location(bucket, "../elsewhere")


def test_conform_binds_by_position_and_checks_width(spark):
    df = spark.createDataFrame([(1, 2, None)], "a long, b long, c timestamp")
    assert conform(df, TAPS).columns == ["pid", "station_id", "tap_dt"]
    with pytest.raises(ValueError):
        conform(df.select("a", "b"), TAPS)
