"""Capture ingest: GTFS-Realtime decoding checked against the protobuf runtime, and capture filters."""

from __future__ import annotations

import json

import pytest
from google.protobuf.message import DecodeError
from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

import brute
from helpers import assert_same

from transitflow.plans import feeds, ingest
from transitflow.sources.gtfs import decode_snapshots

F = descriptor_pb2.FieldDescriptorProto


def _feed_classes():
    """Message classes for the subset of the GTFS-Realtime schema the jobs read, built in code."""
    fp = descriptor_pb2.FileDescriptorProto(name="feed_subset.proto", package="t", syntax="proto2")

    def msg(name, fields):
        m = fp.message_type.add(name=name)
        for num, fname, ftype, label, tname in fields:
            f = m.field.add(name=fname, number=num, type=ftype, label=label)
            if tname:
                f.type_name = ".t." + tname

    opt, rep = F.LABEL_OPTIONAL, F.LABEL_REPEATED
    msg("FeedHeader", [(1, "gtfs_realtime_version", F.TYPE_STRING, opt, None), (3, "timestamp", F.TYPE_UINT64, opt, None)])
    msg("TripDescriptor", [(1, "trip_id", F.TYPE_STRING, opt, None), (2, "start_time", F.TYPE_STRING, opt, None),
                           (3, "start_date", F.TYPE_STRING, opt, None), (5, "route_id", F.TYPE_STRING, opt, None)])
    msg("StopTimeEvent", [(1, "delay", F.TYPE_INT32, opt, None), (2, "time", F.TYPE_INT64, opt, None)])
    msg("StopTimeUpdate", [(1, "stop_sequence", F.TYPE_UINT32, opt, None), (2, "arrival", F.TYPE_MESSAGE, opt, "StopTimeEvent"),
                           (3, "departure", F.TYPE_MESSAGE, opt, "StopTimeEvent"), (4, "stop_id", F.TYPE_STRING, opt, None)])
    msg("TripUpdate", [(1, "trip", F.TYPE_MESSAGE, opt, "TripDescriptor"), (2, "stop_time_update", F.TYPE_MESSAGE, rep, "StopTimeUpdate")])
    msg("TimeRange", [(1, "start", F.TYPE_UINT64, opt, None), (2, "end", F.TYPE_UINT64, opt, None)])
    msg("EntitySelector", [(1, "agency_id", F.TYPE_STRING, opt, None), (2, "route_id", F.TYPE_STRING, opt, None),
                           (5, "stop_id", F.TYPE_STRING, opt, None)])
    msg("Translation", [(1, "text", F.TYPE_STRING, opt, None), (2, "language", F.TYPE_STRING, opt, None)])
    msg("TranslatedString", [(1, "translation", F.TYPE_MESSAGE, rep, "Translation")])
    msg("Alert", [(1, "active_period", F.TYPE_MESSAGE, rep, "TimeRange"), (5, "informed_entity", F.TYPE_MESSAGE, rep, "EntitySelector"),
                  (10, "header_text", F.TYPE_MESSAGE, opt, "TranslatedString"), (11, "description_text", F.TYPE_MESSAGE, opt, "TranslatedString")])
    msg("VehiclePosition", [])
    msg("FeedEntity", [(1, "id", F.TYPE_STRING, opt, None), (3, "trip_update", F.TYPE_MESSAGE, opt, "TripUpdate"),
                       (4, "vehicle", F.TYPE_MESSAGE, opt, "VehiclePosition"), (5, "alert", F.TYPE_MESSAGE, opt, "Alert")])
    msg("FeedMessage", [(1, "header", F.TYPE_MESSAGE, opt, "FeedHeader"), (2, "entity", F.TYPE_MESSAGE, rep, "FeedEntity")])
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fp)
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"t.{name}"))
            for name in ("FeedMessage",)}


@pytest.fixture(scope="module")
def feed_message():
    return _feed_classes()["FeedMessage"]


def _made_up_snapshot(feed_message, kind: str) -> bytes:
    # Made-up feed snapshot for the test.
    m = feed_message()
    m.header.gtfs_realtime_version = "2.0"
    m.header.timestamp = 1762400000
    e = m.entity.add(id="e1")
    if kind == "trip":
        e.trip_update.trip.trip_id = "T1"
        e.trip_update.trip.route_id = "R1"
        s = e.trip_update.stop_time_update.add(stop_id="S1")
        s.arrival.time = 1762400100
        e.trip_update.stop_time_update.add(stop_id="S2").departure.time = 1762400200
        other = m.entity.add(id="a-in-trip-feed")
        other.alert.header_text.translation.add(text="x")
    else:
        e.alert.active_period.add(start=1762400000)
        e.alert.informed_entity.add(route_id="R1")
        e.alert.header_text.translation.add(text="Otsikko", language="fi")
        e.alert.header_text.translation.add(text="Header", language="en")
    return m.SerializeToString()


def _snapshots(spark, rows):
    return spark.createDataFrame(
        [(i, None, url, status, body) for i, (url, status, body) in enumerate(rows)],
        "fetch_id bigint, fetched_at timestamp, url string, status int, body binary",
    )


def test_trip_records_from_made_up_snapshots(spark, feed_message):
    good = _made_up_snapshot(feed_message, "trip")
    snaps = _snapshots(spark, [("http://x/trip-updates", 200, good), ("http://x/trip-updates", 500, good),
                               ("http://x/trip-updates", 200, good[:-3]), ("http://x/trip-updates", 200, b""),
                               ("http://x/service-alerts", 200, good)])
    out = ingest.trip_update_records(snaps).collect()
    assert len(out) == 1
    assert out[0]["topic"] == "trip-updates"
    assert json.loads(out[0]["value"]) == {
        "trip_id": "T1", "route_id": "R1", "start_time": "", "start_date": "",
        "stop_time_updates": [{"stop_id": "S1", "arrival_time": 1762400100, "departure_time": 0},
                              {"stop_id": "S2", "arrival_time": 0, "departure_time": 1762400200}],
    }
    flat = feeds.trip_stop_times(spark.createDataFrame([(r["value"].encode(),) for r in out], "value binary")).collect()
    assert len(flat) == 2


def test_alert_records_take_first_translation(spark, feed_message):
    snaps = _snapshots(spark, [("http://x/service-alerts", 200, _made_up_snapshot(feed_message, "alert"))])
    out = [json.loads(r["value"]) for r in ingest.service_alert_records(snaps).collect()]
    assert out == [{"active_period": [{"start": 1762400000, "end": 0}],
                    "informed_entity": [{"agency_id": "", "route_id": "R1", "stop_id": ""}],
                    "header_text": "Otsikko", "description_text": ""}]
    rows = ingest.snapshot_service_alerts(snaps).collect()
    assert [tuple(r) for r in rows] == [("2025-11-06 03:33:20", "1970-01-01 00:00:00", "", "R1", "", "Otsikko", "")]


def test_decoder_gives_the_fields_of_each_snapshot(spark, odd_dir, feed_message):
    bodies = {row["fetch_id"]: row["body"] for row in brute.load(odd_dir, "gtfs_snapshots") if row["body"]}
    found = decode_snapshots(spark.createDataFrame(list(bodies.items()), "fetch_id long, body binary")).collect()
    assert len(found) == len(bodies) and any(r.ok for r in found) and not all(r.ok for r in found)
    for mine in found:
        try:
            ref = feed_message.FromString(bodies[mine.fetch_id])
        except DecodeError:
            assert not mine.ok and mine.entities is None
            continue
        if not mine.ok:
            continue  # a vehicle's payload, which the classes of this test leave unread
        assert mine.feed_timestamp == (ref.header.timestamp if ref.header.HasField("timestamp") else None)
        assert len(mine.entities) == len(ref.entity)
        for entity, theirs in zip(mine.entities, ref.entity):
            assert entity.has_trip_update == theirs.HasField("trip_update")
            assert entity.has_alert == theirs.HasField("alert")
            if theirs.HasField("trip_update"):
                stops = [(s.stop_id if s.HasField("stop_id") else None,
                          s.arrival.time if s.HasField("arrival") and s.arrival.HasField("time") else None,
                          s.departure.time if s.HasField("departure") and s.departure.HasField("time") else None)
                         for s in theirs.trip_update.stop_time_update]
                assert [tuple(s) for s in entity.stop_time_updates] == stops
            if theirs.HasField("alert"):
                a = theirs.alert
                first = a.header_text.translation[0].text if a.HasField("header_text") and a.header_text.translation else None
                assert (entity.header_text or None) == (first or None)
                assert len(entity.active_period) == len(a.active_period)


@pytest.mark.parametrize("entity", [b"\x1a\x04\x0a\x08ab", b"\x22\x04\x0a\x08ab", b"\x22\x02\x12\x05", b"\x2a\x03\x52\x07a", b"\x22\x03\x3a\x01"])
def test_corrupt_payload_of_any_kind_makes_a_snapshot_unusable(spark, feed_message, entity):
    """Made-up entities: a trip update, vehicles or an alert whose inner lengths run past their end."""
    good = _made_up_snapshot(feed_message, "alert")
    bad = good + b"\x12" + bytes([len(entity)]) + entity
    snaps = _snapshots(spark, [("http://x/service-alerts", 200, good), ("http://x/service-alerts", 200, bad)])
    assert ingest.service_alert_records(snaps).count() == 1
    assert {r.fetch_id for r in ingest.gtfs_feed_entities(snaps).collect()} == {snaps.first().fetch_id}



def test_vehicle_envelopes_filter(spark):
    # Made-up MQTT captures for the test.
    rows = [(1, None, "/hfp/v2/journey/ongoing/vp/bus/1", b'{"VP":{"veh":1}}'), (2, None, "/hfp/v2/journey/ongoing/vpx/bus", b"{}"),
            (3, None, "/hfp/v2/journey/ongoing/vp", b""), (4, None, "/hfp/v2/journey/ongoing/vp/tram", b"\xff\xfe"),
            (5, None, "/hfp/v2/journey/ongoing/dep/bus", b"{}"), (6, None, "/hfp/v2/journey/ongoing/vp/bus/1", "{\"VP\":{\"desi\":\"ä\"}}".encode())]
    caps = spark.createDataFrame(rows, "capture_id bigint, received_at timestamp, topic string, payload binary")
    out = [json.loads(r["value"]) for r in ingest.vehicle_envelopes(caps).collect()]
    assert sorted(o["topic"] for o in out) == sorted(["/hfp/v2/journey/ongoing/vp/bus/1", "/hfp/v2/journey/ongoing/vp",
                                                      "/hfp/v2/journey/ongoing/vp/bus/1"])
    assert {o["message"] for o in out} == {'{"VP":{"veh":1}}', "", '{"VP":{"desi":"ä"}}'}
    pos = ingest.capture_vehicle_positions(caps).collect()
    assert len(pos) == 3 and sorted(p["vehicle_id"] for p in pos if p["vehicle_id"]) == [1]


def test_weather_records_truthiness(spark):
    # Made-up weather API responses for the test.
    bodies = [(200, b'{"dt": 1}'), (200, b"{}"), (200, b"[]"), (200, b"0"), (200, b'""'), (200, b"null"), (200, b"false"),
              (200, b"<html>"), (404, b'{"dt": 1}'), (200, b"0.0"), (200, b"[0]"), (200, b'"x"'), (200, None), (None, b'{"dt": 2}')]
    resp = spark.createDataFrame([(i, None, "u", s, b) for i, (s, b) in enumerate(bodies)],
                                 "fetch_id bigint, fetched_at timestamp, url string, status int, body binary")
    out = sorted(r["value"] for r in ingest.weather_records(resp).collect())
    assert out == sorted(['{"dt": 1}', "[0]", '"x"'])


def test_capture_positions_match_two_steps(spark, odd_dir):
    caps = ingest.read_table(spark, odd_dir, "mqtt_captures")
    env = ingest.vehicle_envelopes(caps).selectExpr("CAST(value AS BINARY) AS value")
    assert_same(ingest.capture_vehicle_positions(caps).collect(), feeds.vehicle_positions(env).collect())
    resp = ingest.read_table(spark, odd_dir, "weather_responses")
    rec = ingest.weather_records(resp).selectExpr("CAST(value AS BINARY) AS value")
    assert_same(ingest.response_weather_observations(resp).collect(), feeds.weather_observations(rec).collect())
    snaps = ingest.read_table(spark, odd_dir, "gtfs_snapshots")
    alerts = ingest.service_alert_records(snaps).selectExpr("CAST(value AS BINARY) AS value")
    assert_same(ingest.snapshot_service_alerts(snaps).collect(), feeds.service_alerts(alerts).collect())
