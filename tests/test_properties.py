"""Property tests over generated documents: row counts and round trips hold for any input shape."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from transitflow.plans import feeds

# Generated documents are made up for the test; odd values (nulls, wrong kinds, empty lists) are included on purpose.
maybe_int = st.one_of(st.none(), st.integers(min_value=0, max_value=2**40), st.text(max_size=3), st.floats(allow_nan=False, allow_infinity=False))
maybe_text = st.one_of(st.none(), st.text(max_size=6), st.integers(max_value=9))
period = st.fixed_dictionaries({}, optional={"start": maybe_int, "end": maybe_int})
entity = st.fixed_dictionaries({}, optional={"agency_id": maybe_text, "route_id": maybe_text, "stop_id": maybe_text})
alert = st.fixed_dictionaries({}, optional={
    "active_period": st.one_of(st.none(), st.lists(period, max_size=3)),
    "informed_entity": st.one_of(st.none(), st.lists(entity, max_size=3)),
    "header_text": maybe_text, "description_text": maybe_text,
})
stop = st.fixed_dictionaries({}, optional={"stop_id": maybe_text, "arrival_time": maybe_int, "departure_time": maybe_int})
trip = st.fixed_dictionaries({}, optional={
    "trip_id": maybe_text, "route_id": maybe_text, "start_time": maybe_text, "start_date": maybe_text,
    "stop_time_updates": st.one_of(st.none(), st.lists(stop, max_size=4)),
})

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _records(spark, docs):
    rows = [(i, 0, "t", None, json.dumps(d).encode(), None) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "offset bigint, partition int, topic string, key binary, value binary, timestamp timestamp")


@SETTINGS
@given(st.lists(alert, min_size=1, max_size=12))
def test_alert_rows_are_periods_times_entities(spark, docs):
    want = sum(len(d["active_period"]) * len(d["informed_entity"]) for d in docs
               if isinstance(d.get("active_period"), list) and isinstance(d.get("informed_entity"), list))
    assert feeds.service_alerts(_records(spark, docs)).count() == want


@SETTINGS
@given(st.lists(trip, min_size=1, max_size=12))
def test_trip_rows_are_stops(spark, docs):
    want = sum(len(d["stop_time_updates"]) for d in docs if isinstance(d.get("stop_time_updates"), list))
    assert feeds.trip_stop_times(_records(spark, docs)).count() == want


@SETTINGS
@given(st.lists(st.fixed_dictionaries({"oper": maybe_int, "veh": maybe_int, "desi": maybe_text, "spd": maybe_int}), min_size=1, max_size=10))
def test_vehicle_rows_one_per_record_and_kinds_are_strict(spark, vps):
    envelopes = [{"topic": "/hfp/v2/journey/ongoing/vp/bus/1", "message": json.dumps({"VP": vp})} for vp in vps]
    out = feeds.vehicle_positions(_records(spark, envelopes)).select("operator", "vehicle_id", "destination", "speed").collect()
    assert len(out) == len(vps)
    for vp, row in zip(vps, out):
        oper = vp["oper"]
        expect_oper = oper if isinstance(oper, int) and not isinstance(oper, bool) and -2**31 <= oper < 2**31 else None
        assert row["operator"] == expect_oper
        assert row["destination"] == (vp["desi"] if isinstance(vp["desi"], str) else None)
        spd = vp["spd"]
        assert row["speed"] == (float(spd) if isinstance(spd, (int, float)) and not isinstance(spd, bool) else None)
