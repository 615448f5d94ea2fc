"""Decode GTFS-Realtime ``FeedMessage`` snapshots on the executors.

The ``spark-protobuf`` jar (``from_protobuf``) is not always deployed, so the
installed protobuf runtime parses the fetched bodies, one Arrow batch at a time.
It returns the message tree as nested columns, NULL where a field is absent. What
the jobs need of it, in which form, is left to column expressions.

A body "decodes fully" when all of it parses, whatever kinds of entities it holds: a
truncated or corrupt one yields ``ok = false`` and no entities.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from google.protobuf import descriptor_pb2, descriptor_pool, message, message_factory
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from transitflow.shipping import ship_package

# Fields by message, as in the GTFS-Realtime specification: number, name and type; * marks lists. Enumerations are read as numbers.
MESSAGES = {
    "FeedMessage": "1 header FeedHeader, 2 entity FeedEntity*",
    "FeedHeader": "1 gtfs_realtime_version string, 2 incrementality int32, 3 timestamp uint64",
    "FeedEntity": "1 id string, 2 is_deleted bool, 3 trip_update TripUpdate, 4 vehicle VehiclePosition, 5 alert Alert",
    "TripUpdate": "1 trip TripDescriptor, 2 stop_time_update StopTimeUpdate*, 3 vehicle VehicleDescriptor, 4 timestamp uint64, 5 delay int32",
    "TripDescriptor": "1 trip_id string, 2 start_time string, 3 start_date string, 4 schedule_relationship int32, 5 route_id string, 6 direction_id uint32",
    "StopTimeUpdate": "1 stop_sequence uint32, 2 arrival StopTimeEvent, 3 departure StopTimeEvent, 4 stop_id string, 5 schedule_relationship int32",
    "StopTimeEvent": "1 delay int32, 2 time int64, 3 uncertainty int32",
    "VehicleDescriptor": "1 id string, 2 label string, 3 license_plate string",
    "VehiclePosition": "1 trip TripDescriptor, 2 position Position, 3 current_stop_sequence uint32, 4 current_status int32, 5 timestamp uint64, "
                       "6 congestion_level int32, 7 stop_id string, 8 vehicle VehicleDescriptor, 9 occupancy_status int32",
    "Position": "1 latitude float, 2 longitude float, 3 bearing float, 4 odometer double, 5 speed float",
    "Alert": "1 active_period TimeRange*, 5 informed_entity EntitySelector*, 6 cause int32, 7 effect int32, 8 url TranslatedString, "
             "10 header_text TranslatedString, 11 description_text TranslatedString",
    "TimeRange": "1 start uint64, 2 end uint64",
    "EntitySelector": "1 agency_id string, 2 route_id string, 3 route_type int32, 4 trip TripDescriptor, 5 stop_id string",
    "TranslatedString": "1 translation Translation*",
    "Translation": "1 text string, 2 language string",
}
# What is handed to Spark; the fields are named as in the messages.
TREE = (
    "ok boolean, header struct<timestamp bigint>, entity array<struct<id string, "
    "trip_update struct<trip struct<trip_id string, route_id string, start_time string, start_date string>, "
    "stop_time_update array<struct<stop_id string, arrival struct<time bigint>, departure struct<time bigint>>>>, "
    "vehicle struct<stop_id string>, "
    "alert struct<active_period array<struct<start bigint, end bigint>>, informed_entity array<struct<agency_id string, route_id string, stop_id string>>, "
    "header_text struct<translation array<struct<text string>>>, description_text struct<translation array<struct<text string>>>>>>"
)


@functools.lru_cache(maxsize=1)
def feed_message() -> type[message.Message]:
    """The runtime's class for ``FeedMessage``."""
    kinds = descriptor_pb2.FieldDescriptorProto
    file = descriptor_pb2.FileDescriptorProto(name="transitflow_gtfs_realtime.proto", package="transitflow", syntax="proto2")
    for name, fields in MESSAGES.items():
        own = file.message_type.add(name=name)
        for number, field, kind in (text.split() for text in fields.split(", ")):
            label = kinds.LABEL_REPEATED if kind.endswith("*") else kinds.LABEL_OPTIONAL
            kind = kind.rstrip("*")
            if kind in MESSAGES:
                own.field.add(name=field, number=int(number), label=label, type=kinds.TYPE_MESSAGE, type_name=f".transitflow.{kind}")
            else:
                own.field.add(name=field, number=int(number), label=label, type=getattr(kinds, f"TYPE_{kind.upper()}"))
    pool = descriptor_pool.DescriptorPool()
    pool.Add(file)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("transitflow.FeedMessage"))


def tree(value, kind: pa.DataType):
    """A message's fields named in an Arrow type, as nested dictionaries and lists; None for absent ones and for numbers beyond 64 signed bits."""
    if pa.types.is_list(kind):
        return [tree(item, kind.value_type) for item in value]
    if pa.types.is_struct(kind):
        present = {field.number for field, _ in value.ListFields()}
        numbers = value.DESCRIPTOR.fields_by_name
        return {f.name: tree(getattr(value, f.name), f.type) if numbers[f.name].number in present or pa.types.is_list(f.type) else None for f in kind}
    return None if pa.types.is_int64(kind) and value >= 1 << 63 else value


def decoded(body: bytes | None, kind: pa.StructType) -> dict:
    """The message tree of one body; ``ok`` tells whether it decodes fully."""
    if body:
        try:
            return {"ok": True, **tree(feed_message().FromString(body), kind)}
        except (message.DecodeError, UnicodeDecodeError):
            pass
    return {"ok": False}


def decode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Decode the ``body`` of each fetch into ``ok, feed_timestamp, entities``; other columns pass through.

    Runs on the executors one Arrow batch at a time (no shuffle, no join back).
    Filter fetches first so that only bodies worth decoding enter Python. An
    entity tells which kinds it has, and lists and texts of those; of a text's
    translations it has the first.
    """
    ship_package(snapshots.sparkSession)
    keep = [c for c in snapshots.columns if c != "body"]
    fields = _parse_datatype_string(TREE)
    arrow = to_arrow_schema(fields)
    wanted = pa.struct([arrow.field(name) for name in ("header", "entity")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [decoded(body, wanted) for body in batch.column("body").to_pylist()]
            columns = [pa.array([row.get(field.name) for row in rows], field.type) for field in arrow]
            yield pa.RecordBatch.from_arrays([batch.column(name) for name in keep] + columns, keep + arrow.names)

    parsed = snapshots.mapInArrow(run, StructType([snapshots.schema[c] for c in keep] + fields.fields))
    first = lambda text: F.get(text["translation"], 0)["text"]
    stops = lambda update: F.transform(update["stop_time_update"], lambda s: F.struct(
        s["stop_id"].alias("stop_id"), s["arrival"]["time"].alias("arrival_time"), s["departure"]["time"].alias("departure_time")))
    entities = F.transform("entity", lambda e: F.struct(
        e["id"].alias("id"),
        e["trip_update"].isNotNull().alias("has_trip_update"), e["vehicle"].isNotNull().alias("has_vehicle"), e["alert"].isNotNull().alias("has_alert"),
        e["trip_update"]["trip"].alias("trip"), stops(e["trip_update"]).alias("stop_time_updates"),
        e["alert"]["active_period"].alias("active_period"), e["alert"]["informed_entity"].alias("informed_entity"),
        first(e["alert"]["header_text"]).alias("header_text"), first(e["alert"]["description_text"]).alias("description_text")))
    return parsed.select(*keep, "ok", F.col("header.timestamp").alias("feed_timestamp"), entities.alias("entities"))
