"""Explicit schemas and key column groups. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()

ZONE = ("district", "neighborhood")
ZONE_AND_TYPE = (*ZONE, "type")
GROUP = ("window_start", *ZONE_AND_TYPE)
POSITION = ("incident_lat", "incident_lon")
BOUNDS = ("lat_min", "lat_max", "lon_min", "lon_max")
RECORD_ID = ("partition_id", "msg_offset")


def schema_of(*parts: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``parts``, then ``columns``. Overridden fields keep their position."""
    types = {field.name: field.dataType for part in parts for field in part} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The fields of a report message, as producers write them.
REPORT_SCHEMA = schema_of(
    report_id=STRING,
    report_kind=STRING,
    incident_id=STRING,
    type=STRING,
    title=STRING,
    description=STRING,
    district=STRING,
    neighborhood=STRING,
    incident_lat=DOUBLE,
    incident_lon=DOUBLE,
    lat=DOUBLE,
    lon=DOUBLE,
    reported_at=STRING,
    status=STRING,
    ended_at=STRING,
    source=STRING,
    reporter=schema_of(id=STRING),
)

ARCHIVE_SCHEMA = schema_of(REPORT_SCHEMA, reported_at=TIMESTAMP, kafka_ts=TIMESTAMP)

ZONE_AND_TYPE_SCHEMA = schema_of(district=STRING, neighborhood=STRING, type=STRING)

GROUP_SCHEMA = schema_of(schema_of(window_start=TIMESTAMP), ZONE_AND_TYPE_SCHEMA)

# Decision columns, in the order used by the analysts' CSV files.
DECISION_SCHEMA = schema_of(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    district=STRING,
    neighborhood=STRING,
    type=STRING,
    new_count=LONG,
    end_count=LONG,
    first_event_ts=TIMESTAMP,
    last_event_ts=TIMESTAMP,
    lat_avg=DOUBLE,
    lon_avg=DOUBLE,
    decision_reason=STRING,
)

# Incident event payload fields, in the order they are sent to the API.
PAYLOAD_SCHEMA = schema_of(
    source=STRING,
    category=STRING,
    status=STRING,
    city=STRING,
    street=STRING,
    street_number=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    start_ts_utc=STRING,
    end_ts_utc=STRING,
    description=STRING,
    event_id=STRING,
)

TABLE_SCHEMAS = {
    "reports": ARCHIVE_SCHEMA,
    "report_topic": schema_of(
        partition_id=LONG,
        msg_offset=LONG,
        msg_key=BINARY,
        msg_value=BINARY,
        kafka_ts=TIMESTAMP,
    ),
    "offset_log": schema_of(
        batch_no=LONG,
        partition_id=LONG,
        end_offset=LONG,
        batch_ts=TIMESTAMP,
        is_committed=BOOLEAN,
    ),
    "citizen_signals": schema_of(
        signal_id=LONG,
        citizen_id=LONG,
        signal_ts=TIMESTAMP,
        intent=STRING,
        type=STRING,
        district=STRING,
        neighborhood=STRING,
        lat=DOUBLE,
        lon=DOUBLE,
    ),
    "zones": schema_of(
        district=STRING, neighborhood=STRING, **dict.fromkeys(BOUNDS, DOUBLE)
    ),
    "zone_lines": schema_of(file_id=LONG, line_no=LONG, line_text=STRING),
    "decision_log": schema_of(
        schema_of(batch_id=LONG, batch_ts=TIMESTAMP), DECISION_SCHEMA
    ),
    "delivery_log": schema_of(
        attempt_id=LONG,
        batch_id=LONG,
        event_id=STRING,
        sent_ts=TIMESTAMP,
        status_code=INT,
        error_text=STRING,
    ),
    "api_incidents": schema_of(
        schema_of(event_id=STRING), PAYLOAD_SCHEMA, stored_ts=TIMESTAMP
    ),
}
