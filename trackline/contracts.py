"""Table contracts: the declared, typed schema of every lake table and raw export.

A contract is a name, a description, a ``StructType`` (field comments carry the meaning of
each column) and an optional partition column. Readers always pass the contract schema, so
nothing is inferred; writers check a DataFrame against its contract before replacing data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


def _f(name: str, dtype: T.DataType, comment: str) -> T.StructField:
    return T.StructField(name, dtype, True, {"comment": comment})


POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
LINE = T.ArrayType(POINT)


@dataclass(frozen=True)
class Contract:
    name: str
    description: str
    schema: T.StructType
    partition_column: str | None = None
    # How each text column of the raw export is typed: "text", "bigint", "decimal" (a number
    # written with a point) or "number" (any decimal or integer text).
    text_rules: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    def describe(self) -> list[tuple[str, str, str]]:
        """(column, Spark SQL type, comment) per column, in table order."""
        return [(f.name, f.dataType.simpleString(), f.metadata.get("comment", "")) for f in self.schema.fields]


RACE = Contract(
    "race",
    "Telemetry samples, one row per recorded sample, extracted by load day.",
    T.StructType(
        [
            _f("rider_slug", T.StringType(), "Tracker profile id of the rider, or the official slug of a rider without one"),
            _f("stage_id", T.LongType(), "Number of the stage, 1 to 21"),
            _f("activity_id", T.StringType(), "Tracker id of the recording, for tracing faults; not a key"),
            _f("updated_at", T.DateType(), "Day the rows were loaded into the source"),
            _f("time", T.DoubleType(), "Seconds since the recording began"),
            _f("latitude", T.DoubleType(), "Latitude at that time, in degrees"),
            _f("longitude", T.DoubleType(), "Longitude at that time, in degrees"),
            _f("altitude", T.DoubleType(), "Altitude at that time, in metres"),
            _f("temp", T.DoubleType(), "Temperature in degrees Celsius"),
            _f("watts", T.DoubleType(), "Power in watts, as computed by the tracker"),
            _f("moving", T.DoubleType(), "Whether the rider is moving: 1.0, else 0.0"),
            _f("velocity_smooth", T.DoubleType(), "Smoothed speed in metres per second"),
            _f("grade_smooth", T.DoubleType(), "Smoothed gradient of the road in percent"),
            _f("cadence", T.DoubleType(), "Pedalling rate in rotations per minute"),
            _f("distance", T.DoubleType(), "Distance ridden since the recording began, in metres"),
            _f("heartrate", T.DoubleType(), "Heart rate in beats per minute"),
        ]
    ),
    partition_column="updated_at",
)

RIDERS = Contract(
    "riders",
    "Riders of the race, from the exported riders sheet.",
    T.StructType(
        [
            _f("name", T.StringType(), "First and last name"),
            _f("slug", T.StringType(), "Official slug: the name as it stands in web addresses"),
            _f("bib", T.LongType(), "Official race number"),
            _f("team", T.StringType(), "Team of the rider, as a slug"),
            _f("country", T.StringType(), "Country as a three-letter ISO code"),
            _f("strava", T.StringType(), "Tracker id, NULL if there is none"),
            _f("height", T.LongType(), "Height in centimetres"),
            _f("weight", T.DoubleType(), "Weight in kilograms"),
            _f("birthday", T.StringType(), "Birthday as written in the sheet, in mixed formats"),
        ]
    ),
    text_rules={"bib": "bigint", "height": "bigint", "weight": "decimal"},
)

STAGES_INFO = Contract(
    "stages_info",
    "One row per stage: date, hand-picked start and finish, place labels.",
    T.StructType(
        [
            _f("stage", T.LongType(), "Number of the stage, 1 to 21"),
            _f("date", T.StringType(), "Day of the stage, yyyy-MM-dd"),
            _f("start_latitude", T.DoubleType(), "Latitude of the official start in degrees, picked by hand"),
            _f("start_longitude", T.DoubleType(), "Longitude of the official start in degrees, picked by hand"),
            _f("start_0_latitude", T.DoubleType(), "Latitude of kilometre 0, where the neutral part begins, in degrees, picked by hand"),
            _f("start_0_longitude", T.DoubleType(), "Longitude of kilometre 0, where the neutral part begins, in degrees, picked by hand"),
            _f("end_latitude", T.DoubleType(), "Latitude of the official finish in degrees, picked by hand"),
            _f("end_longitude", T.DoubleType(), "Longitude of the official finish in degrees, picked by hand"),
            _f("start_label", T.StringType(), "Official name of the start place"),
            _f("end_label", T.StringType(), "Official name of the finish place"),
        ]
    ),
    text_rules={
        "stage": "bigint",
        "start_latitude": "decimal",
        "start_longitude": "decimal",
        "start_0_latitude": "decimal",
        "start_0_longitude": "decimal",
        "end_latitude": "decimal",
        "end_longitude": "decimal",
    },
)

STAGES = Contract(
    "stages",
    "Route vertices of every stage, in file order, partitioned by stage.",
    T.StructType(
        [
            _f("stage_id", T.StringType(), "Two-character stage key, from the file name"),
            _f("index", T.LongType(), "0-based position of the vertex in its file"),
            _f("latitude", T.DoubleType(), "Latitude of the vertex in degrees"),
            _f("longitude", T.DoubleType(), "Longitude of the vertex in degrees"),
            _f("altitude", T.DoubleType(), "Altitude of the vertex in metres"),
            _f("slope", T.LongType(), "Slope of the road in percent"),
            _f("dvdone", T.LongType(), "Metres climbed so far"),
            _f("dvrest", T.LongType(), "Metres still to climb"),
            _f("kmdone", T.DoubleType(), "Kilometres from the start of the route"),
            _f("kmto", T.DoubleType(), "Kilometres left to the finish"),
            _f("cpnumero", T.DoubleType(), "Number of the checkpoint at this vertex"),
            _f("cptype", T.StringType(), "Kind of checkpoint: climb or sprint"),
            _f("sumcategory", T.StringType(), "Summit category: HC, 1 to 4"),
        ]
    ),
    partition_column="stage_id",
    text_rules={
        "latitude": "number",
        "longitude": "number",
        "altitude": "number",
        "slope": "bigint",
        "dvdone": "bigint",
        "dvrest": "bigint",
        "kmdone": "number",
        "kmto": "number",
        "cpnumero": "number",
    },
)

# Raw route lines as exported: one row per data line of a route file, all text.
ROUTE_LINES = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STAGES.column_names[2:]]
)

# Route file columns, in the order the files are written.
ROUTE_FILE_COLUMNS = STAGES.column_names[2:]


def text_schema(contract: Contract) -> T.StructType:
    """The raw export's schema: every contract column as text."""
    return T.StructType([T.StructField(c, T.StringType()) for c in contract.column_names])


RESULT_METRIC = T.StructType(
    [
        _f("unique_key", T.StringType(), "rider_slug-stage_id"),
        _f("rider_slug", T.StringType(), "Rider key"),
        _f("stage_id", T.StringType(), "Two-character stage key"),
        _f("date", T.StringType(), "Day of the stage"),
        _f("duration", T.DoubleType(), "Seconds from start to finish"),
        _f("min_heartrate", T.DoubleType(), "bpm"),
        _f("max_heartrate", T.DoubleType(), "bpm"),
        _f("avg_heartrate", T.DoubleType(), "bpm"),
        _f("speed", T.DoubleType(), "m/s over the official route length"),
    ]
)

ROUTE_METRIC = T.StructType(
    [
        _f("unique_key", T.StringType(), "Two-character stage key"),
        _f("date", T.StringType(), "Day of the stage"),
        _f("distance", T.DoubleType(), "Route length in metres"),
    ]
)

_SNAPSHOT_FIELDS = [
    _f("snapshot_id", T.LongType(), "Version number"),
    _f("taken_at", T.TimestampType(), "When the version was stored (UTC)"),
]

RESULT_SNAPSHOTS = T.StructType(_SNAPSHOT_FIELDS + RESULT_METRIC.fields)
ROUTE_SNAPSHOTS = T.StructType(_SNAPSHOT_FIELDS + ROUTE_METRIC.fields)

# Schemas of the raw tables as delivered, by table name.
RAW_SCHEMAS = {
    "race": RACE.schema,
    "riders": text_schema(RIDERS),
    "stages_info": text_schema(STAGES_INFO),
    "stage_routes": ROUTE_LINES,
    "result_snapshots": RESULT_SNAPSHOTS,
    "route_snapshots": ROUTE_SNAPSHOTS,
}

CONTRACTS = {c.name: c for c in (RACE, RIDERS, STAGES_INFO, STAGES)}
