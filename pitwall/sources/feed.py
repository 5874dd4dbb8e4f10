"""Feed documents: the results service's JSON, one row per fetch attempt.

Bodies are parsed with an explicit schema in which every leaf is text, so the
parser never guesses a type and a leaf that is absent reads the same as JSON
null. The schema carries a corrupt-record column: a body that is not valid
JSON (for example one cut off in transfer) is flagged instead of failing the
job or silently yielding empty fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
CORRUPT = "_corrupt_record"


def _struct(*fields) -> T.StructType:
    return T.StructType([f if isinstance(f, T.StructField) else T.StructField(f, S) for f in fields])


def _field(name: str, dtype) -> T.StructField:
    return T.StructField(name, dtype)


LOCATION = _struct("lat", "long", "locality", "country")
CIRCUIT = _struct("circuitId", "url", "circuitName", _field("Location", LOCATION))
DRIVER = _struct("driverId", "url", "givenName", "familyName", "dateOfBirth", "nationality")
CONSTRUCTOR = _struct("constructorId", "url", "name", "nationality")
SESSION = _struct("date", "time")
RESULT = _struct(
    "number", "position", "positionText", "points",
    _field("Driver", DRIVER), _field("Constructor", CONSTRUCTOR),
    "grid", "laps", "status",
    _field("Time", _struct("time")),
    _field(
        "FastestLap",
        _struct("rank", "lap", _field("Time", _struct("time")), _field("AverageSpeed", _struct("units", "speed"))),
    ),
)
PIT_STOP = _struct("driverId", "lap", "stop", "time", "duration")
RACE = _struct(
    "season", "round", "url", "raceName", _field("Circuit", CIRCUIT), "date", "time",
    _field("FirstPractice", SESSION), _field("Qualifying", SESSION),
    _field("Results", T.ArrayType(RESULT)), _field("PitStops", T.ArrayType(PIT_STOP)),
)
DRIVER_STANDING = _struct(
    "position", "positionText", "points", "wins",
    _field("Driver", DRIVER), _field("Constructors", T.ArrayType(CONSTRUCTOR)),
)
CONSTRUCTOR_STANDING = _struct("position", "positionText", "points", "wins", _field("Constructor", CONSTRUCTOR))
STANDINGS_LIST = _struct(
    "season", "round",
    _field("DriverStandings", T.ArrayType(DRIVER_STANDING)),
    _field("ConstructorStandings", T.ArrayType(CONSTRUCTOR_STANDING)),
)
MRDATA = _struct(
    "series", "url", "limit", "offset", "total",
    _field("RaceTable", _struct("season", "round", _field("Races", T.ArrayType(RACE)))),
    _field("CircuitTable", _struct("season", _field("Circuits", T.ArrayType(CIRCUIT)))),
    _field("DriverTable", _struct("season", _field("Drivers", T.ArrayType(DRIVER)))),
    _field("ConstructorTable", _struct("season", _field("Constructors", T.ArrayType(CONSTRUCTOR)))),
    _field("StandingsTable", _struct("season", _field("StandingsLists", T.ArrayType(STANDINGS_LIST)))),
)
DOCUMENT = T.StructType([T.StructField("MRData", MRDATA), T.StructField(CORRUPT, S)])

# The table each endpoint's documents carry; parsing only that table keeps
# the parser from building structs the job never reads.
ENDPOINT_TABLE = {
    "schedule": "RaceTable",
    "results": "RaceTable",
    "pitstops": "RaceTable",
    "circuits": "CircuitTable",
    "drivers": "DriverTable",
    "constructors": "ConstructorTable",
    "driverStandings": "StandingsTable",
    "constructorStandings": "StandingsTable",
}

OK_STATUS = 200


ENVELOPE = "envelope"


def document_schema(endpoint: str | None = None) -> T.StructType:
    """The document schema, narrowed to one endpoint's table when given.

    `ENVELOPE` keeps only the paging fields, for jobs that need validity,
    totals and limits but no table.
    """
    if endpoint is None:
        return DOCUMENT
    keep = {"series", "url", "limit", "offset", "total"}
    if endpoint != ENVELOPE:
        keep.add(ENDPOINT_TABLE[endpoint])
    mr = T.StructType([f for f in MRDATA.fields if f.name in keep])
    return T.StructType([T.StructField("MRData", mr), T.StructField(CORRUPT, S)])


def is_json_text(body: Column) -> Column:
    """Whether a body is exactly one JSON value, whatever its shape.

    An empty body, a body that is cut off, and text after the value are not.
    The parser stops at the end of the first value, so the body is read inside
    two brackets: what follows it then breaks the value or adds an element.
    """
    inside = F.try_parse_json(F.concat(F.lit("[["), body, F.lit("]]")))
    one = F.try_variant_get(inside, "$[1]", "variant").isNull() & F.try_variant_get(inside, "$[0][1]", "variant").isNull()
    return F.coalesce(inside.isNotNull() & one & (F.length(F.trim(body)) > 0), F.lit(False))


def parse_body(body: Column, endpoint: str | None = None) -> Column:
    """Parse a body into the document struct; what does not fit the schema is NULL.

    Whether a body is valid is a question of its own: see `is_json_text`.
    """
    return F.from_json(
        body, document_schema(endpoint), {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    )


def with_parsed(feed: DataFrame, endpoint: str | None = None) -> DataFrame:
    """Add `doc` (parsed body), `is_json` and `is_valid` (HTTP 200 and JSON)."""
    doc = parse_body(F.col("body"), endpoint)
    parsed = feed.withColumn("doc", doc)
    is_json = is_json_text(F.col("body"))
    return parsed.withColumns(
        {
            "is_json": F.coalesce(is_json, F.lit(False)),
            "is_valid": F.coalesce((F.col("http_status") == OK_STATUS) & is_json, F.lit(False)),
        }
    )


def latest_valid(feed: DataFrame, endpoint: str, keys: list[str]) -> DataFrame:
    """The latest valid fetch of each key for one endpoint.

    Latest means greatest `fetched_at`, ties to the greater `doc_id`. Picked
    with a grouped `max_by`, which reduces repeated fetches map-side. Validity
    is the first ordering key and is filtered after the pick, so each body is
    parsed once (a filter before it would be pushed below the parse and
    repeat it); a key with no valid fetch drops out.
    """
    docs = with_parsed(feed.filter(F.col("endpoint") == endpoint), endpoint)
    cols = [c for c in ["doc_id", "fetched_at", "page_offset", "round", "doc", "is_valid"] if c not in keys]
    picked = docs.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct("is_valid", "fetched_at", "doc_id")).alias("_d")
    )
    return picked.filter(F.col("_d.is_valid")).select(*keys, "_d.*").drop("is_valid")


SEASON_KEYS = ["series", "season"]
ROUND_KEYS = ["series", "season", "round"]
PAGE_KEYS = ["series", "season", "round", "page_offset"]
