"""Declared schemas of the raw logs and of the datasets the jobs produce."""

from pyspark.sql import types as T

PACKAGE = T.StructType([T.StructField("packageName", T.StringType())])

# Handset SDK log: one row per log record; `day` is the directory day and
# `source` the log family (ta, ad or ga).
DEVICE_LOG = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("seq", T.ArrayType(PACKAGE)),
        T.StructField("apps", T.MapType(T.LongType(), T.IntegerType())),
        T.StructField("info", T.StructType([T.StructField("model", T.StringType())])),
        T.StructField("day", T.DateType()),
        T.StructField("source", T.StringType()),
    ]
)

# Location log: one row per location ping with the place type (AOI label).
LOCATION_LOG = T.StructType(
    [
        T.StructField("tdid", T.StringType()),
        T.StructField("aoiLabel", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)

# Ad-SDK events, stored by arrival day and hour; receiveTime is epoch ms.
AD_EVENTS = T.StructType(
    [
        T.StructField("tdid", T.StringType()),
        T.StructField("receiveTime", T.LongType()),
        T.StructField("app", T.StructType([T.StructField("appName", T.StringType())])),
        T.StructField("day", T.DateType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

# Device registry: one row per device with one identifier array per type.
DEVICE_REGISTRY = T.StructType(
    [
        T.StructField("deviceId", T.StringType()),
        T.StructField("mac", T.ArrayType(T.StringType())),
        T.StructField("imei", T.ArrayType(T.StringType())),
        T.StructField("idfa", T.ArrayType(T.StringType())),
    ]
)

# Uploaded text lists (identifiers, seeds, prefixes): one raw line per row.
ID_LIST = T.StructType([T.StructField("value", T.StringType())])

# Text dictionaries and weight files as numbered lines (1-based line order).
NUMBERED_LINES = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]
)

APP_COUNT = T.StructType(
    [T.StructField("app", T.LongType()), T.StructField("n", T.IntegerType())]
)
COUNTS = T.ArrayType(APP_COUNT)

TIMELINE_ENTRY = T.StructType(
    [T.StructField("day_index", T.IntegerType()), T.StructField("counts", COUNTS)]
)

FEATURE_TABLE = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("features", T.ArrayType(T.IntegerType())),
    ]
)

TIMELINE = T.ArrayType(TIMELINE_ENTRY)


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    """Types equal up to nullability; struct fields matched by name."""
    if isinstance(declared, T.StructType):
        if not isinstance(found, T.StructType):
            return False
        fields = {f.name: f.dataType for f in found.fields}
        return all(f.name in fields and _same_type(fields[f.name], f.dataType) for f in declared.fields)
    if isinstance(declared, T.ArrayType):
        return isinstance(found, T.ArrayType) and _same_type(found.elementType, declared.elementType)
    if isinstance(declared, T.MapType):
        return (
            isinstance(found, T.MapType)
            and _same_type(found.keyType, declared.keyType)
            and _same_type(found.valueType, declared.valueType)
        )
    return found == declared


def schema_mismatches(found: T.StructType, declared: T.StructType) -> list[str]:
    """Declared columns that the data lacks or stores with another type."""
    have = {f.name: f.dataType for f in found.fields}
    out = []
    for f in declared.fields:
        if f.name not in have:
            out.append(f"{f.name}: missing")
        elif not _same_type(have[f.name], f.dataType):
            out.append(f"{f.name}: {have[f.name].simpleString()} instead of {f.dataType.simpleString()}")
    return out
