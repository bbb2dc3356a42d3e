"""Validate the collector's raw JSON lines against the event schema."""

from collections.abc import Mapping
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    schema_of_variant,
    when,
    xxhash64,
)

from eventlens.functions.dates import to_interval
from eventlens.sources.json_lines import project_json_fields
from eventlens.sources.schemas import EVENTS_SCHEMA, LONG

# Maximum time a client's clock may run ahead of the collector's.
CLOCK_SKEW_TOLERANCE = timedelta(hours=24)

# Spark rejects non-integers for a bigint but coerces any value to a string. String and timestamp
# fields are therefore parsed as variants, which preserve their JSON type.
_FIELD_TYPES = {
    field.name: "bigint" if field.dataType == LONG else "variant"
    for field in EVENTS_SCHEMA
}
# Spark's parser is limited to 1,000 digits, 1,000 nesting levels and 50,000 characters per key.
_MAX_SAFE_LINE_BYTES = 1000
_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def validate_lines(feed_df: DataFrame) -> DataFrame:
    """Add a validation ``outcome`` and the typed event columns, null unless it is ``stored``.

    Invalid lines get the first outcome that applies:

    * ``bad_json``: the body is not exactly one JSON object.
    * ``bad_type``: a numeric field is not a 64-bit JSON integer, or a name or time is not a string.
    * ``no_user``: ``user_id`` is missing or null.
    * ``bad_time``: ``event_time`` is missing, is not a valid timestamp like ``2024-04-05T09:30:00``,
      or is more than :data:`CLOCK_SKEW_TOLERANCE` after the line was received.
    """
    body = col("parsable")
    record = get("parsed.items", 0)
    variant_fields = [
        name for name, data_type in _FIELD_TYPES.items() if data_type == "variant"
    ]
    event_cols = {name: record[name] for name in EVENTS_SCHEMA.names}
    event_cols |= {name: record[name].try_cast("string") for name in variant_fields}
    type_mismatches = (
        ~schema_of_variant(record[name]).isin("STRING", "VOID")
        for name in variant_fields
    )
    raw_time = col("event_time")
    parsed_time = when(
        raw_time.rlike(_TIME_PATTERN), raw_time.try_cast("timestamp_ntz")
    )

    # Reparse only failed lines, without the event fields, to tell type errors from malformed JSON.
    parse_error = when(
        _is_single_json_object(_parse_json_line(body, {}), body), "bad_type"
    ).otherwise("bad_json")
    outcome = (
        when(~_is_single_json_object(col("parsed"), body), parse_error)
        .when(greatest(*type_mismatches), "bad_type")
        .when(col("user_id").isNull(), "no_user")
        .when(
            col("event_time") <= col("received_at") + to_interval(CLOCK_SKEW_TOLERANCE),
            "stored",
        )
        .otherwise("bad_time")
    )
    # Exploding a one-element array blocks predicate pushdown, which would reparse for each filter.
    return (
        feed_df.withColumn("parsable", _shrink_to_parser_limits(col("body")))
        .withColumn("parsed", explode(array(_parse_json_line(body, _FIELD_TYPES))))
        .withColumns(event_cols)
        .withColumn("event_time", parsed_time)
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(col("outcome") == "stored", col(name)) for name in event_cols}
        )
        .drop("parsable", "parsed")
    )


def _shrink_to_parser_limits(body: Column) -> Column:
    """Shorten a body that fails only because of parser limits, preserving its validation outcome."""

    @arrow_udf("string")
    def shorten(lines: pa.Array) -> pa.Array:
        projected_lines = (
            line and project_json_fields(line, _FIELD_TYPES)
            for line in lines.to_pylist()
        )
        return pa.array(projected_lines, pa.string())

    needs_fallback = (
        octet_length(body) > _MAX_SAFE_LINE_BYTES
    ) & ~_is_single_json_object(_parse_json_line(body, {}), body)
    return coalesce(shorten(when(needs_fallback, body)), body)


def _parse_json_line(body: Column, field_types: Mapping[str, str]) -> Column:
    """Parse a JSON line into ``items[0]``.

    ``from_json`` ignores content after the first value. To detect it, the line is wrapped in an
    array followed by its checksum, which lands in ``items[1]`` only if the line is a single value.
    """
    fields_ddl = "".join(
        f"{name}: {data_type}, " for name, data_type in field_types.items()
    )
    schema = f"items array<struct<{fields_ddl}_line_hash: string>>, broken string"
    prefix, separator, suffix = map(lit, ('{"items":[', ',{"_line_hash":"', '"}]}'))
    return from_json(
        concat(prefix, body, separator, _line_checksum(body), suffix),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _line_checksum(body: Column) -> Column:
    return F.hex(xxhash64(body))


def _is_single_json_object(parsed: Column, body: Column) -> Column:
    record = get(parsed["items"], 0)
    checksum = get(parsed["items"], 1)["_line_hash"]
    return (
        parsed["broken"].isNull()
        & record.isNotNull()
        & checksum.eqNullSafe(_line_checksum(body))
    )
