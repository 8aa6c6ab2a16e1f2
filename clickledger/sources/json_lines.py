"""Strict parsing of the live feed's JSON Lines files.

Spark's JSON reader is too permissive for a load that must reject malformed lines: it coerces
numbers to strings, parses timestamps leniently and ignores trailing content. Parsing into a variant
preserves each field's JSON type, so it can be validated against the declared log schema.
"""

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources.schemas import LOG_FIELDS

REQUIRED_FIELDS = ("event_id", "event_timestamp", "ingested_at")

# An ISO-8601 timestamp with up to six fractional digits and an explicit UTC offset.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)\z"
)
_BLANK_LINE_PATTERN = r"\A[ \t]*\z"
_OBJECT_START_PATTERN = r"\A\s*\{"


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines at ``path`` into ``file_name`` and ``payload`` columns."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_name", "value AS payload"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the ten log fields, adding a ``reason`` for rejected lines.

    The reason is the first match among ``blank``, ``not_an_object``, ``missing_field`` and
    ``bad_value``. Field values are undefined for rejected lines.
    """
    # The parser stops after the first complete value. To detect trailing content, wrap the line in
    # an array with its own hash as a sentinel, then check that the sentinel is the second element.
    sentinel = "string(xxhash64(payload))"
    is_single_value = f"try_variant_get(_sealed, '$[1]', 'string') <=> {sentinel}"
    is_object = f"payload RLIKE r'{_OBJECT_START_PATTERN}' AND {is_single_value}"
    is_absent = {
        name: f"coalesce(_type_{name}, 'VOID') = 'VOID'" for name in LOG_FIELDS
    }
    has_missing_field = " OR ".join(is_absent[name] for name in REQUIRED_FIELDS)
    has_bad_value = " OR ".join(
        f"({name} IS NULL AND NOT {is_absent[name]})" for name in LOG_FIELDS
    )
    reason_sql = f"""
        CASE
            WHEN payload IS NULL OR payload RLIKE r'{_BLANK_LINE_PATTERN}' THEN 'blank'
            WHEN NOT ({is_object}) THEN 'not_an_object'
            WHEN {has_missing_field} THEN 'missing_field'
            WHEN {has_bad_value} THEN 'bad_value'
        END AS reason
    """
    field_exprs = (
        f"try_variant_get(_sealed, '$[0].{name}') AS _json_{name}"
        for name in LOG_FIELDS
    )
    type_exprs = (
        f"schema_of_variant(_json_{name}) AS _type_{name}" for name in LOG_FIELDS
    )
    return (
        lines.selectExpr(
            "*",
            f"try_parse_json(concat('[', payload, ',', {sentinel}, ']')) AS _sealed",
        )
        .selectExpr("*", *field_exprs)
        .selectExpr("*", *type_exprs)
        .selectExpr(
            "*", *(_cast_field_sql(name, dtype) for name, dtype in LOG_FIELDS.items())
        )
        .selectExpr(*lines.columns, *LOG_FIELDS, reason_sql)
    )


def _cast_field_sql(name: str, dtype: str) -> str:
    """Build SQL that casts a field to ``dtype``, or yields null if its JSON value is invalid."""
    json_value = f"_json_{name}"
    json_type = f"_type_{name}"
    text = f"try_cast({json_value} AS STRING)"
    value = f"try_cast({text if dtype == 'TIMESTAMP' else json_value} AS {dtype})"
    type_checks = {
        "STRING": f"{json_type} = 'STRING'",
        "BIGINT": f"{json_type} = 'BIGINT'",
        "DOUBLE": f"{json_type} RLIKE '^(BIGINT|DECIMAL|DOUBLE)' AND abs({value}) < double('inf')",
        "TIMESTAMP": f"{json_type} = 'STRING' AND {text} RLIKE r'{_TIMESTAMP_PATTERN}'",
    }
    return f"if({type_checks[dtype]}, {value}, NULL) AS {name}"
