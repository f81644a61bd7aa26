"""App log parsing and validation.

An *event* is a record with a valid JSON payload, a device id (``mid``) and a valid timestamp (``ts``).
An *entry* is an event that starts a visit: a page view with no previous page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.keys import topic_position
from tillstream.functions.payloads import (
    payload_digest,
    json_object,
    may_mention,
    surely_has_text,
    string_struct_type,
)
from tillstream.functions.reuse import built_once
from tillstream.functions.times import day_text, from_epoch_ms, format_hour
from tillstream.functions.values import parse_epoch_millis, non_empty
from tillstream.schemas import to_struct_ddl

# Signed-in user, area, channel and app version.
COMMON_FIELDS = ("uid", "ar", "ch", "vc")

# One row per event in the stored, flattened log.
FLAT_LOG_SCHEMA = {
    "partition_no": "int",
    "msg_offset": "bigint",
    "status": "string",
    **dict.fromkeys(("mid", *COMMON_FIELDS, "page_id", "last_page_id"), "string"),
    "ts": "bigint",
    "dt": "string",
    "hr": "string",
    "is_entry": "boolean",
}


@built_once
def _build_log_columns(
    fields: tuple[str, ...], time_zone: str
) -> tuple[Column, dict[str, Column], dict[str, Column]]:
    """Build expressions for the parsed body, the columns extracted from it, and the derived columns."""
    common_fields = ["mid", *(name for name in fields if name in COMMON_FIELDS)]
    page_fields = [
        "last_page_id",
        *(name for name in fields if name not in COMMON_FIELDS),
    ]
    body_schema = to_struct_ddl(
        {
            "common": string_struct_type(common_fields),
            "page": string_struct_type(page_fields),
            "ts": "string",
        }
    )
    ts = parse_epoch_millis("body.ts")
    status = (
        F.when(F.col("body").isNull(), "bad_json")
        .when(ts.isNull(), "bad_ts")
        .when(non_empty("body.common.mid").isNull(), "no_mid")
        .otherwise("ok")
    )
    extracted_cols = {
        "status": status,
        "ts": ts,
        "is_view": F.col("body.page").isNotNull(),
        **{name: F.col(f"body.common.{name}") for name in common_fields},
        **{name: F.col(f"body.page.{name}") for name in page_fields},
    }
    local_time = from_epoch_ms("ts", time_zone)
    derived_cols = {
        "dt": day_text(local_time),
        "hr": format_hour(local_time),
        "is_entry": F.expr("is_view AND last_page_id IS NULL AND status = 'ok'"),
    }
    return json_object("payload", body_schema), extracted_cols, derived_cols


def parse_log(records: DataFrame, *fields: str, time_zone: str = "UTC") -> DataFrame:
    """Parse every record and set its ``status``: 'ok' for valid events, else 'bad_json', 'bad_ts' or 'no_mid'.

    Always adds ``position``, ``mid``, ``ts``, ``dt``, ``hr``, ``last_page_id``, ``is_view`` and ``is_entry``.
    ``fields`` lists additional fields of the payload's ``common`` or ``page`` object; no others are decoded.
    """
    body, extracted_cols, derived_cols = _build_log_columns(fields, time_zone)
    with_position = records.withColumn("position", topic_position(records))
    return (
        with_position.withColumn("body", body)
        .withColumns(extracted_cols)
        .withColumns(derived_cols)
        .drop("body")
    )


def events(records: DataFrame, *fields: str, time_zone: str = "UTC") -> DataFrame:
    return parse_log(records, *fields, time_zone=time_zone).filter("status = 'ok'")


def _may_be_entry() -> Column:
    return ~surely_has_text("payload", "page", "last_page_id") & may_mention(
        "payload", "page"
    )


def entries(records: DataFrame, *fields: str, time_zone: str = "UTC") -> DataFrame:
    """Return entry events. Most records are later page views of a visit and are filtered out before parsing."""
    return parse_log(
        records.filter(_may_be_entry()), *fields, time_zone=time_zone
    ).filter("is_entry")


def flag_entries(records: DataFrame) -> DataFrame:
    """Return ``arrived_at`` and ``is_entry`` for every record, parsing only the payloads :func:`entries` would."""
    candidates = records.withColumn(
        "payload", F.when(_may_be_entry(), F.col("payload"))
    )
    return parse_log(candidates).select("arrived_at", "is_entry")


def searches(records: DataFrame) -> DataFrame:
    """Return the events that have a search ``keyword``."""
    return events(records.filter(may_mention("payload", "keyword")), "keyword").filter(
        "keyword IS NOT NULL"
    )


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that failed validation, with their status as ``reason``."""
    return parsed.filter("status != 'ok'").withColumnRenamed("status", "reason")


def drop_event_payloads(parsed: DataFrame) -> DataFrame:
    """Keep payloads only for rejected records, which makes a parsed batch much cheaper to cache."""
    return parsed.withColumn("payload", F.expr("if(status = 'ok', NULL, payload)"))


def deduplicate_by_payload(parsed: DataFrame, *columns: str) -> DataFrame:
    """Return one row of ``columns`` per distinct payload. The columns must depend only on the payload."""
    return (
        parsed.select(payload_digest("payload").alias("_payload"), *columns)
        .distinct()
        .drop("_payload")
    )
