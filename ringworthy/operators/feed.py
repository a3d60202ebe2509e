"""Parse and validate raw JSON ledger messages and turn them into ledger upserts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ringworthy.functions.exact import MONEY
from ringworthy.functions.json_objects import extract_scalar_fields
from ringworthy.operators.keys import latest, with_bloom_filter_match
from ringworthy.runtime.workers import ship_library

ID_FIELDS = ("txn_id", "account_id", "customer_id")
TRANSACTION_FIELDS = (*ID_FIELDS, "txn_date", "category", "amount", "channel")
MESSAGE_ORDER = ("sent_at", "message_id")

# Dates are yyyy-MM-dd. Amounts have up to 16 integer digits and up to two decimal places.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_AMOUNT_PATTERN = r"\A-?[0-9]{1,16}(\.[0-9]{1,2})?\z"

# Parse fields as variants because a typed schema would coerce between 7 and "7".
_PAYLOAD_SCHEMA = ", ".join(f"{name}: variant" for name in TRANSACTION_FIELDS)
_SENTINEL_SCHEMA = (
    f"items array<struct<{_PAYLOAD_SCHEMA}, _seal: string>>, damaged string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def _parse_strict_json(messages: DataFrame, payload: str, name: str) -> DataFrame:
    """Parse column ``payload`` into column ``name``; null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the
    payload is wrapped in an array and followed by a sentinel it cannot contain: its own hash. The
    sentinel is the second element only if nothing else follows the object. The parser also
    continues after an error inside a value, which is only reported in the corrupt-record column.
    """
    sentinel = F.md5(payload)
    wrapped = F.concat(
        F.lit('{"items":['), payload, F.lit(',{"_seal":"'), sentinel, F.lit('"}]}')
    )
    parsed = messages.withColumn(
        "parsed", F.from_json(wrapped, _SENTINEL_SCHEMA, _STRICT_JSON_OPTIONS)
    )
    is_valid = F.isnull("parsed.damaged") & (
        F.get("parsed.items", 1)["_seal"] == sentinel
    )
    return parsed.withColumn(name, F.when(is_valid, F.get("parsed.items", 0)))


def _normalise_payloads(payloads: pd.Series) -> pd.Series:
    return payloads.map(
        lambda text: extract_scalar_fields(text, TRANSACTION_FIELDS), na_action="ignore"
    )


def _with_parsed_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, falling back to a pandas UDF only for payloads that Spark's parser rejects."""
    ship_library(messages.sparkSession)
    unparsed_payload = F.when(
        F.isnull("first_reading") & F.is_valid_utf8("payload"), F.col("payload")
    )
    return (
        _parse_strict_json(messages, "payload", "first_reading")
        .withColumn(
            "simplified",
            F.pandas_udf(_normalise_payloads, StringType())(unparsed_payload),
        )
        .transform(_parse_strict_json, "simplified", "second_reading")
        .withColumn("fields", F.coalesce("first_reading", "second_reading"))
    )


def _extract_typed_field(name: str, json_type: str) -> Column:
    value = F.col("fields")[name]
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(json_type))


def _extract_matching_text(name: str, pattern: str) -> Column:
    text = _extract_typed_field(name, "STRING")
    return F.when(text.rlike(pattern), text)


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add a ``verdict`` and the ``TRANSACTION_FIELDS``, setting unparseable fields to null.

    Only invalid messages keep their payload. Never fails on a bad payload, and supports streaming.
    """
    typed = _with_parsed_fields(messages).withColumns(
        {name: _extract_typed_field(name, "BIGINT") for name in ID_FIELDS}
        | {
            "txn_date": _extract_matching_text("txn_date", _DATE_PATTERN).try_cast(
                "date"
            ),
            "category": _extract_typed_field("category", "STRING"),
            "amount": _extract_matching_text("amount", _AMOUNT_PATTERN).try_cast(MONEY),
            "channel": _extract_typed_field("channel", "STRING"),
        }
    )
    verdict = (
        F.when(F.isnull("fields"), "malformed")
        .when(F.greatest(*map(F.isnull, ID_FIELDS)), "bad_id")
        .when(F.isnull("txn_date"), "bad_date")
        .when(F.isnull("amount"), "bad_amount")
        .otherwise("ok")
    )
    validated = typed.select(
        *messages.columns, verdict.alias("verdict"), *TRANSACTION_FIELDS
    )
    return validated.withColumn(
        "payload", F.when(F.col("verdict") != "ok", F.col("payload"))
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid messages as typed transactions."""
    return validated.where(F.col("verdict") == "ok").select(
        "message_id", "sent_at", *TRANSACTION_FIELDS
    )


def get_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the invalid messages with their verdict and raw payload."""
    return validated.where(F.col("verdict") != "ok").select(
        "message_id", "sent_at", "verdict", "payload"
    )


def get_ledger_upserts(ledger: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the ledger rows that ``accepted`` messages insert or update.

    Each ledger row records the ``message_id`` that last wrote it, so stale or replayed messages
    are ignored. The ``stored`` column holds the date of the row being replaced.
    """
    candidates = with_bloom_filter_match(ledger, messages, "txn_id", "is_named").where(
        "is_named"
    )
    existing = candidates.select(
        "txn_id",
        F.struct("txn_date", "posted_at", "message_id", "origin").alias("stored"),
    )
    last_applied = F.struct(
        F.col("stored.posted_at").alias("sent_at"), "stored.message_id"
    )
    in_extract = F.col("stored.origin") != "inserted"
    return (
        latest(messages, ["txn_id"], MESSAGE_ORDER)
        .join(existing, "txn_id", "left")
        .where(
            F.isnull("stored.message_id") | (F.struct(*MESSAGE_ORDER) > last_applied)
        )
        .withColumn("origin", F.when(in_extract, "updated").otherwise("inserted"))
        .withColumnRenamed("sent_at", "posted_at")
    )
