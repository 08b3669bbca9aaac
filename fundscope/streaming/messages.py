"""Message serialization, parsing, validation and tagging for batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from fundscope.functions.keywords import TEXT_FIELDS, Taxonomy
from fundscope.functions.literals import literal_array
from fundscope.operators.documents import (
    extract_json_value,
    is_valid_json,
    with_column_computed_once,
    with_parsed_json,
)
from fundscope.operators.pages import POSITION_COLUMNS
from fundscope.operators.records import (
    RECORD_SCHEMA,
    REJECT_REASONS,
    decode_texts,
    is_funded_by,
    is_valid,
    validate_records,
)
from fundscope.operators.tagging import add_load_metadata, tag_records
from fundscope.settings import Settings
from fundscope.sources.topics import SOURCE_HEADERS
from fundscope.tables import MESSAGE_ID

# Maps each source column to its JSON field name in a project message.
MESSAGE_FIELDS = {
    "project_id": "id",
    "title": "title",
    "status": "status",
    "lead_funder": "leadFunder",
    "grant_category": "grantCategory",
    **TEXT_FIELDS,
    "start_ms": "start",
    "end_ms": "end",
}

MESSAGE_ERRORS = {
    "not_json": "the value is not one complete JSON value",
    **REJECT_REASONS,
}
UNKNOWN_KEY = "unknown"

_ERRORS_WITHOUT_ID = ("not_json", "not_object", "bad_id")


def _json_object(*fields: Column) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def project_messages(records: DataFrame, settings: Settings) -> DataFrame:
    """Serialize valid listing records as messages keyed by project ID, with position headers."""
    return decode_texts(records).select(
        *POSITION_COLUMNS,
        col("project_id").alias("msg_key"),
        _json_object(
            *(expr(f"{c} AS `{name}`") for c, name in MESSAGE_FIELDS.items())
        ).alias("msg_value"),
        lit(settings.run_at).alias("sent_at"),
        expr(
            "map('page_no', string(page_no), 'record_pos', string(record_pos)) AS headers"
        ),
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate messages, adding reject_reason and the typed record columns."""
    parsed = with_parsed_json(messages, "msg_value")
    validated = validate_records(
        with_column_computed_once(
            parsed, "record", extract_json_value("", RECORD_SCHEMA)
        )
    )
    reason = when(is_valid_json(), col("reject_reason")).otherwise("not_json")
    return validated.withColumn("reject_reason", reason).drop("_framed", "_seal")


def tag_messages(messages: DataFrame, taxonomy: Taxonomy) -> DataFrame:
    """Apply `validate_messages` and add a `tags` array, which is empty for invalid messages."""
    return tag_records(validate_messages(messages), taxonomy, only=is_valid())


def tag_messages_with_lineage(
    messages: DataFrame, taxonomy: Taxonomy, settings: Settings
) -> DataFrame:
    """Tag messages for a raw tag table, adding load metadata, the message ID and any fix_no."""
    fix_no = (
        "fix_no" if "fix_no" in messages.columns else expr("bigint(NULL) AS fix_no")
    )
    with_metadata = add_load_metadata(
        tag_messages(messages, taxonomy), settings, ["msg_offset"]
    )
    return with_metadata.withColumn("source_message", struct(*MESSAGE_ID, fix_no))


def funder_signals(messages: DataFrame, taxonomy: Taxonomy, funder: str) -> DataFrame:
    """Return the valid messages for `funder`, each with a `tags` array."""
    return tag_records(
        validate_messages(messages).filter(is_valid() & is_funded_by(funder)), taxonomy
    )


def dead_letters(validated: DataFrame) -> DataFrame:
    """Wrap each invalid payload and its error in a dead letter, keyed by project ID if known."""
    reason = col("reject_reason")
    error_descriptions = map_from_arrays(
        literal_array(MESSAGE_ERRORS, "string"),
        literal_array(MESSAGE_ERRORS.values(), "string"),
    )
    has_id = ~reason.isin(*_ERRORS_WITHOUT_ID) & (col("project_id") != "")
    return validated.filter(~is_valid()).select(
        *MESSAGE_ID,
        when(has_id, col("project_id")).otherwise(UNKNOWN_KEY).alias("msg_key"),
        _json_object(
            col("msg_value").alias("original"),
            error_descriptions[reason].alias("error"),
            reason.alias("error_type"),
        ).alias("msg_value"),
        "sent_at",
        expr(SOURCE_HEADERS).alias("headers"),
    )


def parse_dead_letters(messages: DataFrame) -> DataFrame:
    """Parse dead letters into columns and deduplicate them by source partition and offset."""
    payload = from_json("msg_value", "original string, error string, error_type string")
    parsed = messages.withColumn("letter", payload).selectExpr(
        "bigint(nvl(headers['source_partition'], '0')) AS msg_partition",
        "bigint(headers['source_offset']) AS msg_offset",
        "msg_key AS dead_key",
        "letter.original",
        "letter.error_type",
        "letter.error AS error_text",
    )
    return parsed.dropDuplicates(list(MESSAGE_ID))
