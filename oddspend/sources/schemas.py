"""Input table schemas and the schema validation that every stage runs on its input."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Columns that the stages add to purchase lines.
TEXT_COLUMN = "embedding_input_string"
VECTOR_COLUMN = "embedding_output"
ERROR = "reconstruction_error"

# Sort order for both models' call logs: by timestamp, with the call id as the tiebreaker.
CALL_ORDER = ("called_at", "call_id")

_LINE_SCHEMA = (
    "line_id bigint, order_id bigint, vendor_name string, psg_description string, "
    "cost_centre string, amount decimal(14,2), ordered_at timestamp"
)

SCHEMAS = {
    "purchase_orders": f"{_LINE_SCHEMA}, loaded_at timestamp",
    "embedded_orders": f"{_LINE_SCHEMA}, embedding_output array<double>",
    "order_changes": f"change_id bigint, op string, changed_at timestamp, {_LINE_SCHEMA}",
    "embedding_replies": (
        "call_id bigint, called_at timestamp, input_text string, embedding array<double>, error string"
    ),
    "line_audits": "audit_id bigint, line_id bigint, audited_at timestamp, ground_truth int",
    "judge_requests": (
        "request_id bigint, vendor string, submitted_at timestamp, "
        "products array<string>, products_text string"
    ),
    "judge_replies": (
        "call_id bigint, request_id bigint, vendor string, model_version string, "
        "called_at timestamp, response string, error string"
    ),
    "judge_batch_replies": (
        "call_id bigint, vendor string, batch_no int, model_version string, "
        "called_at timestamp, response string, error string"
    ),
    "labelled_vendors": (
        "case_id bigint, vendor string, labelled_at timestamp, products array<string>, ground_truth int"
    ),
    "judge_models": (
        "model_version string, model_name string, max_tokens int, "
        "prompt_template string, response_format string"
    ),
}


class SchemaError(ValueError):
    """Raised when a stage's input is missing a column or has a column of the wrong type."""


def require_columns(df: DataFrame, expected_schema: str, stage: str) -> DataFrame:
    """Return `df` if it has the columns in `expected_schema` (DDL), or raise SchemaError listing every mismatch."""
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    mismatches = []
    for field in StructType.fromDDL(expected_schema):
        actual_type = actual_types.get(field.name.lower())
        expected_type = field.dataType.simpleString()
        if actual_type is None:
            mismatches.append(f"{field.name} ({expected_type}) is missing")
        elif actual_type != expected_type:
            mismatches.append(f"{field.name} is {actual_type}, not {expected_type}")
    if mismatches:
        raise SchemaError(f"Bad input for {stage}: {'; '.join(mismatches)}")
    return df


def make_unique_column_name(name: str, prefix: str, columns: Iterable[str]) -> str:
    """What to call a new column: `name`, with the prefix added as often as it takes to spare the caller's own."""
    existing_name = find_added_column_name(name, prefix, columns)
    return prefix + existing_name if existing_name else name


def find_added_column_name(
    name: str, prefix: str, columns: Iterable[str]
) -> str | None:
    """Return the column name most recently generated by `make_unique_column_name`, if any."""
    candidates = (
        column.lower()
        for column in columns
        if re.fullmatch(f"({prefix})*{name}", column.lower())
    )
    return max(candidates, key=len, default=None)
