"""Parse and validate judge replies: single JSON objects with `outliers`, `is_outlier` and `reason`.

Model output often deviates from this schema, so all functions accept arbitrary text without raising.
Only top-level keys are read. They are case-sensitive, and duplicate keys resolve to the last value.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from oddspend.functions.text import loose_name

# Accepted verdict literals, in lower case.
_TRUE_LITERALS = ("true", "1", "1.0")
_FALSE_LITERALS = ("false", "0", "0.0")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_WHITE_SPACE = " \t\r\n"
_CODE_FENCE_PATTERN = r"(?is)\A```(?:json)?(.*)```\z"

# Captures an entire key as group 1, or just the two quotes of a string value as groups 2 and 3.
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_KEY_OR_STRING = rf'("{_STRING_BODY}")(?=\s*:)|("){_STRING_BODY}(")'

# Captures everything before the next unquoted number as group 1, and the number as group 2.
_NEXT_NUMBER = rf'\G((?:"{_STRING_BODY}"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)'

# Matches the output of Spark's parser for numbers whose original formatting it does not preserve.
_NORMALISED_NUMBER_PATTERN = r'\A(0|-?[0-9]+\.[0-9]+(E-?[0-9]+)?|"?-?Infinity"?)\z'

# Randomly generated so that a reply cannot spoof it.
_SENTINEL = uuid4().hex


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def _parse_json_entries(text: Column | str) -> Column:
    """Parse text into (key, value) entries. Null unless the text is exactly one strict JSON object.

    String values are decoded; other values are returned as JSON text. Spark ignores content after the first
    value, so the text is wrapped in an array and followed by a sentinel. If the sentinel is parsed as the
    second and last element, the object had no trailing content.
    """
    # Parse failures are slow, so skip text that is obviously not an object.
    in_braces = F.btrim(text, F.lit(_WHITE_SPACE)).like("{%}")
    wrapped_json = F.when(
        in_braces, F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL}":0}}]'))
    )
    return _let(
        F.from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        lambda objects: F.when(
            (F.array_size(objects) == 2)
            & F.map_contains_key(F.get(objects, 1), _SENTINEL),
            F.map_entries(F.get(objects, 0)),
        ),
    )


def _parse_masked_entries(text: Column | str) -> Column:
    """Parse the entries with all string values masked as '', which distinguishes strings from other JSON types."""
    masked_json = F.regexp_replace(text, _KEY_OR_STRING, "$1$2$3")
    return F.map_entries(F.from_json(masked_json, "map<string,string>"))


def _has_key(entries: Column, key: str) -> Column:
    return F.array_contains(entries["key"], key)


def _get_value(entries: Column, key: str) -> Column:
    """Return the value of the last entry with the given key."""
    return F.try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), F.lit(-1)
    )["value"]


def _parse_json_array(value: Column) -> Column:
    """Parse a JSON array into an array of strings."""
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))


def _get_number(masked_entries: Column, key: str) -> Column:
    """Return the key's value if it is an unquoted JSON number, otherwise null."""
    return _get_value(masked_entries, key).try_cast("double")


def _parse_verdict(text: Column | str, entries: Column) -> Column:
    """Parse `is_outlier`. Common literals are read from `entries`; only others, such as 1e0, need a second parse."""
    literal = F.translate(_get_value(entries, "is_outlier"), "TRUEFALS", "truefals")
    number = _get_number(_parse_masked_entries(text), "is_outlier")
    return (
        F.when(entries.isNull(), None)
        .when(~_has_key(entries, "is_outlier") | literal.isin(*_FALSE_LITERALS), 0)
        .when(literal.isin(*_TRUE_LITERALS), 1)
        .otherwise(
            _let(number, lambda value: F.when(value == 0, 0).when(value == 1, 1))
        )
    )


def is_json_object(text: Column | str) -> Column:
    """Return whether the text is exactly one strict JSON object, ignoring surrounding whitespace."""
    return _parse_json_entries(text).isNotNull()


def verdict(text: Column | str) -> Column:
    """Return `is_outlier` normalised to 1 or 0. A missing key gives 0; an invalid value or reply gives null."""
    return _let(
        _parse_json_entries(text), lambda entries: _parse_verdict(text, entries)
    )


def parse_reply(text: Column | str) -> Column:
    """Parse a reply into a struct of is_outlier, reason and outliers. Null if the text is malformed.

    Where a string is expected, non-string values are returned as JSON text.
    """
    quoted_entries = _parse_json_entries(F.regexp_replace(text, _NEXT_NUMBER, '$1"$2"'))

    def restore_number_format(values: Column, quoted_values: Column) -> Column:
        """Restore the original number formatting. The extra parse only runs if a value looks like a normalised number."""
        restored = F.zip_with(
            values,
            quoted_values,
            lambda value, raw: F.when(
                value.rlike(_NORMALISED_NUMBER_PATTERN), raw
            ).otherwise(value),
        )
        return F.when(
            F.exists(values, lambda value: value.rlike(_NORMALISED_NUMBER_PATTERN)),
            restored,
        ).otherwise(values)

    def build_reply_struct(entries: Column) -> Column:
        reason = restore_number_format(
            *(
                F.array(_get_value(parsed, "reason"))
                for parsed in (entries, quoted_entries)
            )
        )[0]
        quoted_items = _parse_json_array(_get_value(quoted_entries, "outliers"))
        items = _let(
            _parse_json_array(_get_value(entries, "outliers")),
            lambda parsed: restore_number_format(parsed, quoted_items),
        )
        is_array = _get_value(_parse_masked_entries(text), "outliers").startswith("[")
        reply = F.struct(
            _parse_verdict(text, entries).alias("is_outlier"),
            reason.alias("reason"),
            F.when(is_array, items).alias("outliers"),
        )
        return F.when(entries.isNotNull(), reply)

    return _let(_parse_json_entries(text), build_reply_struct)


def extract_outlier_items(text: Column | str) -> Column:
    """Return the string elements of `outliers`, or null if it is missing or not an array."""

    def extract_strings(entries: Column) -> Column:
        items = F.zip_with(
            _parse_json_array(_get_value(entries, "outliers")),
            _let(
                _get_value(_parse_masked_entries(text), "outliers"), _parse_json_array
            ),
            lambda item, masked_item: F.when(masked_item == "", item),
        )
        return F.filter(items, F.isnotnull)

    return _let(_parse_json_entries(text), extract_strings)


def extract_flagged_names(text: Column | str) -> Column:
    """Return the distinct flagged product names, normalised with `loose_name`. Null unless the verdict is 1."""
    return F.when(
        verdict(text) == 1,
        F.array_distinct(F.transform(extract_outlier_items(text), loose_name)),
    )


def schema_violations(text: Column | str) -> Column:
    """Validate a reply against the judge's response schema and return the names of all failed checks."""

    def find_violations(masked_entries: Column) -> Column:
        items = _parse_json_array(_get_value(masked_entries, "outliers"))
        number = _get_number(masked_entries, "is_outlier")
        only_strings = F.forall(
            items, lambda masked_item: masked_item.eqNullSafe("")
        ).eqNullSafe(True)
        checks = {
            "outliers_missing": ~_has_key(masked_entries, "outliers"),
            "reason_missing": ~_has_key(masked_entries, "reason"),
            "outliers_type": _has_key(masked_entries, "outliers") & ~only_strings,
            "reason_type": _has_key(masked_entries, "reason")
            & ~_get_value(masked_entries, "reason").eqNullSafe(""),
            "is_outlier_value": _has_key(masked_entries, "is_outlier")
            & ~(number.eqNullSafe(0) | number.eqNullSafe(1)),
            "contradiction": number == (F.array_size(items) == 0).cast("int"),
        }
        return F.filter(
            F.array(*(F.when(failed, name) for name, failed in checks.items())),
            F.isnotnull,
        )

    return F.when(
        is_json_object(text), _let(_parse_masked_entries(text), find_violations)
    ).otherwise(F.lit(["not_json_object"]))


def strip_code_fence(text: Column | str) -> Column:
    """Return the contents of a Markdown code fence that wraps the entire text, or null if there is none."""
    trimmed = F.btrim(text, F.lit(_WHITE_SPACE))
    return F.when(
        trimmed.rlike(_CODE_FENCE_PATTERN),
        F.btrim(F.regexp_extract(trimmed, _CODE_FENCE_PATTERN, 1), F.lit(_WHITE_SPACE)),
    )


def serialise_reply(outliers: Column, is_outlier: Column, reason: Column) -> Column:
    """Serialise the fields as a well-formed JSON reply, for judges that are not chat models."""
    fields = (
        outliers.alias("outliers"),
        is_outlier.cast("int").alias("is_outlier"),
        reason.alias("reason"),
    )
    return F.to_json(F.struct(*fields))


def response_or_error(
    response_col: str = "response", error_col: str = "error"
) -> Column:
    """Return the response, or 'Error: <message>' if the request failed or the response is malformed."""
    error_message = F.coalesce(
        error_col, F.when(~is_json_object(response_col), "unreadable reply")
    )
    return F.coalesce(F.concat(F.lit("Error: "), error_message), response_col)
