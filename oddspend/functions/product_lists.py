"""Parse product lists supplied as arrays or strings. Strings are only parsed, never evaluated as code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long lists.
_SPACE = r"[ \t\r\n]*+"
_ESCAPE = r"""\\(?:["'\\/bfnrt]|u[0-9a-fA-F]{4})"""
_ITEM = rf"""(?:"(?:[^"\\]++|{_ESCAPE})*+"|'(?:[^'\\]++|{_ESCAPE})*+'){_SPACE}"""
_LIST = rf"\A{_SPACE}\[{_SPACE}(?:{_ITEM}(?:,{_SPACE}{_ITEM})*+)?+\]{_SPACE}\z"

_LENIENT_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
}


def list_source(array_col: str = "products", text_col: str = "products_text") -> Column:
    """Return the source of a request's product list: 'array', 'text', 'missing' or 'unreadable'."""
    return (
        F.when(F.isnotnull(array_col), "array")
        .when(F.isnull(text_col), "missing")
        .when(F.col(text_col).rlike(_LIST), "text")
        .otherwise("unreadable")
    )


def parse_product_list(
    array_col: str = "products", text_col: str = "products_text"
) -> Column:
    """Return a request's non-null products in order, or null if the list is missing or malformed.

    The array takes precedence over the text, which must be exactly one bracketed list of quoted strings.
    """
    parsed = F.when(
        F.col(text_col).rlike(_LIST),
        F.from_json(text_col, "array<string>", _LENIENT_JSON_OPTIONS),
    )
    return F.filter(F.coalesce(array_col, parsed), F.isnotnull)
