"""Text expressions for purchase lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def embedding_text(
    vendor: Column | str = "vendor_name", product: Column | str = "psg_description"
) -> Column:
    """Build the embedding model input for a purchase line. Null if the vendor or product is null."""
    return F.concat(vendor, F.lit("_"), product)


def loose_name(product: Column | str) -> Column:
    """Lowercase and trim a product name, since judges often change case and padding when quoting it."""
    return F.trim(F.lower(product))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct lowercase alphanumeric words in the text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
