"""Read and write purchase line exports in various file formats."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oddspend.sources.schemas import SCHEMAS, require_columns

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Override Spark's defaults, which trim whitespace, round to milliseconds and conflate null with the empty string.
_WRITE_OPTIONS = {
    "csv": _CSV_OPTIONS | _TIMESTAMP_OPTIONS | {"lineSep": "\n"},
    "json": _TIMESTAMP_OPTIONS | {"ignoreNullFields": False},
}
_READ_OPTIONS = {
    # Unquoted empty fields are read as null. A random nullValue sentinel preserves "" and all other strings.
    "csv": _CSV_OPTIONS
    | {"multiLine": True, "nullValue": uuid4().hex, "mode": "FAILFAST"},
    "json": {"primitivesAsString": True, "mode": "FAILFAST"},
}


@dataclass(frozen=True)
class Export:
    """A file or directory in a Spark-supported format. `options` override the library's read and write defaults."""

    location: str
    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, lines: DataFrame) -> None:
        """Write lines so that they round-trip losslessly through `read`. The location must not already exist."""
        lines.write.save(
            self.location,
            self.format,
            **{**_WRITE_OPTIONS.get(self.format, {}), **self.options},
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the export using the purchase_orders schema, preserving extra columns and adding `source_format`.

        Columns are matched by name. vendor_name and psg_description are required unless the export is empty; other
        missing columns are filled with null. Malformed records or values fail the job rather than becoming null.
        """
        lines = spark.read.load(
            self.location,
            self.format,
            **{**_READ_OPTIONS.get(self.format, {}), **self.options},
        )
        if lines.columns:
            require_columns(
                lines,
                "vendor_name string, psg_description string",
                f"the export {self.location}",
            )
        schema = StructType.fromDDL(SCHEMAS["purchase_orders"])
        input_cols = set(map(str.lower, lines.columns))
        typed_cols = (
            (F.col(column.name) if column.name in input_cols else F.lit(None))
            .cast(column.dataType)
            .alias(column.name)
            for column in schema
        )
        extra_cols = (
            name for name in lines.columns if name.lower() not in schema.names
        )
        return lines.select(*typed_cols, *extra_cols).withColumn(
            "source_format", F.lit(self.format)
        )
