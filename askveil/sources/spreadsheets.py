"""Read and write spreadsheet-compatible CSV files that round-trip strings losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# The worksheet row limit minus the header. It also keeps these non-splittable files small.
ROWS_PER_FILE = 1_048_575

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a DataFrame with a flat schema to a new folder as CSV."""
    writer = rows.write.options(
        **_CSV_OPTIONS, quoteAll="true", maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``write_csv`` output. Empty cells become empty strings, or null for non-string types."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine="true")
        .csv(path)
        .fillna("")
    )
