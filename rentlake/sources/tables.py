"""Reading the rental and sales tables.

``Tables`` opens ``<root>/<name>.parquet`` lazily, so that Catalyst prunes columns and
pushes filters into each scan. ``read_csv_table`` loads a CSV export with a declared
schema, never inferring types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV dialect that keeps every value exactly: standard double-quote quoting, blanks
# kept, a null written as an empty field and an empty string as "".
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

# Reading the same dialect back: the CSV parser hands an unquoted empty field over as
# ``nullValue`` and a quoted "" as ``emptyValue``; Spark then turns whatever equals
# ``nullValue`` into null. A marker no real value contains keeps the two apart, so empty
# fields load as null and "" as the empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": ""}

# Timestamp layout of the rental CSV exports: microseconds and a UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS XXX"


class Tables:
    """Named tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """The table, read with its declared schema when it has one."""
        from rentlake.schemas import TABLES

        reader = self.spark.read
        if name in TABLES:
            reader = reader.schema(TABLES[name])
        return reader.parquet(f"{self.root}/{name}.parquet")

    def as_delivered(self, name: str) -> DataFrame:
        """The table with the columns and types that its files have."""
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def stream(self, name: str, max_bytes_per_trigger: int = 256 * 1024**2) -> DataFrame:
        """The table as a streaming source; new files are picked up oldest first, as many per
        micro-batch as fit ``max_bytes_per_trigger``, at least one. Every micro-batch has fixed
        costs and rewrites the days it touches, so many small files are taken together.

        ``<name>.parquet`` may be one file or a folder of files; the brace glob makes the
        file source accept either."""
        schema = self.table(name).schema
        return (
            self.spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{self.root}/{{{name}.parquet}}")
        )

    def register_views(self, *names: str) -> None:
        """Register tables as temporary views so that SQL can address them by name."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)


def read_csv_table(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Read a CSV export with a header under a declared schema (no inference pass)."""
    opts = {**CSV_READ_OPTIONS, "timestampFormat": CSV_TIMESTAMP_FORMAT, "multiLine": "true", **options}
    return spark.read.schema(schema).options(**opts).csv(path)


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite", **options) -> None:
    """Write a table as CSV with a header in the same exact dialect."""
    opts = {**CSV_OPTIONS, "timestampFormat": CSV_TIMESTAMP_FORMAT, "quoteAll": "false", **options}
    df.write.mode(mode).options(**opts).csv(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing files or folders that match a path or glob, on any file system Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [str(f.getPath()) for f in found or []]
