"""Reading trip CSV files from storage, one delivery per file.

Files are read as text, which Spark splits across tasks, so a large monthly
file is parsed by many tasks at once. Each physical line becomes a row shaped
like ``trip_csv_lines``: the file name, the line text, a line id unique
within the read and the file's modification time as its arrival time. The
header line is recognised by its text and gets line number 1; the line numbers
of all others are not known and stay NULL. The rows then go through the same parser
as stored lines (``tripstar.sources.csv_lines``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HEADER_TEXT = r"^\x{FEFF}?VendorID,"


def file_lines(text: DataFrame, id_base: int = 0) -> DataFrame:
    """Lines of a text read (``value`` plus the ``_metadata`` column), headers included, so that a file without data shows too."""
    return text.select(
        (F.lit(id_base) + F.monotonically_increasing_id() + 1).cast("long").alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.when(F.col("value").rlike(HEADER_TEXT), 1).cast(T.IntegerType()).alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast(T.TimestampNTZType()).alias("arrived_at"),
    )


def read_csv_files(spark: SparkSession, path: str, id_base: int = 0) -> DataFrame:
    """Lines of every trip CSV file under ``path`` (a file, folder or glob).

    ``line_id`` values are unique and above ``id_base``, ascending within a
    file split, with gaps. Freeze the result before using the ids twice.
    """
    return file_lines(spark.read.text(path).select("value", "_metadata"), id_base)
