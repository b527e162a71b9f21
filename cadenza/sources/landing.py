"""The landing zone: dated folders of CSV play files.

Files land as ``<root>/year=Y/month=M/day=D/stream_data_*.csv`` with the header
``user_id,track_id,listen_time``. The reader declares the schema instead of
inferring it, checks every file's header against it (a reordered header fails
rather than silently swapping columns), turns fields that do not parse into
nulls, and recovers the landing date from the folder names. Selecting one
landing day prunes the listing to that folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions import landing_date as landing_date_col
from cadenza.schemas import LANDING_CSV, LANDING_PARTITIONS
from cadenza.sources import fs

FILE_GLOB = "stream_data_*.csv"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _csv_reader(spark: SparkSession, schema: T.StructType, time_zone: str):
    return (spark.read.schema(schema)
            .option("header", "true")
            .option("enforceSchema", "false")
            .option("mode", "PERMISSIVE")
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("timeZone", time_zone)
            .option("escape", '"')
            # A pruned read would compare only the chosen columns' names with the header.
            .option("columnPruning", "false")
            .option("pathGlobFilter", FILE_GLOB))


def _day_folders(spark: SparkSession, root: str, day: dt.date) -> list[str]:
    """The day's folders, with or without leading zeros; the plain name if none exists."""
    names = [f"{root.rstrip('/')}/year={day.year}/month={month}/day={number}"
             for month in dict.fromkeys((f"{day.month}", f"{day.month:02}"))
             for number in dict.fromkeys((f"{day.day}", f"{day.day:02}"))]
    return [name for name in names if fs.exists(spark, name)] or names[:1]


def read_landing_csv(spark: SparkSession, root: str, landing_date: str | dt.date | None = None,
                     schema: T.StructType = LANDING_CSV, with_arrival: bool = False,
                     time_zone: str = "UTC", bad_line: str | None = None) -> DataFrame:
    """Plays from the landing zone, one row per CSV data line.

    Output columns: the declared CSV columns, ``year, month, day`` from the
    folders and ``source_file``, the landed file's name; with ``with_arrival``
    also ``arrived_at``, the file's modification time. With ``landing_date``
    only that day's folder is listed and read. Times in the files are read in
    ``time_zone`` (UTC by default), whatever the session time zone. ``bad_line`` names
    a column of ``schema`` that takes the text of lines that do not parse.
    """
    full_schema = T.StructType(schema.fields + LANDING_PARTITIONS.fields)
    reader = _csv_reader(spark, full_schema, time_zone).option("basePath", root)
    if bad_line:
        reader = reader.option("columnNameOfCorruptRecord", bad_line)
    if landing_date is not None:
        day = dt.date.fromisoformat(str(landing_date))
        df = reader.csv(_day_folders(spark, root, day))
    else:
        df = reader.csv(root)
    names = [f.name for f in schema.fields] + ["year", "month", "day"]
    extra = [F.col("_metadata.file_modification_time").alias("arrived_at")] if with_arrival else []
    return df.select(*names, F.col("_metadata.file_name").alias("source_file"), *extra)


def read_landing_lines(spark: SparkSession, root: str, landing_date: str | dt.date | None = None,
                       time_zone: str = "UTC") -> tuple[DataFrame, DataFrame]:
    """The landing zone's plays that parse, and the lines that do not.

    A line is bad if its number of fields is wrong or a field that is not empty has no
    value of its type. Plays are as from ``read_landing_csv`` with their arrival. Bad
    lines have ``landing_date``, ``source_file``, ``line`` (its text without line end)
    and ``reason``: the first of ``field_count``, ``user_id`` and ``listen_time``.
    """
    raw = T.StructField("_line", T.StringType())
    declared = T.StructType([*LANDING_CSV.fields, raw])
    rows = read_landing_csv(spark, root, landing_date, declared, with_arrival=True, time_zone=time_zone, bad_line=raw.name)
    # Commas inside quotes separate nothing.
    separators = F.regexp_replace("_line", '"(?:[^"]|"")*"', "")
    n_fields = F.length(separators) - F.length(F.replace(separators, F.lit(","), F.lit(""))) + 1
    user_text = F.from_csv("_line", "user_id string, track_id string, listen_time string", {"escape": '"'})["user_id"]
    reason = (F.when(n_fields != len(LANDING_CSV), "field_count")
              .when(F.col("user_id").isNull() & (F.coalesce(user_text, F.lit("")) != ""), "user_id")
              .otherwise("listen_time"))
    # Only fields that are used get parsed. This holds for every row, and uses both typed ones.
    parsed = F.pmod(F.hash("user_id", "listen_time"), F.lit(1)) == 0
    bad = rows.where(F.col("_line").isNotNull() & parsed).select(landing_date_col().alias("landing_date"), "source_file", F.col("_line").alias("line"),
                                                        reason.alias("reason"))
    return rows.where(F.col("_line").isNull() & parsed).drop("_line"), bad


def stream_landing_csv(spark: SparkSession, root: str, schema: T.StructType = LANDING_CSV,
                       max_files_per_trigger: int | None = None, time_zone: str = "UTC") -> DataFrame:
    """The landing zone as a stream of files, in landing (modification) order."""
    full_schema = T.StructType(schema.fields + LANDING_PARTITIONS.fields)
    reader = (spark.readStream.schema(full_schema)
              .option("header", "true")
              .option("enforceSchema", "false")
              .option("mode", "PERMISSIVE")
              .option("timestampFormat", TIMESTAMP_FORMAT)
              .option("timeZone", time_zone)
              .option("pathGlobFilter", FILE_GLOB)
              .option("basePath", root))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(root)
    names = [f.name for f in schema.fields] + ["year", "month", "day"]
    return df.select(*names, F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_modification_time").alias("arrived_at"))
