"""Email export job and the warehouse reload that reads its files.

The export builds the seven email-mart tables for every account in one run
and writes each as a CSV folder (header included, also when empty, blanks
kept) under a UTC run tag ``YYYYMMDDTHHMMSSZ``.  The reload reads those
files back, cleans them, wipes each warehouse table and inserts the file's
rows by column name with the table's types, dimensions before facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from plumline.functions.columns import parse_flag
from plumline.sources.warehouse import Warehouse

# Export tables in load order: dimensions first, then facts.
EMAIL_TABLES = ["user_dim", "email_date_dim", "audience_dim", "campaign_dim",
                "audience_growth_monthly", "campaign_monthly", "campaign_rank_monthly"]

# The warehouse shape of each exported table.
EMAIL_TABLE_SCHEMAS = {
    "user_dim": "user_id BIGINT, user_name STRING, user_email STRING",
    "email_date_dim": (
        "date_id INT, date DATE, year INT, quarter INT, month INT, month_name STRING, "
        "week_of_year INT, iso_week INT, week_start_date DATE, week_end_date DATE, "
        "day_of_month INT, day_of_week INT, day_name STRING, is_weekend BOOLEAN, "
        "is_holiday BOOLEAN, holiday_name STRING"),
    "audience_dim": ("user_id BIGINT, audience_id BIGINT, list_id STRING, audience_name STRING, "
                     "created_at TIMESTAMP"),
    "campaign_dim": (
        "user_id BIGINT, campaign_id BIGINT, source_campaign_id STRING, campaign_name STRING, "
        "campaign_type STRING, status STRING, send_time TIMESTAMP, subject_line STRING, "
        "from_name STRING, reply_to STRING, archive_url STRING"),
    "audience_growth_monthly": (
        "user_id BIGINT, audience_monthly_id BIGINT, month_start_date DATE, audience_id BIGINT, "
        "subscribers_total BIGINT, subscribers_netchange BIGINT, new_subscribers BIGINT, "
        "unsubscribes BIGINT, cleaned BIGINT"),
    "campaign_monthly": (
        "campaign_monthly_id BIGINT, month_start_date DATE, user_id BIGINT, audience_id BIGINT, "
        "emails_sent BIGINT, opens_total BIGINT, unique_opens BIGINT, clicks_total BIGINT, "
        "unique_clicks BIGINT, bounces_hard BIGINT, bounces_soft BIGINT, unsubscribes BIGINT, "
        "abuse_reports BIGINT, open_rate DOUBLE, click_rate DOUBLE, click_to_open_rate DOUBLE"),
    "campaign_rank_monthly": (
        "campaign_rank_monthly_id BIGINT, month_start_date DATE, user_id BIGINT, "
        "audience_id BIGINT, metric_name STRING, metric_value DOUBLE, rank_desc INT, "
        "rank_asc INT"),
}

# Columns the reload parses as dates, and flag columns it reads as 1/0.
DATE_COLUMNS = ["date", "week_start_date", "week_end_date", "month_start_date"]
FLAG_COLUMNS = ["is_weekend", "is_holiday"]
# Text columns whose missing values the mart writes as empty text.
BLANK_FOR_MISSING = {"user_dim": ["user_name", "user_email"]}

CSV_WRITE_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false",
                     "ignoreTrailingWhiteSpace": "false", "escape": '"'}
CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"',
                    "mode": "FAILFAST"}


def run_tag(at: dt.datetime | None = None) -> str:
    """UTC run tag ``YYYYMMDDTHHMMSSZ``."""
    at = at or dt.datetime.now(dt.timezone.utc)
    return at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a table as a CSV folder with a header; an empty table still gets one."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None
                   ) -> DataFrame:
    """Read a CSV folder with a header.  Without ``schema`` every column is text."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def row_counts(tables: dict[str, DataFrame], users: DataFrame, calendar: str) -> DataFrame:
    """Rows per account and table; the calendar table's total is given to every account.

    Each table is counted with one grouped aggregation; accounts without
    rows in a table get 0.
    """
    per_user = None
    for name, df in tables.items():
        if name == calendar:
            counted = df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(None).cast("bigint").alias("user_id"), F.lit(name).alias("table_name"),
                "row_count")
        else:
            counted = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("row_count")).select(
                "user_id", F.lit(name).alias("table_name"), "row_count")
        per_user = counted if per_user is None else per_user.unionByName(counted)
    grid = users.select("user_id", F.explode(F.array(*[F.lit(n) for n in tables]))
                        .alias("table_name"))
    own = per_user.where(F.col("user_id").isNotNull())
    shared = per_user.where(F.col("user_id").isNull()).select(
        "table_name", F.col("row_count").alias("_shared"))
    return (grid.join(own, ["user_id", "table_name"], "left")
            .join(F.broadcast(shared), "table_name", "left")
            .select("user_id", "table_name",
                    F.coalesce("row_count", "_shared", F.lit(0)).cast("bigint")
                    .alias("row_count")))


def export_email_mart(tables: dict[str, DataFrame], out_root: str, tag: str) -> str:
    """Write each table to ``<out_root>/<tag>/<table>``; returns the run folder."""
    folder = f"{out_root.rstrip('/')}/{tag}"
    for name in EMAIL_TABLES:
        write_csv_table(tables[name], f"{folder}/{name}")
    return folder


def clean_for_load(df: DataFrame) -> DataFrame:
    """Parse date columns (bad text is NULL), read flags as 1/0, turn NaN into NULL."""
    changes = {}
    for c in df.columns:
        if c in DATE_COLUMNS:
            changes[c] = F.expr(f"try_cast(`{c}` AS DATE)")
        elif c in FLAG_COLUMNS:
            changes[c] = parse_flag(f"`{c}`")
        elif isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
            changes[c] = F.nanvl(F.col(c), F.lit(None).cast("double"))
    return df.withColumns(changes) if changes else df


def reload_table(spark: SparkSession, wh: Warehouse, name: str, csv_path: str,
                 schema: str) -> DataFrame:
    """Wipe warehouse table ``name`` and insert the file's rows by column name.

    The file is read as text, cleaned, and cast to the table's types; a file
    holding only a header empties the table.  A missing file fails.
    """
    target = StructType.fromDDL(schema)
    raw = read_csv_table(spark, csv_path)
    missing = [f.name for f in target.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{csv_path} lacks columns {missing}")
    typed = raw.select(*[
        (F.col(f.name).try_cast("double") if isinstance(f.dataType, DoubleType)
         else F.col(f.name)).alias(f.name) for f in target.fields])
    cleaned = clean_for_load(typed)
    for c in BLANK_FOR_MISSING.get(name, []):
        cleaned = cleaned.withColumn(c, F.coalesce(F.col(c), F.lit("")))
    rows = cleaned.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name)
                            for f in target.fields])
    wh.write(name, rows)
    return wh.read(name, target)


def reload_email_warehouse(spark: SparkSession, export_folder: str, warehouse_root: str
                           ) -> dict[str, DataFrame]:
    """Reload all seven exported tables, dimensions first; returns the reloaded tables."""
    wh = Warehouse(spark, warehouse_root)
    return {name: reload_table(spark, wh, name, f"{export_folder}/{name}",
                               EMAIL_TABLE_SCHEMAS[name])
            for name in EMAIL_TABLES}
