"""What became of every landed report row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumline.functions.columns import strict_date
from plumline.plans.video import row_partitions

FAMILIES = ["core", "impressions", "engagement", "channel"]


def report_load_audit(report_pages: DataFrame) -> DataFrame:
    """Landed rows per channel, family and requested month, by fate.

    A row is loaded, or dropped because its day is unreadable (``bad_day``), it
    names no video (``no_video``), a later landing has the same video and day
    (``superseded``), its own landing repeats it (``repeated``), or no core row
    exists for its video and day (``no_core``).

    A report moves whole to the task that judges its video or channel, with
    its days only, and is unpacked there.  Copies of a landing meet in that
    task too, so they are left out without a shuffle of their own.
    """
    names = F.transform("body.columnHeaders", lambda h: h["name"])
    pages = report_pages.where(F.col("family").isin(FAMILIES)).where(
        F.exists(names, lambda n: ~F.coalesce(n.isin("day", "video"), F.lit(False))))
    day_at, video_at = [F.array_position(names, F.lit(h)).cast("int") - 1 for h in ("day", "video")]
    landed, of_channel = F.col("body.rows"), F.col("family") == "channel"

    def piece(video: Column, first: Column, rows: Column) -> Column:
        return F.struct(video.alias("video_id"), first.cast("int").alias("first_row"),
                        F.transform(rows, lambda row: F.get(row, day_at)).alias("days"))

    whole = of_channel | F.col("video_id").isNotNull() | (video_at < 0)
    pieces = F.when(whole, F.array(piece(F.col("video_id"), F.lit(0), landed))).otherwise(
        F.transform(landed, lambda row, i: piece(F.get(row, video_at), i, F.array(row))))
    # Rows without a video stay with their landing, so that they do not all meet in one task.
    owner = F.when(F.col("of_channel"), F.col("channel_id")).otherwise(
        F.coalesce("video_id", F.col("landing_id").cast("string")))
    ids = ["landing_id", "landed_at", "channel_id", "family", "start_date"]
    dealt = pages.select(*ids, of_channel.alias("of_channel"), F.inline(pieces)).withColumn(
        "owner", owner).repartition(row_partitions(pages), "owner")
    rows = dealt.select(*ids, "of_channel", "owner", "video_id", "first_row",
                        F.posexplode("days").alias("at", "day")).withColumns({
        "row_no": F.col("first_row") + F.col("at"), "day": strict_date("day")})
    rows = rows.withColumn("unread", F.when(F.col("day").isNull(), "bad_day").when(
        F.col("video_id").isNull() & ~F.col("of_channel"), "no_video"))
    key = ["unread", "of_channel", "owner", "day"]
    newest_first = Window.partitionBy(*key, "family").orderBy(
        F.desc("landed_at"), F.desc("landing_id"), "row_no")
    landed_row = F.struct("landing_id", "row_no")
    has_core = F.max(F.col("family") == "core").over(Window.partitionBy(*key))
    judged = rows.withColumns({
        "newest": F.first("landing_id").over(newest_first), "place": F.dense_rank().over(newest_first),
        "copy": F.lag(landed_row).over(newest_first).eqNullSafe(landed_row), "has_core": has_core})
    fate = F.coalesce("unread", F.when(F.col("landing_id") != F.col("newest"), "superseded")
                      .when(F.col("place") > 1, "repeated")
                      .when(~F.col("of_channel") & ~F.col("has_core"), "no_core").otherwise("loaded"))
    return judged.where(~F.col("copy")).groupBy("channel_id", "family", "start_date", fate.alias("fate")).agg(
        F.count(F.lit(1)).alias("landed_rows"))
