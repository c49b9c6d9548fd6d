"""Landed API responses and platform exports, read with explicit schemas.

Every landed table carries ``landing_id`` (one per landed response; exact
copies of a landing share it) and ``landed_at`` (UTC).  Numbers inside a
response ``body`` stay text, as landed, so one bad value never voids a record;
the column functions coerce them later.

Tables can be stored as Parquet (one folder or file per table) or as JSON
lines holding the same fields.  Both readers apply the schema below, so nested
column pruning reaches the scan and no schema inference runs.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_ENVELOPE = "landing_id BIGINT, landed_at TIMESTAMP"

SCHEMAS: dict[str, str] = {
    "channel_responses": _ENVELOPE + """, handle STRING, page_no INT,
        body STRUCT<items: ARRAY<STRUCT<
            id: STRING,
            snippet: STRUCT<title: STRING, publishedAt: STRING, country: STRING,
                            customUrl: STRING, description: STRING>,
            statistics: STRUCT<subscriberCount: STRING, videoCount: STRING, viewCount: STRING>,
            brandingSettings: STRUCT<image: STRUCT<bannerExternalUrl: STRING>>,
            contentDetails: STRUCT<relatedPlaylists: STRUCT<uploads: STRING>>>>>""",
    "handle_searches": _ENVELOPE + """, handle STRING, page_no INT,
        body STRUCT<items: ARRAY<STRUCT<snippet: STRUCT<channelId: STRING>>>>""",
    "playlist_pages": _ENVELOPE + """, channel_id STRING, page_no INT,
        body STRUCT<items: ARRAY<STRUCT<contentDetails: STRUCT<videoId: STRING>>>,
                    nextPageToken: STRING>""",
    "video_pages": _ENVELOPE + """, channel_id STRING, page_no INT,
        body STRUCT<items: ARRAY<STRUCT<
            id: STRING,
            snippet: STRUCT<title: STRING, description: STRING, publishedAt: STRING,
                            tags: ARRAY<STRING>, thumbnails: STRUCT<high: STRUCT<url: STRING>>,
                            defaultLanguage: STRING, defaultAudioLanguage: STRING,
                            categoryId: STRING, liveBroadcastContent: STRING>,
            contentDetails: STRUCT<duration: STRING>,
            status: STRUCT<privacyStatus: STRING>,
            statistics: STRUCT<viewCount: STRING, likeCount: STRING, commentCount: STRING>,
            liveStreamingDetails: STRUCT<actualStartTime: STRING, actualEndTime: STRING,
                                         scheduledStartTime: STRING, concurrentViewers: STRING>>>>""",
    "report_pages": _ENVELOPE + """, channel_id STRING, video_id STRING, family STRING,
        start_date DATE, end_date DATE, page_no INT,
        body STRUCT<columnHeaders: ARRAY<STRUCT<name: STRING, columnType: STRING, dataType: STRING>>,
                    rows: ARRAY<ARRAY<STRING>>, nextPageToken: STRING>""",
    "email_accounts": _ENVELOPE + """, user_id BIGINT,
        body STRUCT<account_name: STRING, email: STRING>""",
    "audience_lists": _ENVELOPE + """, user_id BIGINT, page_no INT,
        body STRUCT<lists: ARRAY<STRUCT<id: STRING, name: STRING, date_created: STRING>>>""",
    "growth_pages": _ENVELOPE + """, user_id BIGINT, list_id STRING,
        body STRUCT<history: ARRAY<STRUCT<month: STRING, existing: STRING, subscribed: STRING,
                                          unsubscribed: STRING, cleaned: STRING>>>""",
    "campaign_pages": _ENVELOPE + """, user_id BIGINT, page_no INT,
        body STRUCT<campaigns: ARRAY<STRUCT<
            id: STRING, type: STRING, status: STRING, send_time: STRING, archive_url: STRING,
            campaign_title: STRING,
            settings: STRUCT<title: STRING, subject_line: STRING, from_name: STRING, reply_to: STRING>,
            recipients: STRUCT<list_id: STRING>>>,
            total_items: STRING>""",
    "campaign_reports": _ENVELOPE + """, user_id BIGINT,
        body STRUCT<id: STRING, emails_sent: STRING, unsubscribed: STRING, abuse_reports: STRING,
                    opens: STRUCT<opens_total: STRING, unique_opens: STRING, open_rate: STRING>,
                    clicks: STRUCT<clicks_total: STRING, unique_clicks: STRING, click_rate: STRING,
                                   click_to_open_rate: STRING>,
                    bounces: STRUCT<hard_bounces: STRING, soft_bounces: STRING>>""",
    "social_metrics": _ENVELOPE + """, platform STRING, grain STRING, account_ext_id STRING,
        account_name STRING, post_ext_id STRING, post_title STRING, post_url STRING,
        metric_date DATE, impressions BIGINT, reach BIGINT, clicks BIGINT, likes BIGINT,
        comments STRING, shares BIGINT, reposts BIGINT, reactions BIGINT,
        profile_views_from_post BIGINT, followers_total BIGINT, profile_views BIGINT""",
    "outreach_activity": _ENVELOPE + """, account_ext_id STRING, account_name STRING,
        campaign_ext_id STRING, campaign_name STRING, campaign_status STRING,
        campaign_start DATE, campaign_end DATE, activity_date DATE,
        invites_sent BIGINT, invites_accepted BIGINT, messages_sent BIGINT,
        messages_responded BIGINT, profiles_viewed BIGINT, positive_replies BIGINT,
        negative_replies BIGINT""",
}


@functools.cache
def schema_of(name: str) -> StructType:
    """The explicit schema of a landed table."""
    return StructType.fromDDL(" ".join(SCHEMAS[name].split()))


def table_path(root: str, name: str) -> str:
    """Where a landed table lives under a landing root (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def file_or_folder(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` is a single file, else ``(path, None)``.

    Uses the Hadoop file system of the path, so it works for any cluster store.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed Parquet table with its explicit schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def distinct_landings(df: DataFrame) -> DataFrame:
    """Count a landing once even when it was landed twice.

    Rows that share ``landing_id`` are exact copies, so keeping any one of
    them is exact.  Used only where a landing's items are counted or
    numbered; latest-landing selections are already insensitive to copies.
    """
    return df.dropDuplicates(["landing_id"])


class Landing:
    """Reads the landed tables of one landing root, with explicit schemas."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._read: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        """The table's scan; one DataFrame per table and instance, so plans share it."""
        if name not in self._read:
            self._read[name] = read_landed(self.spark, self.root, name)
        return self._read[name]


def landed_before(df: DataFrame, instant) -> DataFrame:
    """Rows landed strictly before an instant (a ``datetime`` or timestamp text)."""
    return df.where(F.col("landed_at") < F.lit(instant).cast("timestamp"))


def landed_from(df: DataFrame, instant) -> DataFrame:
    """Rows landed at or after an instant."""
    return df.where(F.col("landed_at") >= F.lit(instant).cast("timestamp"))
