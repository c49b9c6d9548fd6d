"""plumline: marketing analytics on Spark.

Turns landed video-platform, email-platform, social and outreach exports into
star-schema tables (calendar and content dimensions, daily and monthly facts,
weighted rates and top/bottom leaderboards), kept current by idempotent
upserts, a resumable backfill and restartable streams.  Every job is a plain
function over DataFrames built from Spark's own expressions.
"""

__all__ = ["session"]
