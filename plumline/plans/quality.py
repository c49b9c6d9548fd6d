"""Warehouse rule checks: rows that break primary-key, unique, not-null,
length and foreign-key rules.

The rules are the ones the warehouse schema declares; a relational database
would refuse such rows, and Parquet tables do not, so this report finds
them.  The rules that a row can break on its own are tested in one pass over
its table.  Each key is one aggregation, and so are all references to a table
together.  The report is their union: one row per violating row, repeated key or
missing reference.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One declared rule.  ``kind`` is primary_key, unique, not_null, max_length or
    foreign_key; ``arg`` is the length limit or the (table, columns) referenced."""
    table: str
    kind: str
    columns: tuple[str, ...]
    arg: object = None


def _rules(table: str, key: tuple[str, ...], not_null=(), lengths=None, refs=None,
           unique=()) -> list[Rule]:
    out = [Rule(table, "primary_key", key)]
    out += [Rule(table, "unique", u) for u in unique]
    out += [Rule(table, "not_null", (c,)) for c in not_null]
    out += [Rule(table, "max_length", (c,), n) for c, n in (lengths or {}).items()]
    out += [Rule(table, "foreign_key", cols, ref) for cols, ref in (refs or {}).items()]
    return out


def _weekly_board(table: str, refs: dict[str, str]) -> list[Rule]:
    """Rules of a weekly board: ``refs`` maps the ranked columns to the tables that hold them."""
    return _rules(table, ("week_start_date_id", *refs, "metric_name"),
                  not_null=("week_start_date_id", *refs, "metric_name", "metric_value",
                            "rank_desc", "rank_asc"),
                  lengths={"metric_name": 50},
                  refs={("week_start_date_id",): ("dim_date", ("date_id",)),
                        **{(c,): (parent, (c,)) for c, parent in refs.items() if parent}})


# Declared rules of the video, email, social and outreach warehouses (text lengths are varchar limits).
WAREHOUSE_RULES: list[Rule] = [
    *_rules("dim_date", ("date_id",), not_null=("date",), unique=(("date",),),
            lengths={"month_name": 20, "day_name": 20, "holiday_name": 50}),
    *_rules("dim_channel", ("channel_id",),
            lengths={"channel_id": 255, "channel_name": 255, "category": 255, "country": 2,
                     "custom_url": 100, "banner_url": 500}),
    *_rules("dim_video", ("video_id",), not_null=("channel_id",),
            lengths={"video_id": 255, "channel_id": 255, "title": 200, "thumbnail_url": 500,
                     "language": 10, "category_id": 255, "privacy_status": 20},
            refs={("channel_id",): ("dim_channel", ("channel_id",))}),
    *_rules("dim_content_length", ("content_length_category",),
            lengths={"content_length_category": 255, "definition": 255}),
    *_rules("fact_youtube_video_daily", ("video_id", "date_id"),
            not_null=("video_id", "channel_id", "date_id"),
            lengths={"content_length_category": 255},
            refs={("video_id",): ("dim_video", ("video_id",)),
                  ("channel_id",): ("dim_channel", ("channel_id",)),
                  ("date_id",): ("dim_date", ("date_id",)),
                  ("content_length_category",): ("dim_content_length",
                                                 ("content_length_category",))}),
    *_rules("fact_youtube_channel_daily", ("channel_id", "date_id"),
            not_null=("channel_id", "date_id"),
            refs={("channel_id",): ("dim_channel", ("channel_id",)),
                  ("date_id",): ("dim_date", ("date_id",))}),
    *_rules("user_dim", ("user_id",), lengths={"user_name": 255, "user_email": 255}),
    *_rules("audience_dim", ("user_id", "audience_id"), not_null=("list_id",),
            unique=(("user_id", "list_id"),),
            lengths={"list_id": 50, "audience_name": 255}),
    *_rules("campaign_dim", ("user_id", "campaign_id"), not_null=("source_campaign_id",),
            unique=(("user_id", "source_campaign_id"),),
            lengths={"source_campaign_id": 50, "campaign_name": 255, "campaign_type": 50,
                     "subject_line": 255, "from_name": 255, "reply_to": 255,
                     "archive_url": 500}),
    *_rules("audience_growth_monthly", ("user_id", "audience_monthly_id"),
            not_null=("month_start_date", "user_id", "audience_id"),
            refs={("month_start_date",): ("email_date_dim", ("date",)),
                  ("user_id",): ("user_dim", ("user_id",)),
                  ("user_id", "audience_id"): ("audience_dim", ("user_id", "audience_id"))}),
    *_rules("campaign_monthly", ("user_id", "campaign_monthly_id"),
            not_null=("month_start_date", "user_id", "audience_id"),
            refs={("month_start_date",): ("email_date_dim", ("date",)),
                  ("user_id",): ("user_dim", ("user_id",)),
                  ("user_id", "audience_id"): ("audience_dim", ("user_id", "audience_id"))}),
    *_rules("campaign_rank_monthly", ("user_id", "campaign_rank_monthly_id"),
            not_null=("month_start_date", "user_id", "audience_id", "metric_name",
                      "metric_value", "rank_desc", "rank_asc"),
            lengths={"metric_name": 50},
            refs={("month_start_date",): ("email_date_dim", ("date",)),
                  ("user_id", "audience_id"): ("audience_dim", ("user_id", "audience_id"))}),
    *_rules("linkedin_account_dim", ("account_id",), unique=(("account_ext_id",),),
            lengths={"account_ext_id": 255, "account_name": 255, "account_url": 500}),
    *_rules("linkedin_content_dim", ("content_id",), unique=(("post_ext_id",),),
            lengths={"post_ext_id": 255, "title": 500, "url": 1000}),
    *_rules("linkedin_account_daily", ("account_ext_id", "date_id"),
            refs={("account_ext_id",): ("linkedin_account_dim", ("account_ext_id",)),
                  ("date_id",): ("dim_date", ("date_id",))}),
    *_rules("linkedin_post_daily", ("post_ext_id", "date_id"), not_null=("account_ext_id",),
            refs={("account_ext_id",): ("linkedin_account_dim", ("account_ext_id",)),
                  ("post_ext_id",): ("linkedin_content_dim", ("post_ext_id",)),
                  ("date_id",): ("dim_date", ("date_id",))}),
    *_rules("facebook_page_daily", ("page_ext_id", "date_id"),
            refs={("date_id",): ("dim_date", ("date_id",))}),
    *_rules("facebook_post_daily", ("post_ext_id", "date_id"), not_null=("page_ext_id",),
            refs={("page_ext_id",): ("facebook_page_daily", ("page_ext_id",)),
                  ("date_id",): ("dim_date", ("date_id",))}),
    *_rules("outreach_account_dim", ("account_id",), unique=(("account_ext_id",),),
            lengths={"account_ext_id": 255, "account_name": 255}),
    *_rules("outreach_campaign_dim", ("campaign_id",), not_null=("account_ext_id",),
            unique=(("campaign_ext_id",),),
            lengths={"campaign_ext_id": 255, "campaign_name": 255, "status": 50},
            refs={("account_ext_id",): ("outreach_account_dim", ("account_ext_id",)),
                  ("start_date_id",): ("dim_date", ("date_id",)),
                  ("end_date_id",): ("dim_date", ("date_id",))}),
    *_rules("outreach_campaign_daily", ("campaign_ext_id", "date_id"),
            not_null=("account_ext_id",),
            refs={("campaign_ext_id",): ("outreach_campaign_dim", ("campaign_ext_id",)),
                  ("account_ext_id",): ("outreach_account_dim", ("account_ext_id",)),
                  ("date_id",): ("dim_date", ("date_id",))}),
    *_weekly_board("video_rank_weekly", {"channel_id": "dim_channel", "video_id": "dim_video"}),
    *_weekly_board("linkedin_post_rank_weekly", {"account_ext_id": "linkedin_account_dim",
                                                 "post_ext_id": "linkedin_content_dim"}),
    # Posts of this network have no dimension.
    *_weekly_board("facebook_post_rank_weekly", {"page_ext_id": "facebook_page_daily",
                                                 "post_ext_id": ""}),
    *_weekly_board("outreach_campaign_rank_weekly", {"account_ext_id": "outreach_account_dim",
                                                     "campaign_ext_id": "outreach_campaign_dim"}),
]


def _key_text(cols) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in cols]))


def _any_null(cols) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in cols], F.lit(False))


def _row_violation(rule: Rule, row_key: tuple[str, ...]) -> Column:
    """The report fields of a row that breaks a rule on its own; NULL if it keeps it."""
    first = F.col(rule.columns[0])
    if rule.kind == "primary_key":
        broken, detail = _any_null(rule.columns), F.lit("NULL key")
    elif rule.kind == "not_null":
        broken, detail = first.isNull(), F.lit("NULL value")
    else:
        broken = F.length(first) > int(rule.arg)
        detail = F.format_string(f"length %d exceeds {int(rule.arg)}", F.length(first))
    return F.when(broken, F.struct(
        F.lit(rule.kind).alias("rule"), F.lit(",".join(rule.columns)).alias("columns"),
        _key_text(row_key).alias("row_key"), detail.alias("detail")))


def row_violations(df: DataFrame, rules: list[Rule], row_key: tuple[str, ...]) -> DataFrame:
    """Violations of all rules that a row breaks on its own, in one pass over the table."""
    broken = F.array_compact(F.array(*[_row_violation(r, row_key) for r in rules]))
    return df.select(F.explode(broken).alias("v")).select("v.*")


def repeated_keys(df: DataFrame, rule: Rule) -> DataFrame:
    """Keys without a NULL that several rows share."""
    cols = list(rule.columns)
    return df.where(~_any_null(cols)).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n")).where("_n > 1").select(
        F.lit(rule.kind).alias("rule"), F.lit(",".join(cols)).alias("columns"),
        _key_text(cols).alias("row_key"),
        F.format_string("%d rows share the key", "_n").alias("detail"))


def orphans(parent: DataFrame, rules: list[tuple[Rule, DataFrame]]) -> DataFrame:
    """References (without a NULL) that name no row of ``parent``, with the number of rows holding them.

    ``rules`` pairs each rule with its table; all of them reference the same
    columns.  The keys of the parent and of all its references are grouped
    together, so a reference that most rows share is counted before the shuffle.
    """
    parent_name, parent_cols = rules[0][0].arg
    keys = [f"key_{i}" for i in range(len(parent_cols))]

    def keyed(df: DataFrame, cols, source: int) -> DataFrame:
        return df.where(~_any_null(cols)).select(
            *[F.col(c).alias(k) for c, k in zip(cols, keys)], F.lit(source).alias("source"))

    found = reduce(DataFrame.unionByName, [keyed(parent, parent_cols, -1), *[
        keyed(df, rule.columns, i) for i, (rule, df) in enumerate(rules)]])
    counted = found.groupBy(*keys).agg(
        F.count_if(F.col("source") == -1).alias("held"),
        *[F.count_if(F.col("source") == i).alias(f"rows_{i}") for i in range(len(rules))]).where("held = 0")
    missing = [F.when(F.col(f"rows_{i}") > 0, F.struct(
        F.lit(rule.table).alias("table_name"), F.lit(rule.kind).alias("rule"),
        F.lit(",".join(rule.columns)).alias("columns"),
        F.to_json(F.struct(*[F.col(k).alias(c) for k, c in zip(keys, rule.columns)])).alias("row_key"),
        F.format_string(f"%d rows, no matching {parent_name} row", f"rows_{i}").alias("detail")))
        for i, (rule, _) in enumerate(rules)]
    return counted.select(F.explode(F.array_compact(F.array(*missing))).alias("v")).select("v.*")


def constraint_violations(tables: dict[str, DataFrame],
                          rules: list[Rule] = WAREHOUSE_RULES) -> DataFrame:
    """Every violation of ``rules`` among ``tables`` (table name to DataFrame).

    Rules of absent tables, and references to them, are not checked.
    """
    parts = []
    for name, df in tables.items():
        own = [r for r in rules if r.table == name]
        if not own:
            continue
        key = next(r.columns for r in own if r.kind == "primary_key")
        found = [row_violations(df, [r for r in own if r.kind not in ("unique", "foreign_key")], key)]
        found += [repeated_keys(df, r) for r in own if r.kind in ("primary_key", "unique")]
        parts += [f.select(F.lit(name).alias("table_name"), "*") for f in found]
    references: dict[tuple, list[tuple[Rule, DataFrame]]] = {}
    for rule in rules:
        if rule.kind == "foreign_key" and rule.table in tables and rule.arg[0] in tables:
            references.setdefault(rule.arg, []).append((rule, tables[rule.table]))
    parts += [orphans(tables[parent], held) for (parent, _), held in references.items()]
    return reduce(DataFrame.unionByName, parts)
