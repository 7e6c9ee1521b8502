"""Share records: a kept post merged with its linked page, and routing by page type.

Enrichment never fails a batch. Each record gets a ``status``:

* ``full``: the post and its page are both usable; all twelve share columns;
* ``tweet_only``: the page was never fetched successfully; the five post columns;
* ``empty``: the record cannot be used; every share column is null.

``reason`` names the first rule that held (null for ``full``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.functions import links as L
from tunelink.functions import payload as J
from tunelink.functions import times as T
from tunelink.functions.html import clean_label
from tunelink.operators.feed import RECORD_KEY, distinct_records, is_kept_for_topic
from tunelink.operators.skew import lookup_join
from tunelink.schemas import CATEGORIES, PAGE_SHARE_COLUMNS, SHARE_COLUMNS, TWEET_SHARE_COLUMNS

STATUS_COLUMNS = ("status", "reason")


def post_share_fields(parsed: DataFrame) -> DataFrame:
    """Add the post-side share fields to parsed posts (see ``feed.with_payload_fields``)."""
    complete = (F.col("created_at").isNotNull() & F.col("source").isNotNull()
                & F.col("user_name").isNotNull() & F.col("screen_name").isNotNull())
    return parsed.select(
        "*",
        F.get(F.col("urls"), 0).alias("spotify_url"),
        F.col("user_name").alias("name"),
        clean_label("source").alias("sources"),
        complete.alias("complete"),
        J.is_object_at(F.col("_doc"), "$.retweeted_status").alias("is_retweet"))


ENRICH_INPUT_COLUMNS = ["is_object", "first_url_is_text", *TWEET_SHARE_COLUMNS, "complete", "is_retweet"]


def kept_share_inputs(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per record kept for the share topic, narrowed to what enrichment needs."""
    kept = post_share_fields(parsed.where(is_kept_for_topic(parsed)))
    return distinct_records(kept, [*RECORD_KEY, "received_at", *extra, *ENRICH_INPUT_COLUMNS])


def enrich(records: DataFrame, metadata: DataFrame, spread_cols: list[str],
           hot_links: DataFrame | None = None, key: Column | None = None) -> DataFrame:
    """Merge each record with the page metadata of its first link.

    ``records`` carries ``ENRICH_INPUT_COLUMNS``; ``metadata`` is one row per
    link (``page_metadata``). Exactly one output row per input row. The lookup
    is only attempted for records whose first link is an http(s) string. A
    ``key`` is looked up in place of the link, where ``metadata`` has several
    states of a page.
    """
    lookup = F.when(F.col("is_object") & F.col("first_url_is_text") & L.is_http_link(F.col("spotify_url")),
                    F.col("spotify_url") if key is None else key)
    probe = records.select("*", lookup.alias("_lookup"))
    pages = metadata.select(F.col("url").alias("_lookup"), F.lit(True).alias("_found"),
                            *[F.col(c).alias(f"_page_{c}") for c in PAGE_SHARE_COLUMNS])
    hot = hot_links.select(F.col("spotify_url").alias("_lookup")) if hot_links is not None else None
    joined = lookup_join(probe, pages, "_lookup", spread_cols, hot=hot)
    found = F.coalesce(F.col("_found"), F.lit(False))
    page_type = F.col("_page_type")
    status_reason = (
        F.when(~F.col("is_object"), F.array(F.lit("empty"), F.lit("bad_json")))
        .when(~F.col("first_url_is_text"), F.array(F.lit("empty"), F.lit("no_url")))
        .when(~L.is_http_link(F.col("spotify_url")), F.array(F.lit("empty"), F.lit("bad_url")))
        .when(found & page_type.isNull(), F.array(F.lit("empty"), F.lit("no_type")))
        .when(found & (page_type == F.lit("music.playlist")) & F.col("_page_full_title").isNull(),
              F.array(F.lit("empty"), F.lit("no_title")))
        .when(~F.coalesce(F.col("complete"), F.lit(False)), F.array(F.lit("empty"), F.lit("bad_tweet")))
        .when(~found, F.array(F.lit("tweet_only"), F.lit("fetch_failed")))
        .otherwise(F.array(F.lit("full"), F.lit(None).cast("string"))))
    joined = joined.select("*", status_reason.alias("_sr"))
    status = F.col("_sr")[0]
    share_cols: list[Column] = []
    for c in SHARE_COLUMNS:
        if c in TWEET_SHARE_COLUMNS:
            value = F.when(status.isin("full", "tweet_only"), F.col(c))
        else:
            value = F.when(status == F.lit("full"), F.col(f"_page_{c}"))
        share_cols.append(value.cast("string").alias(c))
    keep = [c for c in records.columns if c not in ENRICH_INPUT_COLUMNS and c not in SHARE_COLUMNS]
    return joined.select(*keep, *share_cols, status.alias("status"), F.col("_sr")[1].alias("reason"),
                         "is_retweet", F.col("spotify_url").alias("link"))


def share_records(enriched: DataFrame) -> DataFrame:
    """The public share-record columns of an enriched record table."""
    return enriched.select(*RECORD_KEY, *SHARE_COLUMNS, *STATUS_COLUMNS)


def category_of(page_type: Column) -> Column:
    out = F.lit(None).cast("string")
    expr = None
    for name, ptype, _ in CATEGORIES:
        expr = (F.when(page_type == F.lit(ptype), F.lit(name)) if expr is None
                else expr.when(page_type == F.lit(ptype), F.lit(name)))
    return expr if expr is not None else out


def category_rows(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Full shares of the three music types with their category and all twelve columns.

    This is what the archive job appends to its song, playlist and album
    outputs; the column that does not apply to a category is null.
    """
    full = enriched.where((F.col("status") == "full") & F.col("type").isin(*[t for _, t, _ in CATEGORIES]))
    return full.select(category_of(F.col("type")).alias("category"), *SHARE_COLUMNS, *extra)


def route(rows: DataFrame, category: str) -> DataFrame:
    """The rows of one category table, without the column that does not apply to it."""
    from tunelink.schemas import category_columns
    return rows.where(F.col("category") == F.lit(category)).select(*category_columns(category))


def share_doc(status: Column) -> Column:
    """The JSON document of a share for the search index (12, 5 or 0 keys)."""
    opts = {"ignoreNullFields": "false"}
    full = F.to_json(F.struct(*[F.col(c) for c in SHARE_COLUMNS]), opts)
    tweet_only = F.to_json(F.struct(*[F.col(c) for c in TWEET_SHARE_COLUMNS]), opts)
    return (F.when(status == "full", full).when(status == "tweet_only", tweet_only).otherwise(F.lit("{}")))


def share_docs(enriched: DataFrame) -> DataFrame:
    return enriched.select(*RECORD_KEY, share_doc(F.col("status")).alias("doc"))


def with_created_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("created_ts", T.parse_created_at(F.col("created_at")))


def with_item(df: DataFrame) -> DataFrame:
    item = L.catalogue_item(F.col("spotify_url"))
    return (df.withColumn("canonical_url", item["canonical_url"]).withColumn("item_type", item["item_type"])
            .withColumn("item_id", item["item_id"]))
