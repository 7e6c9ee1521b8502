"""Operators over the page-fetch log: the page per link, its meta tags and fetch health.

An *attempt* is one ``fetch_id`` (identical repeated log rows are one attempt).
It succeeded when ``http_status`` is 200 and ``html`` is not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.functions import html as H
from tunelink.functions import links as L
from tunelink.functions import times as T
from tunelink.functions.reuse import by_column_name

# Share fields read from meta properties, as (column, property).
PAGE_PROPERTIES = (
    ("full_title", "og:title"),
    ("title", "twitter:title"),
    ("description", "og:description"),
    ("artist", "twitter:audio:artist_name"),
    ("type", "og:type"),
)
RELEASE_DATE_PROPERTY = "music:release_date"
RELEASE_DATE_TYPES = ("music.song", "music.album")
PLAYLIST_TYPE = "music.playlist"


def fetch_succeeded() -> Column:
    return F.coalesce((F.col("http_status") == 200) & F.col("html").isNotNull(), F.lit(False))


def fetch_outcome() -> Column:
    return (F.when(fetch_succeeded(), F.lit("success"))
            .when(F.col("http_status").isNull(), F.lit("no_response"))
            .otherwise(F.lit("http_error")))


def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """One row per link with a successful fetch: the latest success and attempt counts.

    The latest success is the one with the greatest ``fetched_at``, ties to the
    larger ``fetch_id``. Both steps are grouped aggregations with map-side
    partial aggregation: repeated log rows collapse before the first shuffle,
    and a link fetched very often sends one candidate page per partition.
    """
    attempts = (pages.select("url", "fetch_id", "fetched_at", fetch_succeeded().alias("ok"),
                             F.when(fetch_succeeded(), F.col("html")).alias("html"))
                .groupBy("url", "fetch_id")
                .agg(F.max("ok").alias("ok"), F.max("fetched_at").alias("fetched_at"), F.max("html").alias("html")))
    best = F.max(F.when(F.col("ok"), F.struct("fetched_at", "fetch_id", "html")))
    per_url = (attempts.groupBy("url")
               .agg(best.alias("_best"), F.count(F.lit(1)).alias("attempts"),
                    F.count_if(~F.col("ok")).alias("failures")))
    return (per_url.where(F.col("_best").isNotNull())
            .select("url", "_best.fetch_id", "_best.fetched_at", "_best.html", "attempts", "failures"))


def with_meta(pages: DataFrame) -> DataFrame:
    """Add the array of real meta property tags of each page (extracted once per page)."""
    from tunelink.operators.feed import computed_once
    return computed_once(pages, "meta", H.meta_properties("html"))


def meta_tag_lookup(latest: DataFrame, prop: str = "og:title") -> DataFrame:
    """One row per page: content of the first real meta tag with that property, or null."""
    return with_meta(latest).select("url", H.meta_content(F.col("meta"), prop).alias("content"))


def meta_tags_all(latest: DataFrame) -> DataFrame:
    """Every real meta property tag of every page, as (url, position, property, content)."""
    return (with_meta(latest)
            .select("url", F.posexplode("meta").alias("_pos", "_tag"))
            .select("url", (F.col("_pos") + 1).cast("int").alias("position"),
                    F.col("_tag.property").alias("property"), F.col("_tag.content").alias("content")))


@by_column_name
def _page_field_struct(meta: Column) -> Column:
    return F.struct(*_page_fields(meta))


def page_fields(meta: Column | str) -> list[Column]:
    """The seven page-side share fields from a page's meta array."""
    if isinstance(meta, str):
        struct = _page_field_struct(meta)
        return [struct[name].alias(name) for name in (*[n for n, _ in PAGE_PROPERTIES], "song_release_date",
                                                      "playlist_created_by")]
    return _page_fields(meta)


def _page_fields(meta: Column) -> list[Column]:
    """The seven page-side share fields from a page's meta array."""
    cols = [H.meta_content(meta, prop).alias(name) for name, prop in PAGE_PROPERTIES]
    page_type = H.meta_content(meta, "og:type")
    full_title = H.meta_content(meta, "og:title")
    release = F.when(page_type.isin(*RELEASE_DATE_TYPES), H.meta_content(meta, RELEASE_DATE_PROPERTY))
    creator = F.when(page_type == F.lit(PLAYLIST_TYPE), H.playlist_creator(full_title))
    return cols + [release.alias("song_release_date"), creator.alias("playlist_created_by")]


def page_metadata(latest: DataFrame) -> DataFrame:
    """One row per stored page with the seven page-side share fields."""
    meta = with_meta(latest.select("url", "html"))
    return meta.select("url", *page_fields("meta")).select(
        "url", "full_title", "title", "description", "artist", "type", "song_release_date",
        "playlist_created_by")


PAGE_FIELD_NAMES = ("full_title", "title", "description", "artist", "type", "song_release_date",
                    "playlist_created_by")


def page_metadata_from_log(pages: DataFrame, extra: tuple[str, ...] = (), daily: bool = False) -> DataFrame:
    """``page_metadata`` of each link's latest successful fetch, straight from the fetch log.

    ``extra`` may name ``fetched_at`` and ``fetch_id``, to be returned as well.
    With ``daily``, each UTC day's latest fetch has a row, with its ``day``.

    The share fields are read from every successful fetch where it is stored
    (no shuffle), and only then is the latest fetch per link chosen. The
    shuffle carries a few short strings per page instead of the page body;
    superseded fetches are parsed too, which costs little next to moving HTML.
    """
    from tunelink.operators.feed import computed_once
    ok = pages.where(fetch_succeeded()).select("url", "fetch_id", "fetched_at", "html")
    fields = computed_once(ok, "meta", H.meta_properties("html")).select(
        "url", "fetch_id", "fetched_at", F.struct(*page_fields("meta")).alias("_f"))
    by = {"url": F.col("url")} | ({"day": T.utc_day(F.col("fetched_at"))} if daily else {})
    best = fields.groupBy(*(c.alias(name) for name, c in by.items())).agg(F.max(F.struct("fetched_at", "fetch_id", "_f")).alias("_b"))
    return best.select(*by, *[F.col(f"_b.{c}").alias(c) for c in extra], *[F.col(f"_b._f.{c}").alias(c) for c in PAGE_FIELD_NAMES])


def item_catalog(pages: DataFrame) -> DataFrame:
    """One metadata record per catalogue item, from the pages of all links that name it.

    The item's type is that of its newest page with one; every other field comes
    from the newest page of that type that has it, so a gap in one page is
    filled from another. Pages are summed up per item and type first, which
    keeps an item with very many links apart from its task's memory.
    """
    fields = [c for c in PAGE_FIELD_NAMES if c != "type"]
    named = page_metadata_from_log(pages, extra=("fetched_at", "fetch_id")).select("*", L.catalogue_item(F.col("url")).alias("_item"))
    newest = [F.max(F.when(F.col(c).isNotNull(), F.struct("fetched_at", "fetch_id", F.col(c).alias("value")))).alias(c) for c in fields]
    by_type = (named.where("_item.canonical_url is not null").groupBy("_item.canonical_url", "_item.item_type", "type")
               .agg(*newest, F.max(F.struct("fetched_at", "fetch_id")).alias("newest"), F.count("*").alias("pages")))
    values = F.struct("type", *(F.col(f"{c}.value").alias(c) for c in fields))
    best = F.max(F.struct(F.col("type").isNotNull().alias("typed"), "newest", values.alias("page"))).alias("best")
    return (by_type.groupBy("canonical_url", "item_type")
            .agg(best, F.sum("pages").alias("pages"), F.max("newest.fetched_at").alias("last_fetched"))
            .select("canonical_url", "item_type", "best.page.type", *(f"best.page.{c}" for c in fields), "pages", "last_fetched"))


def page_tag_coverage(metadata: DataFrame) -> DataFrame:
    """Per page type (null is its own type): pages and how many carry each share field."""
    return metadata.groupBy("type").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count("full_title").alias("with_full_title"),
        F.count("title").alias("with_title"),
        F.count("description").alias("with_description"),
        F.count("artist").alias("with_artist"),
        F.count("song_release_date").alias("with_release_date"))


def fetch_health(pages: DataFrame) -> DataFrame:
    """Per UTC day of fetch and outcome: distinct attempts and distinct links."""
    attempts = (pages.select("fetch_id", "url", "fetched_at", fetch_outcome().alias("outcome"))
                .dropDuplicates(["fetch_id"]))
    per_url = (attempts.withColumn("day", T.utc_day(F.col("fetched_at")))
               .groupBy("day", "outcome", "url").agg(F.count(F.lit(1)).alias("_n")))
    return per_url.groupBy("day", "outcome").agg(F.sum("_n").alias("attempts"),
                                                 F.count(F.lit(1)).alias("urls"))


def page_changes(pages: DataFrame) -> DataFrame:
    """Links whose title, type or description differ between first and latest success."""
    ok = (pages.where(fetch_succeeded())
          .groupBy("url", "fetch_id")
          .agg(F.max("fetched_at").alias("fetched_at"), F.max("html").alias("html")))
    page = F.struct("fetched_at", "fetch_id", "html")
    per_url = (ok.groupBy("url")
               .agg(F.count(F.lit(1)).alias("successes"), F.min(page).alias("_first"), F.max(page).alias("_last"))
               .where(F.col("successes") >= 2)
               .withColumn("_m1", H.meta_properties(F.col("_first.html")))
               .withColumn("_m2", H.meta_properties(F.col("_last.html"))))

    def changed(prop: str) -> Column:
        return ~H.meta_content(F.col("_m1"), prop).eqNullSafe(H.meta_content(F.col("_m2"), prop))

    out = per_url.select("url", "successes",
                         F.col("_first.fetched_at").alias("first_fetched_at"),
                         F.col("_last.fetched_at").alias("last_fetched_at"),
                         changed("og:title").alias("title_changed"),
                         changed("og:type").alias("type_changed"),
                         changed("og:description").alias("description_changed"))
    return out.where(F.col("title_changed") | F.col("type_changed") | F.col("description_changed"))


def fetch_worklist(kept: DataFrame, pages: DataFrame) -> DataFrame:
    """Shared links that still need a fetch: http(s) links without a successful fetch.

    ``kept`` holds one row per kept record with ``spotify_url`` and
    ``received_at``. Shares are aggregated per link before any join, so a
    heavily shared link is one row by the time it meets the fetch log.
    """
    links = (kept.where(L.is_http_link(F.col("spotify_url")))
             .groupBy(F.col("spotify_url").alias("url"))
             .agg(F.count(F.lit(1)).alias("shares"), F.min("received_at").alias("first_received")))
    attempts = (pages.select("url", "fetch_id", fetch_succeeded().alias("ok"))
                .groupBy("url", "fetch_id").agg(F.max("ok").alias("ok"))
                .groupBy("url").agg(F.count_if("ok").alias("_ok"), F.count_if(~F.col("ok")).alias("failed_attempts")))
    joined = links.join(attempts, "url", "left")
    return (joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
            .select("url", "shares", "first_received",
                    F.coalesce(F.col("failed_attempts"), F.lit(0)).cast("bigint").alias("failed_attempts")))
