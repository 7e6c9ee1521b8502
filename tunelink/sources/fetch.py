"""Fetching the pages of shared links.

The fetch job is the only step with side effects outside Spark. It reads the
worklist (each link that still needs a page, once however often it was
shared), spreads the links over tasks, fetches them with a transport that is
passed in, and writes every attempt, failures included, to the fetch log
before anything reads it again, so each link is requested once per run.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tunelink.operators import feed as FD
from tunelink.operators import pages as PG
from tunelink.operators import shares as SH
from tunelink.session import run_folder, ship_package
from tunelink.sources.tables import PAGES_SCHEMA, read_feed_spread, read_pages_spread

# A transport takes a link and returns (http_status or None, body or None, error or None).
Transport = Callable[[str], tuple]

ALLOWED_HOSTS = ("open.spotify.com",)
USER_AGENT = "tunelink-page-fetcher/0.1"


def http_transport(timeout_seconds: float = 10.0) -> Transport:
    """A transport over HTTP(S); redirects are followed only to allowed hosts."""

    class _Redirects(urllib.request.HTTPRedirectHandler):
        def redirect_request(self, req, fp, code, msg, headers, newurl):
            if urllib.parse.urlsplit(newurl).hostname not in ALLOWED_HOSTS:
                raise urllib.error.HTTPError(newurl, code, "redirect to a host that is not allowed", headers, fp)
            return super().redirect_request(req, fp, code, msg, headers, newurl)

    opener = urllib.request.build_opener(_Redirects())

    def fetch(url: str) -> tuple:
        request = urllib.request.Request(url, headers={"User-Agent": USER_AGENT})
        try:
            with opener.open(request, timeout=timeout_seconds) as response:
                body = response.read().decode("utf-8", errors="replace")
                return response.status, body, None
        except urllib.error.HTTPError as exc:
            return exc.code, None, f"HTTP error fetching URL. Status={exc.code}"
        except Exception as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    return fetch


def offline_transport(url: str) -> tuple:
    """A transport for hosts without network access: every attempt fails without a response."""
    return None, None, "no network access: fetch not attempted"


def _fetch_id(url: str, fetched_at: dt.datetime) -> int:
    return (zlib.crc32(url.encode("utf-8")) << 31) ^ int(fetched_at.timestamp() * 1000)


def fetch_pages(urls: DataFrame, transport: Transport, tasks: int = 64, at_once: int = 8,
                allowed_hosts: tuple[str, ...] = ALLOWED_HOSTS) -> DataFrame:
    """One fetch attempt per distinct link in ``urls`` (column ``url``), as fetch-log rows.

    The links are spread over ``tasks`` tasks, each of which fetches ``at_once``
    at a time. Links whose host is not allowed are refused without a request. The result
    is lazy; write it before using it twice, or pages are fetched again.
    """
    def attempt(url: str) -> tuple:
        host = urllib.parse.urlsplit(url).hostname
        if host not in allowed_hosts:
            status, html, error = None, None, f"host not allowed: {host}"
        else:
            status, html, error = transport(url)
        now = dt.datetime.now(dt.timezone.utc)
        if status != 200 and error is None:
            error = f"HTTP error fetching URL. Status={status}"
        return _fetch_id(url, now), url, pd.Timestamp(now), status, error, html

    def run(batches):
        columns = ["fetch_id", "url", "fetched_at", "http_status", "error", "html"]
        with ThreadPoolExecutor(at_once) as pool:
            for batch in batches:
                for i in range(0, len(batch), 10 * at_once):  # few pages in memory at a time
                    found = list(pool.map(attempt, batch["url"][i: i + 10 * at_once]))
                    yield pd.DataFrame(found, columns=columns).astype({"http_status": "Int32"})

    ship_package(urls.sparkSession)
    distinct = urls.select("url").where("url is not null").repartition(tasks, "url").distinct()
    return distinct.mapInPandas(run, PAGES_SCHEMA)


def fetch_worklist_pages(spark: SparkSession, data_dir: str, transport: Transport,
                         log_folder: str | None = None) -> DataFrame:
    """Fetch every link on the worklist once and append the attempts to a fetch log folder."""
    kept = SH.kept_share_inputs(FD.parse_feed(read_feed_spread(spark, data_dir)))
    worklist = PG.fetch_worklist(kept, read_pages_spread(spark, data_dir))
    folder = log_folder or f"{run_folder(spark, 'fetch_pages')}/link_pages"
    fetch_pages(worklist, transport).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)
