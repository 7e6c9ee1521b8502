"""Allowing and blocking web addresses by host and path rules.

A rule names a host and a path. It fits every address whose host is that host
or a subdomain of it and whose path begins with the rule's path. Every address
is expanded into its host suffixes and path folders, which meet the rules in an
equality join on a short hash; full digests then confirm the match. No address
is ever compared with all rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH_PREFIX = 8  # hexadecimal digits, 32 bits


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def _folder(path: Column) -> Column:
    """A path up to its last slash: the longest folder that a rule's path names in full."""
    return F.regexp_extract(path, r"(?s)^.*/", 0)


def _suffixes(host: Column) -> Column:
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)),
                       lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def _folders(path: Column, deepest: int) -> Column:
    """The empty folder and those of up to ``deepest`` slashes."""
    parts = F.split(path, "/")
    most = F.least(F.size(parts) - 1, F.lit(deepest))
    return F.transform(F.sequence(F.lit(0), most),
                       lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.lit("/"))))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` by its ``url``.

    ``rules`` has ``host``, ``path`` (strings) and ``verdict``. The fitting rule
    with the longest host and path wins; of equally long ones ``block`` does. An
    address that no rule fits has a null rule and the ``default`` verdict, and so
    has a null address or one without ``://``, whose host and path are empty.
    Columns of ``pages`` with one of the added names are replaced. Repeated rows
    stay; each distinct address is judged once.
    """
    rules = rules.select(F.concat("host", "path").alias("rule"), F.col("path").alias("rule_path"), "verdict",
                         _digest(F.col("host"), _folder(F.col("path"))).alias("rule_digest"))
    deepest = rules.agg(F.max(F.size(F.split("rule_path", "/")) - 1)).first()[0] or 0
    addresses = (pages.select("url").where("url is not null").distinct()
                 .select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
                 .where("host <> ''"))
    expanded = (addresses.select("url", "path", F.explode(_suffixes(F.col("host"))).alias("suffix"))
                .select("url", "path", "suffix", F.explode(_folders(F.col("path"), deepest)).alias("folder"))
                .select("url", "path", _digest(F.col("suffix"), F.col("folder")).alias("digest")))
    fitting = (expanded.join(rules, F.substring("digest", 1, HASH_PREFIX) == F.substring("rule_digest", 1, HASH_PREFIX))
               .where(F.col("digest") == F.col("rule_digest"))
               .where(F.startswith("path", "rule_path")))
    best = fitting.groupBy("url").agg(F.max(F.struct(F.length("rule"), F.col("verdict"), F.col("rule"))).alias("best"))
    kept = pages.drop("host", "path", "rule", "verdict")
    judged = best.select(F.col("url").alias("_url"), "best.rule", "best.verdict")
    return (kept.join(judged, kept["url"] == judged["_url"], "left")
            .select(*(kept[c] for c in kept.columns), url_host(kept["url"]).alias("host"), url_path(kept["url"]).alias("path"),
                    "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))
            .fillna("", ["host", "path"]))
