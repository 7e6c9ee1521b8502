"""Finding personal data: fixed formats first, then what stands in the same contexts.

Addresses, card and phone numbers in well-known formats are the seeds. The
words before them are lexical patterns. Patterns and the identifiers they
introduce form a graph: a pattern is as good as the identifiers after it are
trusted, an identifier as trusted as its best patterns. After a few rounds,
identifiers in other formats that only good patterns introduce are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.session import materialize

# Kinds in the order of the result, with the pattern of each. Possessive repeats, and starts only where a run of
# characters begins or the last match ended, keep the search linear in texts with very long runs.
KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
MAY_HOLD = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]"}
# Other runs without spaces that may be identifiers: with an at sign or five digits.
IDENTIFIER = r"(?<!\S)(?=[^\s@]{0,80}@|(?:[^\s0-9]{0,40}[0-9]){5})\S++"

CONTEXT = 64  # characters before an identifier in which its pattern is looked for
ROUNDS = 3
LEAST_SEEDS, LEAST_TRUST = 5, 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("bigint") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & _passes_luhn(_digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _matches(text: str, pattern: str, may_hold: str) -> Column:
    """The matches of ``pattern`` with the text between them: ``gap`` before each, and ``value``."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.when(F.rlike(text, F.lit(may_hold)), F.filter(pairs, lambda x: x["value"].isNotNull()))


def _with_places(found: Column) -> Column:
    """Matches with ``start`` and ``end`` in characters and the text before them (``context``)."""
    empty = F.array().cast("array<struct<start:int,end:int,value:string,context:string>>")
    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), F.right(x["gap"], F.lit(CONTEXT)).alias("context"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(found, begin, step, lambda state: state["spans"])).otherwise(empty)


def _mentions(docs: DataFrame) -> DataFrame:
    """Each document's valid spans of every kind, and its other ``identifiers``."""
    key = ["doc_id", "version"]
    rows = docs.select("doc_id", F.xxhash64("text").alias("version"), F.coalesce("text", F.lit("")).alias("text"))
    found = rows.select(*key, *(_matches("text", PATTERNS[k], MAY_HOLD[k]).alias(k) for k in KINDS),
                        _matches("text", IDENTIFIER, "[0-9@]").alias("identifiers"))
    placed = found.select(*key, *(_with_places(F.col(k)).alias(k) for k in (*KINDS, "identifiers")))
    return placed.select(*key, *map(_valid, KINDS), "identifiers")


def _valid(kind: str) -> Column:
    return F.filter(kind, lambda x: _is_valid(kind, x["value"])).alias(kind)


def _discovered(mentions: DataFrame) -> DataFrame:
    """Identifiers outside the fixed formats that trusted patterns introduce: ``doc_id``, ``version``, ``more``."""
    key = ["doc_id", "version"]
    seeds = F.flatten(F.array(*(F.transform(k, _labelled(k)) for k in KINDS)))
    covered = F.flatten(F.array(*KINDS))
    others = F.filter("identifiers", lambda x: ~F.exists(covered, lambda s: (s["start"] < x["end"]) & (x["start"] < s["end"])))
    places = (mentions.select(*key, F.explode(F.concat(seeds, F.transform(others, _labelled(None)))).alias("m"))
              .select(*key, "m.*", F.lower(F.regexp_extract("m.context", r"(\S+\s+\S+)\s*$", 1)).alias("pattern"))
              .where("pattern <> ''"))
    places = materialize(places.drop("context"))
    edges = places.groupBy("pattern", "value").agg(F.max("kind").alias("kind"))
    patterns = (edges.groupBy("pattern").agg(F.count("kind").alias("seeds"), F.mode("kind").alias("means"))
                .where(F.col("seeds") >= LEAST_SEEDS))
    edges = materialize(edges.join(patterns, "pattern"))
    trusted = edges.groupBy("value").agg(F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(0.0)).alias("trust"))
    for _ in range(ROUNDS):
        scores = edges.join(trusted, "value").groupBy("pattern").agg(F.avg("trust").alias("score"))
        trusted = materialize(edges.join(scores, "pattern").groupBy("value").agg(
            F.max(F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.col("score"))).alias("trust")))
    good = edges.where("kind is null").join(trusted.where(F.col("trust") >= LEAST_TRUST), "value").select("pattern", "value", "means")
    return (places.where("kind is null").join(good, ["pattern", "value"])
            .groupBy(*key).agg(F.collect_set(F.struct(F.col("means").alias("kind"), "start", "end")).alias("more")))


def _labelled(kind: str | None):
    return lambda x: F.struct(F.lit(kind).cast("string").alias("kind"), x["start"].alias("start"), x["end"].alias("end"),
                              x["value"].alias("value"), x["context"].alias("context"))


def _listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas, by kind and then place."""
    order = F.array_sort(F.transform(spans, lambda x: F.struct(
        F.array_position(F.lit(list(KINDS)), x["kind"]).alias("rank"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(order, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return, for every document, the number of spans in each fixed format and where all spans are.

    Columns: ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_spans`` (those in fixed formats) and ``spans`` (with the discovered
    ones, which bear the kind that their pattern mostly introduces). Spans are
    written ``kind:start:end`` in characters, end exclusive. Needs ``doc_id``
    and ``text``; other columns are ignored. A null text counts as empty.
    """
    mentions = materialize(_mentions(docs))
    key = ["doc_id", "version"]
    more = _discovered(mentions).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "more")
    base = F.flatten(F.array(*map(_plain, KINDS)))
    rows = mentions.select(*key, *(F.size(k).cast("bigint").alias(f"n_{k}") for k in KINDS), base.alias("base"))
    both = F.concat("base", F.coalesce("more", F.array().cast("array<struct<kind:string,start:int,end:int>>")))
    return (rows.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version")), "left")
            .select("doc_id", *(f"n_{k}" for k in KINDS), _listed(F.col("base")).alias("base_spans"), _listed(both).alias("spans")))


def _plain(kind: str) -> Column:
    return F.transform(kind, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
