"""Mixing sources to target weights in blocks of equal size.

Targets share the corpus among the sources by weight, up to a number of
repeats. The mix is cut into blocks of equal word counts, and the
Sainte-Laguë method gives each block to the source with the highest quotient
target / (2 * blocks given + 1). Each source then fills its blocks from its
documents in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelink.session import materialize

SPACE = r"\x20\x09-\x0D"
FEWEST_BLOCKS = 1000  # a small corpus gets smaller blocks instead of fewer
STRETCHES = 1024  # parts of a source's seeded order that are lined up independently


def word_count(text: Column) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"^[{SPACE}]+", "")
    pieces = F.split(trimmed, rf"[{SPACE}]+")
    return (F.size(pieces) - F.when(F.element_at(pieces, -1) == "", 1).otherwise(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: float) -> DataFrame:
    """``source``, ``source_size``, ``target``: each source's part of the mix, which is as large as the corpus.

    Sources take ``weights`` in code point order, null last, starting over when
    they run out. No target exceeds ``most_repeats`` times its source's size;
    the excess goes to the others by weight. This handles a row for each source.
    """
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("limit_ratio", "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]), turn))
               .withColumn("limit", F.col("source_size") * float(most_repeats))
               .withColumn("limit_ratio", F.col("limit") / F.col("weight")))
    # With sources by rising limit ratio, this is what a unit of weight gets if those before have reached their limits.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("limit_ratio") > F.col("level"), F.col("level"))).over(everything))
            .select("source", "source_size",
                    F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target")))


def source_quotas(targets: DataFrame, block: int, shards: int) -> DataFrame:
    """``source`` and ``upto``: how many blocks it has in the first 1, 2, ... ``shards`` shards of the mix.

    A shard holds an equal part of all blocks, and the method never takes a
    block back as their number grows, so differences of ``upto`` are the
    quotas of each shard. Only the last few quotients of each source compete:
    the rest of its blocks follow from its share.
    """
    everything = Window.partitionBy("shard")
    total, sources = F.sum("target").over(everything), F.count("*").over(everything)
    houses = (targets.where("target > 0").select("source", "target", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("shard"))
              .withColumn("total", total).withColumn("sources", sources)
              .withColumn("blocks", F.round(F.round(F.col("total") / block) * F.col("shard") / shards).cast("bigint"))
              .withColumn("share", F.col("target") / F.col("total"))
              .withColumn("sure", F.greatest(F.floor(F.col("share") * (F.col("blocks") - F.col("sources") / 2) + 0.5), F.lit(0)))
              .withColumn("open", F.col("blocks") - F.sum("sure").over(everything)))
    highest = Window.partitionBy("shard").orderBy(F.desc("quotient"), F.asc_nulls_last("source"))
    won = (houses.withColumn("given", F.explode(F.sequence(
               F.col("sure"), F.col("sure") + F.ceil(F.col("share") * F.col("sources") * 1.5) + 2)))
           .withColumn("quotient", F.col("target") / (2 * F.col("given") + 1))
           .withColumn("place", F.row_number().over(highest))
           .groupBy("source", "shard").agg((F.first("sure") + F.count_if(F.col("place") <= F.col("open"))).alias("upto")))
    return won.groupBy("source").agg(F.transform(F.array_sort(F.collect_list(F.struct("shard", "upto"))),
                                                 lambda x: x["upto"]).alias("upto"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most_repeats: float = 3, block: int = 32,
                shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target``, ``taken`` and ``mix_shard`` to every document.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (its words), and may carry
    more columns, which stay, except those of the four names. Repeated rows are
    taken each on its own. ``taken`` counts the words the mix takes from the
    document, repeats included: whole passes, and for the last document that a
    source's quota reaches, its first words. ``mix_shard`` (from 1) is where its
    first word lands, null if the mix takes none. Documents without words are
    never taken. The same documents give the same mix.
    """
    added = ("source_size", "target", "taken", "mix_shard")
    others = [c for c in docs.columns if c not in ("doc_id", "source", "size", *added)]
    columns = [c for c in docs.columns if c not in added]
    docs = docs.select("doc_id", "source", "size", F.struct(F.lit(0).alias("_"), *others).alias("_more"))  # out of the way of the names used here
    targets = materialize(source_targets(docs.select("source", "size"), weights, most_repeats))
    whole = targets.agg(F.sum("source_size")).first()[0] or 0
    block = max(1, min(block, whole // FEWEST_BLOCKS))
    plan = materialize(
        targets.join(source_quotas(targets, block, shards).withColumnRenamed("source", "_source"),
                     F.col("source").eqNullSafe(F.col("_source")), "left")
        .select(F.col("source").alias("_source"), "source_size", "target", "upto",
                F.least(F.coalesce(F.element_at("upto", -1) * block, F.lit(0)),
                        F.floor(F.col("source_size") * float(most_repeats))).alias("words")))

    order = F.xxhash64("doc_id", "size", F.lit(seed))
    lined = docs.withColumn("_order", order).withColumn("_stretch", F.pmod("_order", F.lit(STRETCHES)))
    before = Window.partitionBy("source").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    bases = (lined.groupBy("source", "_stretch").agg(F.sum("size").alias("_size"))
             .select(F.col("source").alias("_source"), F.col("_stretch").alias("_of"),
                     F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base")))
    bases = bases.join(plan.withColumnRenamed("_source", "_name"), F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    inside = (Window.partitionBy("source", "_stretch").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, 0))
    placed = (lined.withColumn("_end", F.sum("size").over(inside))
              .join(bases, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_stretch") == F.col("_of")))
              .withColumn("_start", F.col("_base") + F.col("_end") - F.col("size")))
    passes = F.coalesce(F.floor(F.col("words") / F.col("source_size")), F.lit(0))
    rest = F.col("words") - passes * F.col("source_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start")))
    shard = F.size(F.filter("upto", lambda blocks: blocks * block <= F.col("_start"))) + 1
    return (placed.withColumn("taken", taken.cast("bigint"))
            .select(*(F.col("_more")[c].alias(c) if c in others else F.col(c) for c in columns),
                    "source_size", "target", "taken", F.when(F.col("taken") > 0, shard).alias("mix_shard")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as the mix takes it, with the columns of ``docs``.

    A document of which only the first words are taken is cut after them, and
    its ``n_chars``, if it has them, are counted again.
    """
    whole = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct(*docs.columns).alias("_doc"))
    mixed = mix_sources(whole, **options).where("taken > 0")
    copies = mixed.withColumn("_words", F.explode(F.transform(
        F.sequence(F.lit(0), F.floor((F.col("taken") - 1) / F.col("size"))),
        lambda i: F.least(F.col("size"), F.col("taken") - i * F.col("size")))))
    text = F.col("_doc")["text"]
    first_words = F.call_function("regexp_extract", text, F.concat(
        F.lit(rf"^(?:[{SPACE}]*+[^{SPACE}]++){{"), F.col("_words").cast("string"), F.lit("}+")), F.lit(0))
    cut = F.col("_words") < F.col("size")
    changed = {"text": F.when(cut, first_words).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(cut, F.length(first_words)).otherwise(F.col("_doc")["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return copies.select(*(changed.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns))
