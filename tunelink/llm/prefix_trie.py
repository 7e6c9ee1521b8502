"""A trie of all conversations, in which those that begin alike share their first turns.

The trie is a z-fast trie. A compacted node stands for a branching or an end and
keeps the run of turns since its parent; it is found by the digest of its path
up to one depth, its handle: the depth within its run that most powers of two
divide. A conversation therefore finds the node where it leaves the trie by a
binary search over depths, with one lookup a step, however deep the trie is.

Conversations are inserted in batches. In each, all that are left look for
their exits at once; of those that leave at the same place with the same next
turn, one is inserted with its whole rest, and the others search on in the next
batch. The one that stays longest with another goes first: the others then leave
it at places of their own, so a few batches do even where branches are long.
All steps are joins and aggregations over tables of digests; no text is moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelink.llm.words import prepare_workers, released
from tunelink.session import materialize

WIDTH = 16  # bytes of a path's digest
NOTHING = hashlib.sha256(b"").hexdigest()
IDS_IN_BLOCK = 1000
PATH_SCHEMA = "conv_id BIGINT, path BINARY, chars ARRAY<BIGINT>"
NODE = ["node", "parent", "top", "depth", "run", "chars"]
STEPS_AT_ONCE = 4  # enough for conversations of up to 15 turns
MAX_BATCHES = 200


def two_fattest(low: Column, high: Column) -> Column:
    """The number above ``low`` and up to ``high`` that the highest power of two divides."""
    zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return F.call_function("shiftleft", F.call_function("shiftright", high, zeros), zeros)


def _digest(path: Column, depth: Column) -> Column:
    """The digest of the first ``depth`` turns, from the digests of all beginnings in a row."""
    return F.substr(path, (depth - 1) * WIDTH + 1, F.lit(WIDTH))


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation with the digests of all its beginnings, and the characters up to each turn, starting with 0."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    said = (turns.where("conv_id is not null")
            .select(F.col("conv_id").cast("bigint"), F.struct("turn", content.alias("content"), F.length(text).alias("chars")).alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")))
    silent = conversations.select(F.col("conv_id").cast("bigint")).where("conv_id is not null").distinct()
    whole = silent.join(said, "conv_id", "full").select("conv_id", F.col("said.content").alias("content"), F.col("said.chars").alias("chars"))

    def chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            paths, chars = [], []
            for contents, lengths in zip(batch["content"].to_pylist(), batch["chars"].to_pylist()):
                chain, path, upto = hashlib.blake2b(digest_size=WIDTH), bytearray(), [0]
                for content, length in zip(contents or (), lengths or ()):
                    chain.update(content)
                    path += chain.digest()
                    upto.append(upto[-1] + length)
                paths.append(bytes(path))
                chars.append(upto)
            yield pa.record_batch([batch["conv_id"], pa.array(paths, pa.binary()), pa.array(chars, pa.list_(pa.int64()))],
                                  names=["conv_id", "path", "chars"])

    return whole.mapInArrow(chained, PATH_SCHEMA).withColumn(
        "node", F.substr("path", F.greatest(F.length("path") - WIDTH + 1, F.lit(1)), F.lit(WIDTH)))


def _ends(sequences: DataFrame) -> DataFrame:
    """For each node where conversations end: how many do, the smallest id, and the hash of all ids in order.

    Ids are joined in blocks first, so that a node where very many end gives
    its task few rows, which pass through the hash one by one.
    """
    blocks = (sequences.groupBy("node", F.floor(F.col("conv_id") / IDS_IN_BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
              .select("node", "block", F.size("ids").cast("bigint").alias("n"), F.get("ids", F.lit(0)).alias("first"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, kinds = ["node", "ended", "first_ended", "ends_sha256"], [pa.binary(), pa.int64(), pa.int64(), pa.string()]
        open_node, rows = None, []
        for batch in released(batches):
            for node, n, first, ids in zip(*(batch[c].to_pylist() for c in ("node", "n", "first", "ids"))):
                if open_node is None or node != open_node[0]:
                    if open_node:
                        rows.append((*open_node[:3], open_node[3].hexdigest()))
                    open_node = [node, n, first, hashlib.sha256(ids.encode())]
                else:
                    open_node[1] += n
                    open_node[3].update(b"," + ids.encode())
            if rows:
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                rows = []
        if open_node:
            yield pa.record_batch([pa.array([v], k) for v, k in zip((*open_node[:3], open_node[3].hexdigest()), kinds)], names=names)

    return (blocks.repartition("node").sortWithinPartitions("node", "block").drop("block")
            .mapInArrow(hashed, "node BINARY, ended BIGINT, first_ended BIGINT, ends_sha256 STRING"))


def _search(searching: DataFrame, handles: DataFrame) -> DataFrame:
    """One step: look up the path up to the two-fattest depth between ``low`` and ``high``, and narrow these by what is found."""
    ahead, met, path = F.col("low") < F.col("high"), F.col("_node").isNotNull(), F.col("path")
    # Rows that are done look for their own end, which spreads them.
    probe = F.when(ahead, two_fattest(F.col("low"), F.col("high")))
    looked = searching.select("*", probe.alias("probe"), F.coalesce(_digest(path, probe), F.col("node")).alias("handle")).join(handles, "handle", "left")
    whole = F.coalesce((F.col("_depth") <= F.col("length")) & (_digest(path, F.col("_depth")) == F.col("_node")), F.lit(False))
    # A node whose run the path shares in part is where it leaves: the search ends at the node above.
    low = F.when(ahead & met, F.when(whole, F.col("_depth")).otherwise(F.col("_top"))).otherwise(F.col("low"))
    high = F.when(~ahead | whole, F.col("high")).when(met, F.col("_top")).otherwise(F.col("probe") - 1)
    return looked.select(*(c for c in searching.columns if c not in ("low", "high")), low.alias("low"), high.alias("high"))


def _exits(left: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find where each path leaves the trie: ``at``, the depth it shares with it, and ``edge``, the node whose run it leaves.

    ``edge`` is null where it leaves at a node. ``known`` is the depth of a node
    known to lie on the path, from which the search starts. Long conversations
    take more steps than most, and go on alone.
    """
    handles = nodes.select(_digest(F.col("run"), two_fattest(F.col("top"), F.col("depth")) - F.col("top")).alias("handle"),
                           F.col("top").alias("_top"), F.col("depth").alias("_depth"), F.col("node").alias("_node")).where("_depth > 0").hint("merge")
    searching, found = left.select("*", F.col("known").alias("low"), F.col("length").alias("high")), None
    while found is None or not searching.isEmpty():
        for _ in range(STEPS_AT_ONCE):
            searching = _search(searching, handles)
        searching = materialize(searching)
        done = searching.where("low >= high")
        found = found.unionByName(done) if found is not None else done
        searching = searching.where("low < high")
    runs = nodes.where("depth > 0").select(F.substr("run", F.lit(1), F.lit(WIDTH)).alias("next"), F.col("node").alias("edge"),
                                           F.col("run").alias("_run"), F.col("depth").alias("_depth")).hint("merge")
    onward = found.withColumn("next", F.when(F.col("low") < F.col("length"), _digest(F.col("path"), F.col("low") + 1)).otherwise(F.col("node")))
    steps = F.sequence(F.lit(1), F.least("_depth", "length") - F.col("low"))
    shared = F.size(F.filter(steps, lambda i: _digest(F.col("_run"), i) == _digest(F.col("path"), F.col("low") + i)))
    inside = F.col("edge").isNotNull() & (F.col("low") < F.col("length"))
    return onward.join(runs, "next", "left").select(
        *[c for c in left.columns if c != "known"], F.col("low").alias("known"), F.when(inside, F.col("edge")).alias("edge"),
        F.when(inside, F.col("low") + shared).otherwise(F.col("low")).alias("at"))


def _cut_runs(nodes: DataFrame, cuts: DataFrame) -> DataFrame:
    """Cut nodes' runs at the given depths; every piece but the last becomes a node of its own."""
    cut = nodes.join(cuts, "node", "left")
    depths = F.array_sort(F.array_union(F.coalesce("at", F.array().cast("array<int>")), F.array("depth")))
    pieces = F.transform(depths, lambda low, i: F.struct(
        F.when(i == 0, F.col("top")).otherwise(F.get(depths, i - 1)).alias("top"), low.alias("depth")))
    piece = cut.select("node", "parent", "run", "chars", F.col("top").alias("_top"), F.explode(pieces).alias("piece"))
    top, depth = F.col("piece.top"), F.col("piece.depth")
    return piece.select(
        F.when(depth == 0, F.col("node")).otherwise(_digest(F.col("run"), depth - F.col("_top"))).alias("node"),
        F.when(top == F.col("_top"), F.col("parent")).otherwise(_digest(F.col("run"), top - F.col("_top"))).alias("parent"),
        top.alias("top"), depth.alias("depth"),
        F.substr("run", (top - F.col("_top")) * WIDTH + 1, (depth - top) * WIDTH).alias("run"),
        F.slice("chars", top - F.col("_top") + 1, depth - top + 1).alias("chars"))


def _longest_shared(paths: DataFrame) -> DataFrame:
    """``shares``, the depth of the longest beginning that a path has in common with another; one path stands for each beginning."""
    beginnings = paths.select("node", F.posexplode(F.transform(F.sequence(F.lit(1), "length"), lambda i: _digest(F.col("path"), i))).alias("at", "start"))
    met = beginnings.groupBy("start").agg(F.min("node").alias("node"), F.max("node").alias("other"), F.first("at").alias("at"))
    return met.where("node <> other").groupBy("node").agg((F.max("at") + 1).alias("shares"))


def _insert_all(paths: DataFrame) -> DataFrame:
    """Build the compacted trie of distinct paths, batch by batch, from the root alone."""
    spark = paths.sparkSession
    nodes = spark.range(1).select(
        F.lit(b"").alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).alias("top"), F.lit(0).alias("depth"),
        F.lit(b"").alias("run"), F.array(F.lit(0).cast("bigint")).alias("chars"))
    paths = paths.where(F.length("path") > 0).withColumn("length", (F.length("path") / WIDTH).cast("int"))
    left = materialize(paths.join(_longest_shared(paths), "node", "left").select(
        "node", "path", "chars", "length", F.lit(0).alias("known"), F.coalesce("shares", F.lit(0)).alias("shares")))
    for batch in range(MAX_BATCHES):
        if left.isEmpty():
            return nodes
        if batch:
            exits = materialize(_exits(left, nodes))
        else:  # all leave at the root
            exits = left.withColumn("edge", F.lit(None).cast("binary")).withColumn("at", F.lit(0))
        cuts = exits.where("edge is not null").groupBy(F.col("edge").alias("node")).agg(F.collect_set("at").alias("at"))
        leaving = exits.where("at < length").withColumn("leaves_by", _digest(F.col("path"), F.col("at") + 1))
        chosen = leaving.groupBy("leaves_by").agg(F.max(F.struct("shares", "node")).alias("first")).select("first.node")
        leaves = leaving.join(chosen, "node").select(
            "node", F.when(F.col("at") == 0, F.lit(b"")).otherwise(_digest(F.col("path"), F.col("at"))).alias("parent"),
            F.col("at").alias("top"), F.col("length").alias("depth"),
            F.substr("path", F.col("at") * WIDTH + 1, (F.col("length") - F.col("at")) * WIDTH).alias("run"),
            F.slice("chars", F.col("at") + 1, F.col("length") - F.col("at") + 1).alias("chars"))
        nodes = materialize(_cut_runs(nodes, cuts).select(*NODE).unionByName(leaves.select(*NODE)))
        left = materialize(leaving.join(chosen, "node", "left_anti").select(*left.columns))
    raise RuntimeError(f"conversations were left after {MAX_BATCHES} batches")


def _sum_subtrees(nodes: DataFrame, sums: list[str], least: str) -> DataFrame:
    """Add up ``sums``, and take the least of ``least``, over every node's subtree.

    In each round all nodes pass what they have gathered to an ancestor twice
    as far as before, so the rounds are few in deep tries too.
    """
    own = materialize(nodes.select("node", F.col("parent").alias("above"), *sums, least))
    while not own.where("above is not null").isEmpty():
        passed = own.where("above is not null").groupBy(F.col("above").alias("node")).agg(
            *(F.sum(c).alias(f"_{c}") for c in sums), F.min(least).alias("_least"))
        further = own.select(F.col("node").alias("above"), F.col("above").alias("_above"))
        own = materialize(own.join(passed, "node", "left").join(further, "above", "left").select(
            "node", F.col("_above").alias("above"), *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums),
            F.least(least, "_least").alias(least)))
    return own.drop("above")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return a row for each distinct beginning of a conversation, the empty one included.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. ``conversations`` may name further ``conv_id`` that have no
    turns. Turns are ordered by ``turn``, null first, ties by their content; a
    null role or text counts as empty, and repeated rows are turns of their
    own. Rows without ``conv_id`` belong to no conversation. Without
    conversations there are no rows.

    A beginning's members are the conversations that start with it. Columns:
    ``conv_id``, the smallest member; ``depth``, its number of turns;
    ``parent_conv_id``, the same of the beginning one turn shorter, null for the
    empty one; ``n_convs``, members; ``n_children``, beginnings one turn longer;
    ``n_leaves``, longest beginnings below it; ``saved_tokens``, the characters
    that need no second copy below it, itself included; ``ends_sha256``, a hash
    of the members that end with it. 24 bytes for each turn of one conversation
    must fit into a row.
    """
    spark = turns.sparkSession
    prepare_workers(spark)
    sequences = materialize(_sequences(turns, conversations if conversations is not None else turns))
    if sequences.isEmpty():
        return spark.createDataFrame([], "conv_id BIGINT, depth BIGINT, parent_conv_id BIGINT, n_convs BIGINT, n_children BIGINT, "
                                         "n_leaves BIGINT, saved_tokens BIGINT, ends_sha256 STRING")
    paths = sequences.groupBy("node").agg(F.first("path").alias("path"), F.first("chars").alias("chars"))
    nodes = _insert_all(paths)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    last = F.element_at("chars", -1)
    known = materialize(nodes.join(_ends(sequences), "node", "left").join(children, "node", "left").select(
        *NODE, "first_ended", F.coalesce("ended", F.lit(0)).alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"), F.col("n_children").isNull().cast("bigint").alias("n_leaves"),
        (F.coalesce("ended", F.lit(0)) * last).alias("said"), (last - F.get("chars", F.lit(0))).alias("kept")))
    below = _sum_subtrees(known, ["n_convs", "n_leaves", "said", "kept"], "first_ended")
    above = below.select(F.col("node").alias("parent"), F.col("first_ended").alias("parent_first"))
    whole = (known.select(*NODE, F.col("n_children").alias("branches"), "ends_sha256")
             .join(below, "node").join(above, "parent", "left"))

    # A run of turns becomes one row for each depth. What its members said from there on, less one copy, is saved.
    here = F.explode(F.when(F.col("depth") == 0, F.array(F.lit(0))).otherwise(F.sequence(F.col("top") + 1, F.col("depth"))))
    before = F.coalesce(F.get("chars", F.col("at") - F.col("top") - 1), F.lit(0))
    ends = F.col("at") == F.col("depth")
    return whole.withColumn("at", here).select(
        F.col("first_ended").alias("conv_id"), F.col("at").cast("bigint").alias("depth"),
        F.when(F.col("at") == 0, None).when(F.col("at") == F.col("top") + 1, F.col("parent_first")).otherwise(F.col("first_ended"))
        .alias("parent_conv_id"), "n_convs", F.when(ends, F.col("branches")).otherwise(1).alias("n_children"), "n_leaves",
        (F.col("said") - F.col("n_convs") * before - F.col("kept") + before - F.get("chars", F.lit(0))).alias("saved_tokens"),
        F.when(ends, F.col("ends_sha256")).otherwise(NOTHING).alias("ends_sha256"))
