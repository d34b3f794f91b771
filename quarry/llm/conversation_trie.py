"""The trie of conversation prefixes, with totals per subtree.

Conversations that begin with the same turns share a path from the root. A node is known
by the hashes of its turns, combined by XOR with their places, so prefixes of very long
conversations are computed in pieces and put together.

Totals of subtrees roll up in bands of fixed height: each node adds its values to its
ancestors within its band only. The sums of band roots form a trie of an eighth of the
height, which is rolled up the same way; its finished totals then enter the bands above.
A node is thus repeated at most eight times, and the number of steps grows with the
logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import stage

BAND = 8
# Turns of one conversation that are put in order together, as a power of two; whole bands of every height up to BAND**4.
PIECE_BITS = 12
# Parents with at least this share of all children are looked up in a broadcast table, which they bound.
HOT_PARENTS = 100_000
# Rebuilt conversations take fewer turns than this from the first conversation of their family of FAMILY.
MOST_BORROWED, FAMILY = 9, 5
ROOT = "named_struct('depth', 0L, 'a', 0L, 'b', 0L)"


def _node(depth: Column, a: Column, b: Column) -> Column:
    return F.struct(depth.alias("depth"), a.alias("a"), b.alias("b"))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Stored ``(conv_id, part, at, a, b, size)``: ``at`` rises with the order of a conversation's turns within each ``part``.

    Turns are ordered by ``turn`` (null first), then ``role`` and ``text``.
    """
    found = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    # Equal rows are told apart by a hash of their place, so that many of them need not stay together.
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "spread"]
    found = found.withColumn("spread", F.xxhash64(F.monotonically_increasing_id())).repartitionByRange(*order).sortWithinPartitions(*order)
    return stage(
        found.select(
            "conv_id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
            F.xxhash64("role", "text").alias("a"), F.xxhash64("text", "role", F.lit(1)).alias("b"),
            F.octet_length("text").cast("long").alias("size"),
        ),
        "ordered-turns",
    )


def conversation_spans(turns: DataFrame) -> DataFrame:
    """For each conversation and part of :func:`ordered_turns`: where it begins, how many turns lie before, and its family.

    A conversation's rebuilt form begins with the first ``borrowed`` turns of the family's first
    conversation, followed by its own turns after the first ``wanted``.
    """
    parts = turns.groupBy("conv_id", "part").agg(F.min("at").alias("first_at"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    parts = parts.select(
        "conv_id", "part", "first_at", F.sum("n").over(whole).alias("n_turns"),
        (F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")).alias("before"),
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % MOST_BORROWED).alias("wanted"),
        (F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))).alias("family"),
    )
    families = parts.where("before = 0").groupBy("family").agg(
        F.collect_list(F.struct("conv_id", "wanted", "n_turns")).alias("members"),  # at most FAMILY
        F.coalesce(F.max(F.when(F.col("conv_id") == F.col("family"), F.col("n_turns"))), F.lit(0)).alias("n_first"),
    )
    members = F.transform("members", lambda m: F.struct(
        m["conv_id"].alias("conv_id"), m["wanted"].alias("wanted"),
        (F.greatest(m["n_turns"] - m["wanted"], F.lit(0)) + F.least(m["wanted"], "n_first")).alias("length"),
    ))
    spans = parts.join(families.withColumn("members", members), "family")
    return stage(spans.withColumn("borrowed", F.least("wanted", "n_first")).withColumn(
        "length", F.greatest(F.col("n_turns") - F.col("wanted"), F.lit(0)) + F.col("borrowed")
    ), "conversation-spans")


def rebuilt_turns(turns: DataFrame, spans: DataFrame) -> DataFrame:
    """``(conv_id, depth, last, a, b, size)``: the turns of the rebuilt conversations, counted from 1."""
    place = F.col("at") - F.col("first_at") + F.col("before") + 1
    own_depth = F.col("place") - F.col("wanted") + F.col("borrowed")
    own = F.when(F.col("place") > F.col("wanted"), F.array(F.struct(
        F.col("conv_id"), own_depth.alias("depth"), (own_depth == F.col("length")).alias("last"),
    ))).otherwise(F.array())
    lent = F.when((F.col("conv_id") == F.col("family")) & (F.col("place") < MOST_BORROWED), F.transform(
        F.filter("members", lambda m: m["wanted"] >= F.col("place")),
        lambda m: F.struct(m["conv_id"].alias("conv_id"), F.col("place").alias("depth"), (m["length"] == F.col("place")).alias("last")),
    )).otherwise(F.array())
    placed = turns.join(spans, ["conv_id", "part"]).withColumn("place", place)
    return placed.select(F.explode(F.concat(own, lent)).alias("to"), "a", "b", "size").select("to.*", "a", "b", "size")


def prefix_chains(rebuilt: DataFrame) -> tuple[DataFrame, int]:
    """``(conv_id, depth, node, parent, last, size)`` per turn of ``rebuilt``, and the greatest depth."""
    piece = F.shiftright("depth", PIECE_BITS)
    so_far = Window.partitionBy("conv_id", piece).orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    turn = rebuilt.select(
        "conv_id", "depth", "last", "size", F.xxhash64("depth", "a", "b").alias("x"), F.xxhash64("b", "depth", "a").alias("y")
    )
    local = stage(
        turn.withColumn("a", F.expr("bit_xor(x)").over(so_far)).withColumn("b", F.expr("bit_xor(y)").over(so_far)), "prefix-pieces"
    )
    deepest = local.agg(F.max("depth")).first()[0] or 0
    if deepest >> PIECE_BITS:
        ends = local.where(F.col("depth") % 2**PIECE_BITS == 2**PIECE_BITS - 1)
        before = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
        carried = ends.select(
            "conv_id", (piece + 1).alias("piece"), F.expr("bit_xor(a)").over(before).alias("a0"), F.expr("bit_xor(b)").over(before).alias("b0")
        )
        later = local.where(piece > 0).withColumn("piece", piece).join(carried, ["conv_id", "piece"])
        later = later.withColumn("a", F.col("a").bitwiseXOR(F.col("a0"))).withColumn("b", F.col("b").bitwiseXOR(F.col("b0")))
        local = stage(local.where(piece == 0).unionByName(later.select(*local.columns)), "prefix-chains")
    above = [F.when(F.col("depth") > 1, F.col(k).bitwiseXOR(F.col(x))).otherwise(F.lit(0)) for k, x in (("a", "x"), ("b", "y"))]
    return local.select(
        "conv_id", "depth", _node(F.col("depth"), F.col("a"), F.col("b")).alias("node"),
        _node(F.col("depth") - 1, *above).alias("parent"), "last", "size",
    ), deepest


def subtree_totals(chains: DataFrame, values: DataFrame, deepest: int, step: int = 1) -> DataFrame:
    """``(node, n_leaves, saved)`` summed over the subtree of every node whose depth is a multiple of ``step``."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved")]
    level = chains.where(F.col("depth") % step == 0)
    piece = F.floor(F.col("depth") / (step << PIECE_BITS))
    nearest = Window.partitionBy("conv_id", piece).orderBy("depth").rowsBetween(1 - BAND, 0)
    in_band = (F.col("depth") / step).cast("long") % BAND + 1
    path = F.collect_list("node").over(nearest)
    paths = level.select("conv_id", "node", path.alias("path"), in_band.alias("height"))
    paths = paths.withColumn("path", F.expr("slice(path, -cast(least(height, size(path)) as int), size(path))"))
    held = paths.groupBy("node").agg(F.min_by(F.struct("conv_id", "path"), "conv_id").alias("way")).join(values, "node")
    held = stage(held.select("node", "way.*", "n_leaves", "saved"), "trie-bands")
    if deepest >= step * BAND:
        roots = held.where(F.col("node.depth") >= step * BAND).groupBy(F.col("path")[0].alias("node")).agg(*sums)
        finished = subtree_totals(chains, roots, deepest, step * BAND)
        above = level.select("conv_id", (F.col("depth") + step).alias("depth"), F.col("node").alias("above"))
        entering = (
            finished.join(held.select("node", "conv_id"), "node").withColumn("depth", F.col("node.depth"))
            .join(above, ["conv_id", "depth"]).groupBy(F.col("above").alias("node"))
            .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        )
        held = held.join(entering, "node", "left").select(
            "node", "path", (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"),
        )
    return held.select(F.explode("path").alias("node"), "n_leaves", "saved").groupBy("node").agg(*sums)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 per node of its pieces of text, joined by commas; a node's pieces follow each other."""
    node, running = None, None
    for batch in batches:
        done: list[tuple] = []
        for *key, ids in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if key == node:
                running.update(f",{ids}".encode())
                continue
            if running:
                done.append((*node, running.hexdigest()))
            node, running = key, hashlib.sha256(ids.encode())
        yield _digests(done)
    if running:
        yield _digests([(*node, running.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], [], []]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["depth", "a", "b", "digest"])


def member_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)`` of the ascending ids in ``ends(node, conv_id)``, joined by commas.

    Ids are first joined within ranges of 4,096, so a node where very many conversations end
    sends few rows through the one task that has to hash them in order.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", 12).alias("piece")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    pieces = pieces.select("node.*", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    in_order = pieces.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "piece").drop("piece")
    found = in_order.mapInArrow(_hash_lists, "depth long, a long, b long, digest string")
    return found.select(_node(F.col("depth"), F.col("a"), F.col("b")).alias("node"), "digest")


def _with_parents(tree: DataFrame) -> DataFrame:
    """``tree`` with ``parent_conv_id``; parents with very many children are copied to all tasks."""
    parents = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    hot = F.col("n_children") >= tree.count() / HOT_PARENTS  # at most HOT_PARENTS rows
    named = tree.join(F.broadcast(parents.where(hot).drop("n_children")), "parent", "left")
    others = named.where("parent_conv_id is null").drop("parent_conv_id").join(parents.where(~hot).drop("n_children"), "parent", "left")
    return named.where("parent_conv_id is not null").unionByName(others)


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of rebuilt conversations of ``turns(conv_id, turn, role, text)``.

    A conversation is rebuilt from the first turns of conversation ``conv_id - conv_id % 5`` and
    its own later turns; how many are taken follows from the CRC-32 of its id. Nodes are runs of
    first turns, alike in role and text (null counts as empty), and the root. ``conv_id`` is the
    smallest id among the ``n_convs`` conversations that begin so; ``n_leaves`` and
    ``saved_tokens`` cover the node's subtree, the latter counting the bytes of texts that need
    not be read again. ``ends_sha256`` covers the ids of the conversations that end at the node.
    Rows without ``conv_id`` are left out; turns that share a place are ordered by role and text;
    other columns are ignored. An empty table has no nodes. Prefixes are told apart by 128-bit hashes.
    """
    ordered = ordered_turns(turns)
    spans = conversation_spans(ordered)
    chains, deepest = prefix_chains(rebuilt_turns(ordered, spans))
    convs = spans.where("before = 0")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        F.expr(ROOT).alias("node"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size"), F.lit(None).cast("struct<depth:long,a:long,b:long>").alias("parent")
    )
    nodes = chains.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("size").alias("size"), F.max("parent").alias("parent")
    )
    nodes = stage(nodes.unionByName(root), "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stage(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "trie")
    values = tree.select("node", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    totals = subtree_totals(chains, values.where("node.depth > 0"), deepest).unionByName(
        values.agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")).select(F.expr(ROOT).alias("node"), "n_leaves", "saved")
    )
    ends = chains.where("last").select("node", "conv_id").unionByName(convs.where("length = 0").select(F.expr(ROOT).alias("node"), "conv_id"))
    return (
        _with_parents(tree).join(totals, "node").join(member_digests(ends), "node", "left")
        .select(
            "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            F.col("saved").alias("saved_tokens"), F.coalesce("digest", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )


def run_conversation_trie(spark: SparkSession, root: str) -> DataFrame:
    """The trie of the whole ``conversations`` table in folder ``root``."""
    return conversation_trie(spark.read.parquet(f"{root}/conversations.parquet"))
