"""Documents whose word 5-gram sets overlap by a Jaccard similarity of 0.8 or more.

The join works on parity sketches. The hash space of shingles is cut into cells;
a text's sketch holds, per cell, the XOR of the hashes that fall into it. Each
shingle that only one of two texts has changes one cell at most, so the number of
differing cells is a lower bound of the symmetric difference. With sizes a <= b and
a similarity of 0.8 or more, the symmetric difference is at most (a + b) / 9, which
is at most a / 4 and at most 2b / 9. So of n // 4 + 1 cells of either text, chosen by
one order that all texts share, at least one must be equal in both (the pigeonhole
principle). Cells are chosen by their number of shingles, largest first: a cell
with several shingles is rarely shared by chance or by a common passage alone. Cells
that many texts hold are counted beforehand and come last, so that texts which share no
more than a widespread passage rarely meet; that changes the order, not the guarantee.

Texts are compared within size bands that double in width; a text near the upper
edge of its band takes part in the next one as well. Every pair of texts that
shares a cell is verified on its true shingle sets, except pairs already known to
be connected: first each text meets one hub per shared cell, then only texts of
different components meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import stage
from quarry.llm.words import Block, mix, text_blocks, words

SHINGLE_WORDS = 5
# Texts link when LINK_OF * intersection >= LINK_AT * union.
LINK_AT, LINK_OF = 80, 100
SKETCH_WORDS = 8
# Cells in at least so many texts come last in the order; the most widespread ones, up to a bound of 8 MB.
CROWDED_AT, CROWDED_CELLS = 16, 1_000_000
# Cells by which two texts tell whether they have met before.
FIRST_CELLS = 32
# Sizes that allow a link at all.
NEAR_SIZE = "5 * least({0}, {1}) >= 4 * greatest({0}, {1})"

_PLACE = np.random.default_rng(5).integers(1, 2**63, SHINGLE_WORDS + 1, dtype=np.uint64) | np.uint64(1)


def shingle_sets(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text of a block, end to end, and the bounds of each text's part."""
    found, bounds = words(block)
    count = np.diff(bounds)
    rolled = np.zeros(len(found), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled[:max(len(found) - k, 0)] += found[k:] * _PLACE[k]
    rolled = mix(rolled)
    kept = np.where(count >= SHINGLE_WORDS, count - SHINGLE_WORDS + 1, np.minimum(count, 1))
    for i in np.flatnonzero((count > 0) & (count < SHINGLE_WORDS)):
        parts = np.append(found[bounds[i]:bounds[i + 1]], np.uint64(count[i])) * np.append(_PLACE[:count[i]], _PLACE[-1])
        rolled[bounds[i]] = mix(parts.sum(dtype=np.uint64, keepdims=True))[0]
    ends = np.concatenate([[0], np.cumsum(kept)])
    texts = np.repeat(np.arange(len(kept)), kept)
    hashes = rolled[np.arange(ends[-1]) - ends[texts] + bounds[texts]]
    for i in range(len(kept)):
        hashes[ends[i]:ends[i + 1]].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(kept) + 1))


def set_names(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit name per shingle set, equal for equal sets; 0 for the empty set."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)


def sketch_keys(hashes: np.ndarray, bounds: np.ndarray, crowded: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each set and the index of the set that each key belongs to.

    The sorted keys in ``crowded`` are chosen last; without that table, the keys of all filled cells are returned.
    Sets of fewer than four shingles have no keys: any different set is too far away.
    """
    sizes = np.diff(bounds)
    level = np.ceil(np.log2(np.maximum(sizes, 2) / 2)).astype(np.int64)
    keys, owners = [], []
    for above in (0, 1):
        taking = (sizes >= 4) & ((above == 0) | (5 * sizes > 8 * 2**level))
        chosen = np.repeat(taking, sizes)
        owner = np.repeat(np.arange(len(sizes)), sizes)[chosen]
        if not len(owner):
            continue
        own, bits = hashes[chosen], (level + above)[owner]
        cell = (own >> (64 - bits).astype(np.uint64)) & ((np.uint64(1) << bits.astype(np.uint64)) - np.uint64(1))
        starts = np.flatnonzero(np.diff(cell.astype(np.int64), prepend=-1) | np.diff(owner, prepend=-1))
        count = np.minimum(np.diff(starts, append=len(own)), 127).astype(np.uint64)
        seed = mix(cell[starts] * np.uint64(64) + bits[starts].astype(np.uint64))
        parity = mix(np.bitwise_xor.reduceat(own, starts) + seed)
        ranked = ((np.uint64(127) - count) << np.uint64(56)) | (parity >> np.uint64(8))
        if crowded is None:
            keys.append(ranked)
            owners.append(owner[starts])
            continue
        late = crowded[np.minimum(np.searchsorted(crowded, ranked), len(crowded) - 1)] == ranked if len(crowded) else False
        ranked = np.where(late, ranked | np.uint64(1 << 63), ranked)
        edges = np.searchsorted(owner[starts], np.arange(len(sizes) + 1))
        for i in np.flatnonzero(taking):
            part, need = ranked[edges[i]:edges[i + 1]], int(sizes[i]) // 4 + 1
            if len(part) < need:  # too few filled cells: empty ones count as equal, too
                filled = cell[starts[edges[i]:edges[i + 1]]].astype(np.int64)
                empty = np.setdiff1d(np.arange(2 ** int(level[i] + above)), filled).astype(np.uint64)
                blank = mix(mix(empty * np.uint64(64) + np.uint64(level[i] + above)))
                part = np.concatenate([part, (np.uint64(255) << np.uint64(56)) | (blank >> np.uint64(8))])
            part = np.sort(part)[:need]
            keys.append(part)
            owners.append(np.full(len(part), i))
    if not keys:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(keys).view(np.int64), np.concatenate(owners)


def bit_sketches(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """512 parity bits per set as eight 64-bit words; each shingle flips one bit."""
    count = len(bounds) - 1
    owner = np.repeat(np.arange(count), np.diff(bounds))
    bit = owner * (64 * SKETCH_WORDS) + (hashes & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.int64)
    odd = (np.bincount(bit, minlength=count * 64 * SKETCH_WORDS) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(count, SKETCH_WORDS)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            hashes, bounds = shingle_sets(block)
            yield pa.record_batch({
                "doc_id": batch.column(0)[block.first:block.last],
                "set_id": set_names(hashes, bounds),
                "n_shingles": np.diff(bounds).astype(np.int64),
                "text_hash": batch.column(2)[block.first:block.last],
            })


def crowded_cells(column: DataFrame) -> np.ndarray:
    """The sorted keys of the cells that most texts share."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                yield pa.record_batch({"key": sketch_keys(*shingle_sets(block), None)[0]})

    counts = column.mapInArrow(emit, "key long").groupBy("key").count().where(F.col("count") >= CROWDED_AT)
    found = counts.orderBy(F.desc("count"), "key").limit(CROWDED_CELLS).select("key").toPandas()["key"]
    return np.sort(found.to_numpy(dtype=np.int64).view(np.uint64))


def _emit_keys(batches: Iterator[pa.RecordBatch], crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    seen: set[int] = set()
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            hashes, bounds = shingle_sets(block)
            names, sizes = set_names(hashes, bounds), np.diff(bounds)
            keys, owners = sketch_keys(hashes, bounds, crowded)
            fresh = np.zeros(len(names), dtype=bool)
            for i, name in enumerate(names.tolist()):
                fresh[i] = name not in seen
                seen.add(name)
            keep = fresh[owners]
            yield pa.record_batch({
                "key": keys[keep], "set_id": names[owners][keep], "size": sizes[owners][keep].astype(np.int32),
            })


def _name_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            hashes, bounds = shingle_sets(block)
            sketches = bit_sketches(hashes, bounds)
            yield pa.record_batch({
                "set_id": set_names(hashes, bounds), "text": batch.column(0)[block.first:block.last],
                **{f"bits{k}": np.ascontiguousarray(sketches[:, k]) for k in range(SKETCH_WORDS)},
            })


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = np.zeros(batch.num_rows, dtype=bool)
        sides = [
            [np.split(h, b[1:-1]) for h, b in map(shingle_sets, text_blocks(batch.column(side)))] for side in (2, 3)
        ]
        for i, (a, b) in enumerate(zip(*([x for part in side for x in part] for side in sides), strict=True)):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            good[i] = LINK_OF * shared >= LINK_AT * (len(a) + len(b) - shared)
        yield pa.record_batch({"a": batch.column(0).filter(good), "b": batch.column(1).filter(good)})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` of set names that link, judged on the shingles of their texts."""
    left = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_verify, "a long, b long")


def near_duplicate_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(set_id, component)`` for every shingle set of ``docs`` that links with a different set.

    ``component`` is the smallest set name that links lead to.
    """
    column = docs.select(F.col(text).cast("string").alias("text"))
    crowded = docs.sparkSession.sparkContext.broadcast(crowded_cells(column))
    keyed = column.mapInArrow(lambda batches: _emit_keys(batches, crowded.value), "key long, set_id long, size int")
    hub = Window.partitionBy("key").orderBy("set_id")
    members = stage(
        keyed.withColumn("hub", F.first("set_id").over(hub))
        .withColumn("hub_size", F.first("size").over(hub))
        .where("set_id <> hub"),
        "shared-cells",
    )
    bits = [f"bits{k}" for k in range(SKETCH_WORDS)]
    involved = members.select("set_id").union(members.select("hub")).distinct()
    texts = stage(
        column.mapInArrow(_name_texts, "set_id long, text string, " + ", ".join(f"{x} long" for x in bits))
        .join(involved, "set_id", "left_semi").dropDuplicates(["set_id"]),
        "candidate-texts",
    )
    hubs = members.where(NEAR_SIZE.format("size", "hub_size")).groupBy("set_id", "hub").count()
    stars = hubs.groupBy(F.col("set_id").alias("b")).agg(F.max(F.struct("count", "hub"))["hub"].alias("a"))
    links = stage(_verified(stars, texts), "links")

    everyone = members.select("key", "set_id", "size").union(
        members.select("key", F.col("hub").alias("set_id"), F.col("hub_size").alias("size")).distinct()
    )
    sketched = texts.select("set_id", F.array(*bits).alias("bits"))
    for closest in (True, False):
        apart = _still_apart(everyone, connected_components(links), sketched)
        pairs = _neighbours(apart) if closest else _all_allowed(apart)
        links = stage(links.union(_verified(stage(pairs, "open-pairs"), texts)), "links")
        everyone = apart.select("key", "set_id", "size")
    return connected_components(links).withColumnRenamed("node", "set_id")


def _still_apart(cells: DataFrame, known: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of the cells that hold texts of several components, with component and bit sketch.

    Long texts that are alike share very many cells. Of cells with the same members only one is returned.
    """
    placed = cells.join(known, cells.set_id == known.node, "left").select(
        "key", "set_id", "size", F.coalesce("component", "set_id").alias("component")
    )
    placed = stage(placed, "placed-cells")
    name = F.xxhash64("set_id")
    several = placed.groupBy("key").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("members"),
        F.sum(F.shiftrightunsigned(name, 32)).alias("upper"), F.sum(name.bitwiseAND(F.lit(2**32 - 1))).alias("lower"),
    ).where("low <> high").groupBy("members", "upper", "lower").agg(F.min("key").alias("key"))
    return stage(placed.join(several.select("key"), "key", "left_semi").distinct().join(sketches, "set_id"), "open-cells")


def _distance(a: str, b: str) -> Column:
    """Hamming distance of two bit sketches."""
    return sum(F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_WORDS))


def _neighbours(apart: DataFrame) -> DataFrame:
    """Pairs of each text and the three closest of those just before it in a shuffled order of each cell."""
    order = Window.partitionBy("key").orderBy(F.xxhash64("key", "set_id"))
    before = F.lag(F.struct("set_id", "size", "component", "bits")).over(order)
    met = apart.withColumn("other", before).where(
        (F.col("component") != F.col("other.component")) & F.expr(NEAR_SIZE.format("size", "other.size"))
    ).withColumn("distance", _distance("bits", "other.bits")).where("9 * distance <= size + other.size")
    per_text = Window.partitionBy("b").orderBy("distance", "a")
    return (
        met.select(F.col("other.set_id").alias("a"), F.col("set_id").alias("b"), "distance").distinct()
        .withColumn("rank", F.row_number().over(per_text)).where("rank <= 3").select("a", "b")
    )


def _all_allowed(apart: DataFrame) -> DataFrame:
    """Every pair of texts of different components that shares a cell and that the sketches allow.

    Each text knows its first cells, so that a pair is made in the first cell it is known to share and not in all.
    """
    first = apart.groupBy("set_id").agg(F.slice(F.sort_array(F.collect_set("key")), 1, FIRST_CELLS).alias("first"))
    apart = apart.join(first, "set_id")
    a, b = apart.alias("a"), apart.alias("b")
    allowed = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.component") < F.col("b.component"))
        & F.expr(NEAR_SIZE.format("a.size", "b.size"))
        & (9 * _distance("a.bits", "b.bits") <= F.col("a.size") + F.col("b.size"))
        & (F.coalesce(F.array_min(F.array_intersect("a.first", "b.first")), F.col("a.key")) >= F.col("a.key"))
    )
    return a.join(b, allowed).select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    document's set holds its distinct runs of five words, or its whole word
    sequence when it has fewer. ``component_id`` is the smallest id that links
    lead to, the document itself included. Null and empty texts and texts without
    words have no shingles and link with nothing. Equal sets always link. A null
    id takes the smallest id of its component. Sets are told apart by 64-bit
    hashes. An empty table gives an empty result.
    """
    return _grouped(docs, id_col, text).drop("text_hash")


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("string"))


def _grouped(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """The result of :func:`near_duplicate_groups` with a hash of each row's text."""
    docs = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), _text_hash(text).alias("text_hash")
    )
    described = stage(docs.mapInArrow(_describe, "doc_id long, set_id long, n_shingles long, text_hash long"), "shingle-sets")
    smallest = described.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    placed = smallest.join(near_duplicate_sets(docs), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    placed = stage(placed, "set-components")
    first = stage(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component-ids")
    names = stage(placed.join(first, "component").select("set_id", "component_id"), "set-names")
    return described.join(names, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash",
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have the smallest id of their group, with all their columns.

    Rows that share id and text share a verdict; rows without an id always stay.
    """
    surplus = _grouped(docs, id_col, text).where("doc_id <> component_id")
    surplus = surplus.select(F.col("doc_id").alias(id_col), F.col("text_hash").alias("__text_hash")).distinct()
    marked = docs.withColumn("__text_hash", _text_hash(text))
    return marked.join(surplus, [id_col, "__text_hash"], "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def run_near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table in folder ``root``."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"))
