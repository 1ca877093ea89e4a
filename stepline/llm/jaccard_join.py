"""Texts whose word-shingle sets overlap strongly, joined through a count-vector tree.

A text's shingle hashes fall into ``GROUPS`` groups; how many fall into each is its
point.  Two texts share at most the sum of the smaller counts, which bounds their
overlap from above.  The tree has three levels:

- Tiles.  A coordinate block is a random part of the hash range with a few of a text's
  shingles.  Texts whose contents agree there meet in one tile.  ``BLOCKS`` are drawn so
  that a pair at the threshold misses all of them with a chance below ``MISS``.
- Leaves.  Inside a tile, points lie in leaves with their largest coordinates.  Leaves
  whose bound is too low are passed over, then single pairs.
- Texts.  Surviving pairs are checked on their whole shingle sets.

Equal sets count as one point.  First every point is compared with the smallest one of
each of its tiles; then only pairs that are not yet in one component remain, so a group
of n near copies costs about n checks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepline.llm.links import components
from stepline.llm.storage import partitions, stored
from stepline.llm.text import mix, odd_constants, shingle_hashes, sorted_groups, text_slices, utf8, word_hashes

GROUPS = 64
IN_BLOCK = 5
MISS = 1e-9
LEAF = 16
TILE_CHUNK = 512


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for at, to in text_slices(texts):
        hashes, bounds = shingle_hashes(*word_hashes(*utf8(texts.slice(at, to - at))), width)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(hashes[first:last])


def blocks_needed(percent: int) -> int:
    """How many random blocks miss a pair at the threshold with a chance of at most ``MISS``."""
    differing = 2 * (100 - percent) / (100 + percent)
    return math.ceil(math.log(MISS) / math.log(1 - math.exp(-IN_BLOCK * differing) + math.exp(-IN_BLOCK)))


def tile_keys(hashes: np.ndarray, percent: int, factors: np.ndarray) -> np.ndarray:
    """Keys of the tiles of one shingle set; two sets meet under the size class of the larger one."""
    n = len(hashes)
    if n < percent / (100 - percent) - 1:
        return np.zeros(0, np.uint64)  # any differing set is too different
    keys = []
    for size_class in range(n.bit_length(), (n * 100 // percent).bit_length() + 1):
        limit = np.uint64(int(min(0.4, IN_BLOCK / (1 << size_class)) * 2**64))
        sums = np.zeros(len(factors), np.uint64)
        for at in range(0, n, 4096):
            part = hashes[at : at + 4096, None]
            sums += (part * (part * factors < limit)).sum(axis=0, dtype=np.uint64)
        keys.append(mix(sums[sums > 0] ^ factors[sums > 0] * np.uint64(size_class)))
    return np.concatenate(keys)


def points(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """id, size of the shingle set, two hashes of the set, its point and its tile keys."""
    factors = odd_constants(blocks_needed(percent), 9)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for own in shingle_sets(batch.column("text"), width):
                counts = np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=GROUPS)
                sums = own.sum(dtype=np.uint64), (own * own).sum(dtype=np.uint64)
                keys = tile_keys(own, percent, factors).view(np.int64)
                rows.append((len(own), *np.array(sums).view(np.int64), counts.astype("<u4").tobytes(), keys))
            n, one, two, counts, keys = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (n, one, two)), pa.array(counts), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "set_a", "set_b", "counts", "keys"],
            )

    columns = "id long, n long, set_a long, set_b long, counts binary, keys array<long>"
    return documents.mapInArrow(placed, columns)


def may_link(overlap: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """overlap / (sizes - overlap) >= percent / 100, where sizes is the sum of both set sizes."""
    return (100 + percent) * overlap >= percent * sizes


def leaf_search(rows: pa.Table, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of different labels whose bound allows a link, from one pair of tile chunks.

    A pair that shares several tiles is given by the one with the smallest key alone.
    """
    tile = rows.column("key")[0].as_py()
    keys = [frozenset(k) for k in rows.column("keys").to_pylist()]
    counts = np.frombuffer(b"".join(rows.column("counts").to_pylist()), "<u4").reshape(-1, GROUPS).astype(np.int32)
    n, node, label, side = (rows.column(c).to_numpy() for c in ("n", "node", "label", "side"))
    order = np.lexsort([*counts.T[:4], n])
    keys = [keys[i] for i in order]
    counts, n, node, label, side = counts[order], n[order], node[order], label[order], side[order]
    starts = np.arange(0, len(n), LEAF)
    corner, least = np.maximum.reduceat(counts, starts), np.minimum.reduceat(n, starts)
    for i, a in enumerate(starts):
        near = np.flatnonzero(
            may_link(np.minimum(corner[i], corner[i:]).sum(axis=1), least[i] + least[i:], percent)
        )
        for j in near + i:
            b = starts[j]
            one, two = slice(a, a + LEAF), slice(b, b + LEAF)
            overlap = np.minimum(counts[one, None], counts[None, two]).sum(axis=2)
            keep = may_link(overlap, n[one, None] + n[None, two], percent)
            keep &= (label[one, None] != label[None, two]) & ((side[one, None] != side[None, two]) | (side[one, None] == 2))
            found = [(x, y) for x, y in np.argwhere(keep) + (a, b) if min(keys[x] & keys[y]) == tile]
            if found:
                x, y = np.array(found).T
                yield node[x], node[y]


def open_pairs(tiles: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that share a tile, differ in label and may link by their counts.

    A tile is cut into chunks, and each pair of chunks is searched by itself, so a tile
    of any size is spread over many tasks.
    """
    sizes = tiles.groupBy("key").agg(F.count("*").alias("rows"), F.min("label").alias("l"), F.max("label").alias("h"))
    mixed = sizes.where("l <> h").select("key", F.ceil(F.col("rows") / TILE_CHUNK).cast("int").alias("chunks"))
    chunked = tiles.join(mixed, "key").withColumn("own", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    dealt = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "key",
        F.least("own", "other").alias("i"),
        F.greatest("own", "other").alias("j"),
        F.when(F.col("own") == F.col("other"), 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"),
        "node",
        "label",
        "n",
        "counts",
        "keys",
    )
    ordered = dealt.repartition(partitions(tiles.sparkSession), "key", "i", "j").sortWithinPartitions("key", "i", "j")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, ["key", "i", "j"]):
            for a, b in leaf_search(group, percent):
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return ordered.mapInArrow(search, "a long, b long").distinct()


def checked(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""
    pairs = stored(pairs, "jaccard-pairs")
    asked = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "jaccard-asked")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.list_(pa.int64()))], ["id", "shingles"])

    texts = documents.join(asked, "id", "left_semi")
    known = stored(texts.mapInArrow(sets, "id long, shingles array<long>"), "jaccard-sets")
    one = known.select(F.col("id").alias("a"), F.col("shingles").alias("first"))
    two = known.select(F.col("id").alias("b"), F.col("shingles").alias("second"))
    overlap = F.size(F.array_intersect("first", "second"))
    sizes = F.size("first") + F.size("second")
    return pairs.join(one, "a").join(two, "b").where((100 + percent) * overlap >= percent * sizes).select("a", "b")


def similar_groups(
    documents: DataFrame, width: int, percent: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every row's shingle count and the smallest id it is linked to, directly or through others.

    Two texts link when their sets of ``width``-word shingles have a Jaccard similarity of
    ``percent`` / 100 or more.  A text with fewer words has one shingle, its whole sequence;
    NULL texts and texts without words have none and stay alone.  Ids are unique and not
    NULL.  An empty table gives no rows; other columns are not read.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    placed = stored(points(rows, width, percent), "jaccard-points")
    classes = stored(placed.where("n > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node")), "jaccard-classes")
    nodes = placed.select("id", "n", "counts", "keys").join(classes.select(F.col("node").alias("id")), "id", "left_semi")
    nodes = stored(nodes.withColumnRenamed("id", "node"), "jaccard-nodes")

    keyed = nodes.select("node", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub <> last")
    tiles = stored(keyed.join(hubs.select("key", "hub"), "key"), "jaccard-tiles")
    flat = nodes.select("node", "n", "counts")

    stars = tiles.where("node <> hub").select("hub", "node").distinct()
    links = stored(checked(may_overlap(stars, flat, percent), rows, width, percent), "jaccard-links")
    labels = components(links)
    labelled = tiles.select("key", "node").join(nodes, "node").join(labels, "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    more = stored(checked(open_pairs(labelled, percent), rows, width, percent), "jaccard-links")
    labels = components(links.unionByName(more))

    groups = classes.join(labels, "node", "left").select("set_a", "set_b", F.coalesce("label", "node").alias("label"))
    return (
        placed.select("id", "n", "set_a", "set_b")
        .join(groups, ["set_a", "set_b"], "left")
        .select(
            F.col("id").alias(id_column),
            F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("label")).otherwise(F.col("id")).alias("component_id"),
        )
    )


def may_overlap(stars: DataFrame, flat: DataFrame, percent: int) -> DataFrame:
    """The (hub, node) pairs, as a and b, whose counts allow a link."""
    hubs = flat.select(F.col("node").alias("hub"), F.col("n").alias("hub_n"), F.col("counts").alias("hub_counts"))

    def bounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, two = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, GROUPS)
                for c in ("hub_counts", "counts")
            )
            sizes = batch.column("hub_n").to_numpy() + batch.column("n").to_numpy()
            keep = pa.array(may_link(np.minimum(one, two).sum(axis=1).astype(np.int64), sizes, percent))
            yield pa.RecordBatch.from_arrays([batch.column("hub").filter(keep), batch.column("node").filter(keep)], ["a", "b"])

    return stars.join(hubs, "hub").join(flat, "node").mapInArrow(bounded, "a long, b long")
