"""Group near-duplicate documents using SimHash fingerprints and a pigeonring filter.

The 64 bits form a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there
is a segment from which every chain of ``l`` consecutive segments differs in at most ``l * d / m``
(Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018). The chain
prefix provides blocking keys for candidate generation, the remaining segments prune candidates,
and only those that pass get the full Hamming distance check. There are no false negatives.

Fingerprints are deduplicated before the search. Hot keys are split into tiles of bounded size,
and tasks emit a spanning forest instead of all matching pairs. The tile count is quadratic in a
key's row count, so oversized keys use a meet-in-the-middle search with a fixed cost per row.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from eventmart.llm.documents import document_key
from eventmart.llm.texts import compute_text_column
from eventmart.operators.components import connected_components
from eventmart.operators.joins import join_summaries, materialize_lookup
from eventmart.operators.latest import earliest_per_key
from eventmart.session import SHUFFLE_PARTITIONS, materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4

# Keys with more fingerprints than this are split into blocks of about this size.
# A tile is a pair of blocks.
BLOCK_ROWS = 512

# Target number of unrelated fingerprints per blocking key, used to choose the key width.
RANDOM_COLLISIONS_PER_KEY = 128


@dataclass(frozen=True)
class SegmentRing:
    """A ring of ``2 * max_distance + 1`` fingerprint segments with per-chain distance limits."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits"
            )

    @property
    def size(self) -> int:
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed for a chain of ``length`` segments."""
        return length * self.max_distance // self.size

    def segments(self, start: int) -> list[int]:
        """Return the bit masks of all segments in ring order, beginning at ``start``."""
        bounds = (FINGERPRINT_BITS * i // self.size for i in range(self.size + 1))
        masks = [2**high - 2**low for low, high in pairwise(bounds)]
        return masks[start:] + masks[:start]

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return the (start, mask) probes for chains of ``length`` segments.

        A chain whose prefixes are all within their distance limits matches on at least one mask.
        """
        mismatch_patterns = [
            positions
            for positions in combinations(range(length), self.budget(length))
            if all(
                errors <= self.budget(pos + 1)
                for errors, pos in enumerate(positions, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    self.segments(start)[i] for i in range(length) if i not in positions
                ),
            )
            for start in range(self.size)
            for positions in mismatch_patterns
        ]

    def key_length(self, num_fingerprints: int) -> int:
        """Return the shortest chain length with keys selective enough for ``num_fingerprints``.

        This only affects performance: every length finds all matches.
        """
        for length in range(2, self.size):
            key_bits = FINGERPRINT_BITS * (length - self.budget(length)) / self.size
            if num_fingerprints <= RANDOM_COLLISIONS_PER_KEY * 2**key_bits:
                return length
        return self.size


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes, counting
    duplicates. Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(text: bytes) -> bytes:
        words = text.lower().split()
        shifted_words = (
            words[offset:] for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def hash_block(texts: pa.Array) -> pa.Array:
        packed = b"".join(map(hash_text, texts.cast(pa.large_binary()).to_pylist()))
        return pa.array(np.frombuffer(packed, np.int64))

    return compute_text_column(hash_block, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per input row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest id in the document's connected component, and is null only if all its ids are.
    Null and empty texts have fingerprint 0 and are matched normally; long texts are not truncated.
    Duplicate rows each count towards the size. Other columns are ignored, and empty input returns
    no rows.
    """
    return _assign_components(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        F.col("leader.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, unchanged, per group from :func:`find_near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept. Ties are broken by a hash of the row's content.
    """
    duplicates = _assign_components(docs, shingle_words, max_distance).where(
        "component_size > 1"
    )
    doc_counts = duplicates.groupBy(
        "document", F.expr("document = leader").alias("leads")
    ).count()
    duplicate_keys = materialize_lookup(doc_counts.where("NOT leads OR count > 1"))
    is_duplicate = document_key(docs) == duplicate_keys["document"]

    tied_rows = docs.join(
        duplicate_keys, is_duplicate & duplicate_keys["leads"], "left_semi"
    )
    candidates = tied_rows.select(document_key(docs), F.struct("*")).toDF(
        "document", "row"
    )
    candidates = candidates.withColumn("content", F.xxhash64(F.to_json("row")))
    representatives = earliest_per_key(candidates, ["document"], ["content"]).select(
        "row.*"
    )
    return docs.join(duplicate_keys, is_duplicate, "left_anti").union(representatives)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    key_length: int | None = None,
    block_rows: int = BLOCK_ROWS,
    max_blocks: int | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each group of distinct, matching fingerprints.

    ``key_length`` is the length of the chain prefix used for blocking keys, by default derived
    from the fingerprint count. Keys with more than ``max_blocks`` blocks of ``block_rows`` use
    meet-in-the-middle search, by default once tiling would replicate their rows more times.
    These three settings affect only performance, not the resulting groups.
    """
    ring = SegmentRing(max_distance)
    key_length = key_length or ring.key_length(fingerprints.count())
    probes = ring.probes(key_length)
    radius = math.ceil(max_distance / 2)
    max_blocks = max_blocks or math.ceil(
        math.comb(FINGERPRINT_BITS, radius) / len(probes)
    )
    keyed = _add_probe_keys(fingerprints, probes)
    key_sizes = keyed.groupBy("key").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    hot_keys = materialize_lookup(key_sizes.where("blocks > 1"))
    is_oversized = F.col("blocks") > max_blocks
    with_block_counts = keyed.join(hot_keys, "key", "left")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_rows = np.empty((3, 0), np.int64)
        for batch in batches:
            rows = np.hstack(
                [pending_rows, [column.to_numpy() for column in batch.columns]]
            )
            last_tile_start = np.searchsorted(rows[0], rows[0, -1])
            complete_tiles, pending_rows = np.hsplit(rows, [last_tile_start])
            yield _build_spanning_forest(ring, key_length, *complete_tiles)
        yield _build_spanning_forest(ring, key_length, *pending_rows)

    tiles = _assign_tiles(
        with_block_counts.where(~is_oversized.eqNullSafe(True))
    ).repartition("tile")
    edges = tiles.sortWithinPartitions("tile").mapInArrow(
        find_partition_edges, "a long, b long"
    )
    if hot_keys.where(is_oversized).isEmpty():
        return edges
    untiled_fingerprints = (
        with_block_counts.where(is_oversized).select("fingerprint").distinct()
    )
    return edges.union(_find_midpoint_edges(untiled_fingerprints, max_distance))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, and component ``leader`` and size."""
    fingerprinted = docs.select(document_key(docs), simhash_fingerprint(shingle_words))
    fingerprinted = materialize(fingerprinted.toDF("document", "fingerprint"))
    fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("copies")
        )
    )
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    labeled = fingerprints.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        *fingerprints.columns, F.coalesce("component", "fingerprint").alias("component")
    )
    labeled = materialize(labeled)
    summaries = labeled.groupBy("component").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("component_size")
    )
    with_leaders = join_summaries(
        labeled.drop("first"), summaries, "component", "component_size"
    )
    return join_summaries(
        fingerprinted, with_leaders.drop("component"), "fingerprint", "copies"
    )


def _add_probe_keys(
    fingerprints: DataFrame, probes: list[tuple[int, int]]
) -> DataFrame:
    """Explode fingerprints to one row per probe, with its blocking ``key`` and chain ``start``."""
    keys = [
        F.struct(
            F.lit(start).cast("long").alias("start"),
            F.xxhash64(
                F.lit(probe_id), F.col("fingerprint").bitwiseAND(_to_signed_int64(mask))
            ).alias("key"),
        )
        for probe_id, (start, mask) in enumerate(probes)
    ]
    return fingerprints.select("fingerprint", F.inline(F.array(*keys)))


def _assign_tiles(with_block_counts: DataFrame) -> DataFrame:
    """Return (tile, start, fingerprint) rows where every pair sharing a key also shares a tile."""
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    tile_ids = F.transform(
        other_blocks,
        lambda other: F.xxhash64(
            "key", F.least(block, other), F.greatest(block, other)
        ),
    )
    return with_block_counts.select(
        F.explode(F.coalesce(tile_ids, F.array("key"))).alias("tile"),
        "start",
        "fingerprint",
    )


def _find_midpoint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find edges with a meet-in-the-middle search, avoiding pairwise comparisons.

    Two fingerprints match if and only if some midpoint is within ``floor(max_distance / 2)`` bits
    of one and ``ceil(max_distance / 2)`` bits of the other. Each fingerprint that generates a
    midpoint is connected to the smallest fingerprint within the rounded-down radius of it.
    """
    num_partitions = int(fingerprints.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    midpoints = fingerprints.repartition(num_partitions, "fingerprint").withColumns(
        {"value": F.col("fingerprint"), "bit": F.lit(FINGERPRINT_BITS)}
    )
    # Flip bits from most to least significant; -1 means no flip.
    for _ in range(math.ceil(max_distance / 2)):
        midpoints = midpoints.withColumn(
            "bit", F.expr("explode(sequence(-1, greatest(bit - 1, -1)))")
        )
        midpoints = midpoints.withColumn(
            "value", F.expr("value ^ if(bit < 0, 0, shiftleft(1L, bit))")
        )
    neighbor = F.expr(
        f"if(bit_count(value ^ fingerprint) <= {max_distance // 2}, fingerprint, NULL)"
    )
    edges = midpoints.select(
        "fingerprint", F.min(neighbor).over(Window.partitionBy("value"))
    )
    return edges.toDF("a", "b").where("a != b")


def _build_spanning_forest(
    ring: SegmentRing,
    key_length: int,
    tiles: np.ndarray,
    starts: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    """Find matches within tiles and return an edge from each non-root fingerprint to its root.

    The input must contain only complete tiles and be sorted by tile.
    """
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    chain_masks = np.array(
        [list(accumulate(ring.segments(i))) for i in range(ring.size)], np.uint64
    )
    tile_ends = np.searchsorted(tiles, tiles, "right")
    active = np.arange(len(tiles))
    for offset in count(1):
        left = active = active[active + offset < tile_ends[active]]
        if not len(active):
            break
        diff_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
        for length in range(key_length + 1, ring.size):
            chain_distances = np.bitwise_count(
                diff_bits & chain_masks[starts[left], length - 1]
            )
            within_limit = chain_distances <= ring.budget(length)
            left = left[within_limit]
            diff_bits = diff_bits[within_limit]
        left = left[np.bitwise_count(diff_bits) <= ring.max_distance]
        roots = _union_sets(roots, node_ids[left], node_ids[left + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch([nodes[non_roots], nodes[roots[non_roots]]], ["a", "b"])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs and return each node's root, the minimum of its set."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _to_signed_int64(mask: int) -> int:
    return mask - 2**FINGERPRINT_BITS if mask >= 2 ** (FINGERPRINT_BITS - 1) else mask
