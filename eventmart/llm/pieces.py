"""Sample distinct SentencePiece segmentations of whole documents and decode them back to text.

Adding Gumbel noise to the log probability of every segmentation and taking the top ``k`` samples
them without replacement (Kool et al., "Stochastic beams and where to find them", 2019). A-star
search finds the top ``k`` without enumerating the rest (Maddison et al., "A* sampling", 2014): the
lattice's backward sums are an exact heuristic, and a prefix's priority is the maximum perturbed
score in its subtree, sampled top-down.

No shuffle is needed. The noise is seeded from the row's key, so results are deterministic
regardless of partitioning and task retries.
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.piece_lattice import Lattice, Vocabulary
from eventmart.llm.texts import block_slices, iter_blocks, map_texts, lengths_to_offsets

DEFAULT_NUM_SAMPLES = 2

# Larger blocks deduplicate more words, but a lattice needs about 100x its text size in memory.
LATTICE_BLOCK_BYTES = 2 * 2**20

# Upper bound on a Gumbel variate generated from a 53-bit uniform variate.
MAX_GUMBEL_NOISE = 37.0

# Most top-scoring branches lie within this log probability of a path's start.
TYPICAL_DEPTH = 4.0

SAMPLE_COLUMNS = {
    "rank": "int",
    "ids": "array<int>",
    "log_prob": "double",
    "perturbed_score": "double",
    "log_inclusion": "double",
    "round_trip": "boolean",
}


def sample_segmentations(
    docs: DataFrame,
    vocabulary: Vocabulary,
    samples: int = DEFAULT_NUM_SAMPLES,
    seed: int = 0,
    lattice_bytes: int = LATTICE_BLOCK_BYTES,
) -> DataFrame:
    """Return ``samples`` distinct segmentations per input row, or all of them if there are fewer.

    The output has ``doc_id``, the 1-based ``rank`` in sampling order, the piece ``ids``, their
    ``log_prob`` among all segmentations, the ``perturbed_score``, and ``round_trip`` (whether the
    ids decode to the input text). ``log_inclusion`` is the log inclusion probability given the
    highest unsampled score; weighting by ``log_prob - log_inclusion`` gives unbiased means.

    A null or empty text yields one segmentation with no ids. Long texts are not truncated. A null
    id is seeded like any other, and duplicate rows get the same samples. Other columns are ignored,
    and empty input returns no rows. ``lattice_bytes`` trades memory for speed without affecting
    the results.
    """
    if samples < 1:
        raise ValueError("At least one sample must be asked for")

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, lattice_bytes):
            yield _sample_block(block, vocabulary, samples)

    seeded_docs = docs.select(
        "doc_id", "text", F.xxhash64(F.lit(seed), "doc_id").alias("seed")
    )
    columns = {
        "doc_id": seeded_docs.schema["doc_id"].dataType.simpleString()
    } | SAMPLE_COLUMNS
    return map_texts(
        seeded_docs,
        sample_partition,
        ", ".join(f"{name} {dtype}" for name, dtype in columns.items()),
    )


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text.

    A null array returns null. Null, unknown and control ids are skipped, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    def decode(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy().astype(np.int64)
        return pa.concat_arrays(
            [vocabulary.decode(id_lists[rows]) for rows in block_slices(sizes)]
        )

    return F.arrow_udf(decode, "string")(ids)


class SegmentationSearch:
    """Best-first search for one text, queueing prefixes that diverge from all paths found so far.

    At each step, one child is sampled by its probability and inherits the best prefix's score. The
    search therefore descends directly to a complete path, then enqueues the unexplored branches.
    """

    def __init__(self, lattice: Lattice, seed: int, samples: int) -> None:
        self.lattice, self.samples = lattice, samples
        self.random = np.random.default_rng(seed)
        self.agenda: list[tuple[float, list[int]]] = [(-self.random.gumbel(), [])]
        self.found: list[tuple[np.ndarray, float, float]] = []

    def accept(self, suffix: np.ndarray) -> None:
        """Pop the best prefix, record the path completed by ``suffix`` and enqueue its branches."""
        cost, prefix = heapq.heappop(self.agenda)
        path = np.concatenate([np.array(prefix, suffix.dtype), suffix])
        cum_log_probs = np.concatenate([[0], np.cumsum(self.lattice.log_probs[path])])
        self.found.append((path, cum_log_probs[-1], -cost))
        for score, step, edge in self._best_turns(path, cum_log_probs, len(prefix)):
            # Truncate the score, since the accepted path has the maximum in this prefix's subtree.
            heapq.heappush(
                self.agenda, (np.logaddexp(cost, -score), [*path[:step].tolist(), edge])
            )

    def log_inclusion(self, log_prob: float) -> float:
        if not self.agenda:
            return 0.0
        margin = log_prob + self.agenda[0][0]
        if abs(margin) > MAX_GUMBEL_NOISE:
            return min(margin, 0.0)
        return math.log(-math.expm1(-math.exp(margin)))

    def _best_turns(
        self, path: np.ndarray, cum_log_probs: np.ndarray, start: int
    ) -> list[tuple[float, int, int]]:
        """Return the top (score, step, edge) branches that can still affect the result.

        Stop early once even the maximum Gumbel noise could not put a branch in the top k.
        """
        k = self.samples + 1 - len(self.found)
        top_branches: list[tuple[float, int, int]] = []
        offset = start
        threshold = cum_log_probs[start] - TYPICAL_DEPTH
        while offset < (
            stop := min(
                np.searchsorted(-cum_log_probs, MAX_GUMBEL_NOISE - threshold), len(path)
            )
        ):
            steps, edges = self.lattice.alternatives(path[offset:stop])
            scores = cum_log_probs[offset + steps] + self.lattice.log_probs[edges]
            scores += self.random.gumbel(size=len(scores))
            top_indices = (
                scores.argpartition(-k)[-k:] if len(scores) > k else slice(None)
            )
            top_branches += zip(
                scores[top_indices],
                offset + steps[top_indices],
                edges[top_indices],
                strict=True,
            )
            top_branches = sorted(top_branches, reverse=True)[:k]
            offset = stop
            threshold = top_branches[-1][0] if len(top_branches) == k else -np.inf
        return top_branches


def _sample_block(
    block: pa.RecordBatch, vocabulary: Vocabulary, samples: int
) -> pa.RecordBatch:
    texts = block["text"].fill_null("")
    lattice = Lattice(vocabulary, texts)
    sizes = np.diff(lattice.text_bounds)
    searches = [
        SegmentationSearch(lattice, seed, samples)
        for seed in block["seed"].to_numpy().view(np.uint64)
    ]
    for _ in range(samples):
        start_offsets, uniforms = sizes.copy(), []
        for row, search in enumerate(searches):
            uniforms.append(search.random.random(sizes[row]))
            if search.agenda:
                start_offsets[row] = lattice.lengths[search.agenda[0][1]].sum()
        suffixes = lattice.complete(start_offsets, np.concatenate(uniforms))
        for search, suffix in zip(searches, suffixes, strict=True):
            if search.agenda:
                search.accept(suffix)

    records = [
        (row, rank, path, log_prob, score, search.log_inclusion(log_prob))
        for row, search in enumerate(searches)
        for rank, (path, log_prob, score) in enumerate(search.found, 1)
    ]
    rows, ranks, paths, *scores = map(list, zip(*records, strict=True))
    offsets = lengths_to_offsets(np.array([len(path) for path in paths])).astype(
        np.int32
    )
    ids = pa.ListArray.from_arrays(offsets, lattice.pieces[np.concatenate(paths)])
    round_trip = pc.equal(vocabulary.decode(ids), texts.take(rows))
    return pa.record_batch(
        [
            block["doc_id"].take(rows),
            pa.array(ranks, pa.int32()),
            ids,
            *scores,
            round_trip,
        ],
        ["doc_id", *SAMPLE_COLUMNS],
    )
