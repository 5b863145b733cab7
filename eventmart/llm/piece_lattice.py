"""SentencePiece vocabulary and the lattice of all possible segmentations of a block of texts."""

from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from eventmart.llm.texts import byte_lengths, lengths_to_offsets, concat_ranges

SPACE_MARKER = "▁"

# This sentinel byte never occurs in valid UTF-8, so no piece can match across it.
END_MARKER = 0xFF


class Vocabulary:
    """The pieces of a byte-fallback model, stored as a UTF-8 byte trie with their log weights.

    Unigram scores are already log probabilities. BPE scores are negated merge ranks, which are
    converted to probabilities using Zipf's law. A ``smoothing`` below 1 flattens the distribution.
    Texts are not normalised, so decoding is lossless.
    """

    def __init__(self, model_path: str, smoothing: float = 1.0) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = list(range(len(model)))
        self.byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot spell every text"
            )
        self.prefix = " " if model.normalize("a").startswith(SPACE_MARKER) else ""

        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
        texts = [piece.replace(SPACE_MARKER, " ") for piece in model.id_to_piece(ids)]
        piece_bytes = [
            text.encode() if is_normal[piece_id] else b""
            for piece_id, text in enumerate(texts)
        ]
        self.is_character = is_normal & np.array([len(text) == 1 for text in texts])
        self.branches, self.piece_of_node = _build_trie(piece_bytes)
        for byte, piece_id in enumerate(self.byte_ids):
            piece_bytes[piece_id] = bytes([byte])
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.lengths = byte_lengths(self.spellings)

        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            ranks = 1 + np.argsort(np.lexsort([-scores, ~is_normal]))
            scores = -np.log(ranks * (1 / ranks).sum())
        self.weights = smoothing * scores

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids. See :func:`eventmart.llm.pieces.decode_pieces`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.lengths))
        )
        piece_bytes = self.spellings.take(valid_ids).fill_null(b"")
        data, offsets = _get_arrow_buffers(piece_bytes)
        offsets = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = [
            data[start:stop]
            .tobytes()
            .decode(errors="replace")
            .removeprefix(self.prefix)
            for start, stop in pairwise(offsets)
        ]
        return pa.array(
            texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
        )


class Lattice:
    """Segmentation lattice with an edge for each matching piece at each position.

    Edge probabilities are conditional on the source position. Texts are split into units (mostly
    words) whose boundaries no piece can cross. A segmentation's weight is the product over its
    units, so each distinct unit is built and normalised only once.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array) -> None:
        prefixed_texts = [
            vocabulary.prefix + text if text else "" for text in texts.to_pylist()
        ]
        data, self.text_bounds = _get_arrow_buffers(
            pa.array(prefixed_texts, pa.large_string())
        )
        self.unit_bounds = _find_unit_boundaries(vocabulary, data, self.text_bounds)
        buffers = [None, pa.py_buffer(self.unit_bounds), pa.py_buffer(data)]
        units = pa.Array.from_buffers(
            pa.large_binary(), len(self.unit_bounds) - 1, buffers
        )
        encoded_units = units.dictionary_encode()

        # Nodes are byte positions in the distinct units, each of which is terminated by END_MARKER.
        unit_bytes, offsets = _get_arrow_buffers(encoded_units.dictionary)
        unit_bytes = np.insert(unit_bytes, offsets[1:], END_MARKER)
        offsets = offsets + np.arange(len(offsets))
        self.node_shift = (
            offsets[encoded_units.indices.to_numpy()] - self.unit_bounds[:-1]
        )

        self.sources, self.pieces = _build_edges(vocabulary, unit_bytes)
        self.first_edge = lengths_to_offsets(
            np.bincount(self.sources, minlength=len(unit_bytes))
        )
        self.lengths = vocabulary.lengths[self.pieces]
        self.log_probs = self._normalised(vocabulary.weights[self.pieces], offsets)
        self.probs = np.exp(self.log_probs)
        # Each node's last edge absorbs any probability mass left over from rounding error.
        self.probs[self.first_edge[self.sources + 1] - 1] = np.inf

    def complete(
        self, start_offsets: np.ndarray, uniforms: np.ndarray
    ) -> list[np.ndarray]:
        """Sample a path from each text's start offset to its end and return the path's edges.

        ``uniforms`` holds one uniform variate per position. Each step is vectorised across units.
        """
        units_per_text = np.diff(np.searchsorted(self.unit_bounds, self.text_bounds))
        start_offsets = np.repeat(self.text_bounds[:-1] + start_offsets, units_per_text)
        positions = np.maximum(self.unit_bounds[:-1], start_offsets)
        ends = self.unit_bounds[1:]
        shifts = self.node_shift
        sampled_edges = np.full(len(uniforms), -1, np.int32)
        while len(active := np.flatnonzero(positions < ends)):
            positions = positions[active]
            ends = ends[active]
            shifts = shifts[active]
            sampled_edges[positions] = edges = self._pick(
                positions + shifts, uniforms[positions]
            )
            positions = positions + self.lengths[edges]
        starts = np.flatnonzero(sampled_edges >= 0)
        return np.split(
            sampled_edges[starts], np.searchsorted(starts, self.text_bounds[1:-1])
        )

    def alternatives(self, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (step, edge) pairs that branch off ``path``."""
        first_edges = self.first_edge[self.sources[path]]
        degrees = self.first_edge[self.sources[path] + 1] - first_edges
        steps = np.repeat(np.arange(len(path)), degrees)
        edges = concat_ranges(first_edges, degrees)
        is_alternative = edges != path[steps]
        return steps[is_alternative], edges[is_alternative]

    def _pick(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        edges = self.first_edge[nodes]
        pending = np.arange(len(nodes))
        while len(pending):
            uniforms = uniforms - self.probs[edges[pending]]
            remaining = np.flatnonzero(uniforms >= 0)
            pending = pending[remaining]
            uniforms = uniforms[remaining]
            edges[pending] += 1
        return edges

    def _normalised(self, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute edge log probabilities with the backward algorithm, from the end of each unit."""
        targets = self.sources + self.lengths
        log_beta = np.zeros(offsets[-1])
        nodes, starts = offsets[1:] - 2, offsets[:-1]
        while len(nodes):
            degrees = self.first_edge[nodes + 1] - self.first_edge[nodes]
            source_nodes = nodes[degrees > 0]
            degrees = degrees[degrees > 0]
            edges = concat_ranges(self.first_edge[source_nodes], degrees)
            group_offsets = lengths_to_offsets(degrees)[:-1]
            scores = weights[edges] + log_beta[targets[edges]]
            max_scores = np.maximum.reduceat(scores, group_offsets)
            exp_scores = np.exp(scores - np.repeat(max_scores, degrees))
            log_beta[source_nodes] = max_scores + np.log(
                np.add.reduceat(exp_scores, group_offsets)
            )
            has_previous = nodes > starts
            nodes = nodes[has_previous] - 1
            starts = starts[has_previous]
        return weights + log_beta[targets] - log_beta[self.sources]


def _get_arrow_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly built large string or large binary array."""
    _, offset_buffer, data = texts.buffers()
    offsets = (
        np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
        if len(texts)
        else np.zeros(1, int)
    )
    return np.frombuffer(data or b"", np.uint8, offsets[-1]), offsets


def _build_trie(piece_bytes: list[bytes]) -> tuple[pd.Index, np.ndarray]:
    """Build a byte trie and return its transition keys and each node's piece id (-1 if none).

    Every node except the root (node 0) has the transition key ``256 * parent + byte``.
    """
    nodes, transitions = {b"": 0}, []
    for piece in piece_bytes:
        for length, byte in enumerate(piece):
            if piece[: length + 1] not in nodes:
                nodes[piece[: length + 1]] = len(nodes)
                transitions.append(256 * nodes[piece[:length]] + byte)
    piece_ids = np.full(len(nodes), -1, np.int32)
    piece_ids[[nodes[piece] for piece in piece_bytes]] = np.arange(len(piece_bytes))
    return pd.Index(transitions), piece_ids


def _find_unit_boundaries(
    vocabulary: Vocabulary, data: np.ndarray, text_bounds: np.ndarray
) -> np.ndarray:
    """Return text boundaries plus character boundaries whose adjacent byte pair is in no piece."""
    parents, byte = np.divmod(vocabulary.branches.to_numpy(), 256)
    has_prefix = parents > 0
    is_unsplittable = np.zeros((256, 256), bool)
    is_unsplittable[byte[parents[has_prefix] - 1], byte[has_prefix]] = True
    is_unsplittable[:, 0x80:0xC0] = True
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_unsplittable.ravel().take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _build_edges(
    vocabulary: Vocabulary, unit_bytes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's source node and piece id, sorted by source, then longest piece first."""
    char_starts = starts = np.flatnonzero(unit_bytes & 0xC0 != 0x80)
    nodes = np.zeros(len(starts), np.int64)
    has_piece = unit_bytes == END_MARKER
    edge_batches = []
    for depth in count():
        nodes = (
            vocabulary.branches.get_indexer(256 * nodes + unit_bytes[starts + depth])
            + 1
        )
        active = np.flatnonzero(nodes)
        if not len(active):
            break
        starts, nodes = starts[active], nodes[active]
        piece_ids = vocabulary.piece_of_node[nodes]
        matches = np.flatnonzero(piece_ids >= 0)
        sources = starts[matches]
        piece_ids = piece_ids[matches]
        has_piece[sources[vocabulary.is_character[piece_ids]]] = True
        edge_batches.append((sources, piece_ids))

    oov_chars = np.flatnonzero(~has_piece[char_starts])
    fallback_positions = concat_ranges(
        char_starts[oov_chars], char_starts[oov_chars + 1] - char_starts[oov_chars]
    )
    edge_batches.append(
        (
            fallback_positions,
            vocabulary.byte_ids[unit_bytes[fallback_positions]].astype(np.int32),
        )
    )
    sources, piece_ids = (
        np.concatenate(column) for column in zip(*reversed(edge_batches), strict=True)
    )
    order = np.argsort(sources, kind="stable")
    return sources[order], piece_ids[order]
