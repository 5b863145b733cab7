"""Generate candidate PII segments and their span-level features."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from xxhash import xxh3_64_intdigest

from eventmart.llm.segment_crf import FEATURE_BITS
from eventmart.llm.texts import (
    GOLDEN_RATIO_64,
    mix_hash64,
    lengths_to_offsets,
    hash_to_bucket,
)

MAX_ENTITY_TOKENS = 16
MAX_ENTITY_CHARACTERS = 72
CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

NAME_CUES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sra",
    "Dear",
    "name is",
)

# Every entity contains the last character of an anchor match. The pattern behaves the same in the
# Python and Arrow regex engines.
ANCHOR_PATTERN = rf"[0-9@]|[\[(]at[\])]|(?:{'|'.join(NAME_CUES)})\.? [A-ZÀ-Þ]"

TOKEN_PATTERN = re.compile(r"[0-9]+|[^\W0-9_]+|\n|\S")
LOWER, CAPITALISED, UPPER, DIGITS, SYMBOL, LINE_BREAK = range(6)

# Contribution of each digit to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of 10 for a valid card number."""
    values = [int(digit) for digit in reversed(digits)]
    return sum(values[::2]) + sum(LUHN_DOUBLED_DIGITS[value] for value in values[1::2])


def find_candidate_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield non-overlapping (start, end) ranges that may contain an entity or its context."""
    margin = MAX_ENTITY_CHARACTERS + CONTEXT_CHARACTERS
    start = end = 0
    for anchor in re.finditer(ANCHOR_PATTERN, text):
        if anchor.end() - margin > end:
            if end:
                yield start, end
            start = anchor.end() - margin
        end = anchor.end() + margin
    if end:
        yield start, end


class Segments:
    """Tokenized passages, concatenated into one sequence with line breaks as separators.

    A token is a run of digits, a run of letters or one other character. ``starts`` and ``ends``
    are offsets relative to each token's passage. Span aggregates are computed from prefix sums.
    """

    def __init__(self, passages: Sequence[str]) -> None:
        padding = "\n" * CONTEXT_WORDS
        joined = padding.join(["", *passages, ""]) + padding
        matches = list(TOKEN_PATTERN.finditer(joined))
        starts, ends = np.array([match.span() for match in matches]).T
        codes, unique_tokens = pd.factorize(
            np.array([match[0] for match in matches], object)
        )
        features = np.array(
            [_extract_token_features(token) for token in unique_tokens], np.uint64
        )[codes].T
        self.words, shapes, coarse_shapes = features[:3]
        self.kinds, n_digits, luhn, shifted_luhn, exceeds_octet, is_prefix = features[
            3:
        ].astype(np.int64)

        is_adjacent = np.append(False, starts[1:] == ends[:-1]) & (
            np.roll(self.kinds, 1) != LINE_BREAK
        )
        self.glued = is_adjacent.astype(np.uint64)
        self.shapes, self.outlines = shapes + self.glued, coarse_shapes + self.glued
        is_alnum = self.kinds <= DIGITS
        inside_word = is_adjacent & is_alnum & np.roll(is_alnum, 1)
        self.can_start = (is_alnum | (is_prefix > 0)) & ~inside_word
        self.can_end = is_alnum & ~np.roll(inside_word, -1)

        self.digits = lengths_to_offsets(n_digits)
        self.luhn = np.array(
            [
                lengths_to_offsets(
                    np.where(self.digits[1:] % 2 == parity, luhn, shifted_luhn)
                )
                for parity in (0, 1)
            ]
        )
        self.groups = lengths_to_offsets(n_digits > 0)
        self.too_large = lengths_to_offsets(exceeds_octet)
        self.gaps = lengths_to_offsets(~is_adjacent)
        self.loose_words = lengths_to_offsets(~is_adjacent & (self.kinds == LOWER))
        self.breaks = lengths_to_offsets(self.kinds == LINE_BREAK)
        self.lettered = np.flatnonzero(
            (self.kinds < DIGITS) | (self.kinds == LINE_BREAK)
        )
        anchors = np.searchsorted(
            ends, [match.end() for match in re.finditer(ANCHOR_PATTERN, joined)]
        )
        self.anchors = lengths_to_offsets(np.bincount(anchors, minlength=len(ends)))

        offsets = lengths_to_offsets(
            [len(passage) + len(padding) for passage in passages]
        ) + len(padding)
        self.passages = np.maximum(np.searchsorted(offsets, starts, "right") - 1, 0)
        self.starts, self.ends = (
            starts - offsets[self.passages],
            ends - offsets[self.passages],
        )

    def candidates(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (start token indices, length, features) for the candidates of each length.

        A candidate stays within one line, does not split a word or number, and contains an anchor.
        """
        starts = np.flatnonzero(self.can_start)
        shape = self.shapes[starts] - self.glued[starts]
        coarse_shape = self.outlines[starts] - self.glued[starts]
        for length in range(1, MAX_ENTITY_TOKENS + 1):
            stops = starts + length
            fits = self.breaks[stops] == self.breaks[starts]
            fits &= self.ends[stops - 1] - self.starts[starts] <= MAX_ENTITY_CHARACTERS
            starts = starts[fits]
            stops = stops[fits]
            shape = shape[fits]
            coarse_shape = coarse_shape[fits]
            valid = self.can_end[stops - 1] & (
                self.anchors[stops] > self.anchors[starts]
            )
            features = self._features(
                starts[valid], stops[valid], shape[valid], coarse_shape[valid]
            )
            yield starts[valid], length, features
            shape = shape * GOLDEN_RATIO_64 + self.shapes[stops]
            coarse_shape = coarse_shape * GOLDEN_RATIO_64 + self.outlines[stops]

    def _features(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        shape: np.ndarray,
        coarse_shape: np.ndarray,
    ) -> np.ndarray:
        def sum_spans(prefix_sums: np.ndarray, offset: int = 0) -> np.ndarray:
            return prefix_sums[stops] - prefix_sums[starts + offset]

        last_indices = stops - 1
        parity = self.digits[stops] % 2
        n_digits = sum_spans(self.digits)
        n_digit_groups = sum_spans(self.groups)
        passes_luhn = (n_digits > 12) & (
            (self.luhn[parity, stops] - self.luhn[parity, starts]) % 10 == 0
        )
        n_preceding = np.searchsorted(self.lettered, starts)
        context = [
            self.words[self.lettered[n_preceding - 1 - lag]]
            for lag in range(CONTEXT_WORDS)
        ]
        templates = [
            (np.zeros_like(starts),),
            (shape,),
            (coarse_shape,),
            (n_digits, passes_luhn),
            (n_digit_groups, sum_spans(self.too_large) > 0),
            (sum_spans(self.gaps, offset=1), sum_spans(self.loose_words, offset=1)),
            (self.kinds[starts], self.kinds[last_indices]),
            (self.words[starts],),
            (self.words[np.minimum(starts + 1, last_indices)],),
            (self.words[np.maximum(last_indices - 1, starts)],),
            (self.words[last_indices],),
            (self.glued[starts], self.outlines[starts - 1]),
            (self.glued[starts], self.outlines[starts - 1], self.kinds[starts - 2]),
            (self.outlines[stops],),
            (self.outlines[stops], self.outlines[stops + 1]),
            (self.words[stops],),
            (context[0],),
        ]
        indexed_templates = [
            *enumerate(templates),
            *((len(templates), (word,)) for word in context),
        ]
        features = np.empty((len(indexed_templates), len(starts)), np.int32)
        for row, (template_id, parts) in enumerate(indexed_templates):
            hashes = np.full(len(starts), template_id + 1, np.uint64)
            for part in parts:
                hashes = hashes * GOLDEN_RATIO_64 + part.astype(np.uint64)
            features[row] = hash_to_bucket(mix_hash64(hashes), FEATURE_BITS)
        return features


def _extract_token_features(token: str) -> tuple[int, ...]:
    """Return a token's word, shape and coarse shape hashes, followed by its numeric features."""
    digits = token if "0" <= token[0] <= "9" else ""
    if digits:
        kind = DIGITS
        word = f"{'0' if token[0] == '0' else '9'}x{len(token)}"
        shape, coarse_shape = f"9x{len(token)}", "9x"
    elif token.isalpha():
        kind = (
            UPPER if token.isupper() else CAPITALISED if token[0].isupper() else LOWER
        )
        word = token.lower()
        shape = f"ax{kind}"
        coarse_shape = f"ax{kind}"
    else:
        kind = LINE_BREAK if token == "\n" else SYMBOL
        word = token
        shape = token
        coarse_shape = token
    exceeds_octet = len(digits) > 3 or int(digits or 0) > 255
    hashes = map(xxh3_64_intdigest, map(str.encode, (word, shape, coarse_shape)))
    luhn_sums = luhn_sum(digits), luhn_sum(f"{digits}0")
    return *hashes, kind, len(digits), *luhn_sums, exceeds_octet, token in "+("
