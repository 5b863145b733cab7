"""Score documents by masked pseudo-likelihood, using a network trained on the same corpus.

Each word is masked in turn and predicted from its left and right context; a document's score is
the sum of those conditional log probabilities (Salazar et al., "Masked language model scoring",
2020). Both vocabulary building and training use the full corpus, without sampling.

Every word that reaches a minimum count gets its own token, and the network is resized to fit them.
Rare words are predicted in two steps: the network predicts the word's shape bucket (``outline``),
and that probability is multiplied by the word's relative corpus frequency within the bucket. Rare
word counts stay in a DataFrame and are joined at scoring time.

Training uses parameter averaging: in each step, every task trains a local copy on a shard of its
documents, and Spark averages the deltas, weighted by word count. Only the model is collected to
the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.texts import (
    BLOCK_BYTES,
    iter_blocks,
    map_texts,
    lengths_to_offsets,
    compute_text_column,
)
from eventmart.llm.window_network import WindowNetwork
from eventmart.llm.word_keys import HashedWords, hash_words, hash_strings
from eventmart.session import materialize

AVERAGING_STEPS = 3
BATCH_TOKENS = 4096
LEARNING_RATE = 0.1

# Fraction of the initial vocabulary size reserved for shape tokens, which represent rare words by
# their first and last character.
SHAPE_TOKEN_FRACTION = 0.25

# The default minimum count is this factor times sqrt(total words): 10 for 1M words, 100 for 100M.
# This lets both the vocabulary and the training examples per token grow with the corpus.
MIN_COUNT_FACTOR = 0.01

# Combined pseudo-count for all unseen words in each shape bucket.
UNSEEN_COUNT = 0.5

# Parameter deltas are shuffled in chunks: entries per chunk, and chunks per Arrow record batch.
ENTRIES_PER_CHUNK = 4096
CHUNKS_PER_BATCH = 64

SCORES_SCHEMA = "n_tokens long, log_likelihood double, rare_words array<long>"


@dataclass(frozen=True)
class WordVocabulary:
    """Vocabulary with one token per frequent word and shared shape tokens for rare words.

    ``outlines`` is the number of shape buckets. ``token_of`` maps a shape bucket, or ``outlines``
    plus a word's index in ``frequent``, to a token ID. IDs are ordered by descending ``counts``.
    ``log_shares`` is log P(word | token): 0 for a frequent word, and the log probability of an
    unseen word for a shape token.
    """

    outlines: int
    frequent: pd.Index
    token_of: np.ndarray
    counts: np.ndarray
    log_shares: np.ndarray

    def encode(self, words: HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and rare word indices. Only rare words are materialized as strings."""
        entries = self.frequent.get_indexer(words.keys)
        rare_indices = np.flatnonzero(entries < 0)
        entries += self.outlines
        entries[rare_indices] = _hash_word_shapes(
            words.spelled(rare_indices), self.outlines
        )
        return self.token_of.take(entries).astype(np.int32), rare_indices


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model. ``rare_counts`` has each rare word's key ``word`` and count ``n``."""

    network: WindowNetwork
    vocabulary: WordVocabulary
    rare_counts: DataFrame
    parameters: np.ndarray


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    averaging_steps: int = AVERAGING_STEPS,
    epochs: int = 1,
    min_count: int | None = None,
) -> MaskedModel:
    """Train a masked language model, using every word in ``text`` once per epoch.

    The ``network`` vocabulary is expanded as needed to fit all words that reach ``min_count``. As
    with any parameter averaging, results vary slightly with input partitioning. A corpus with no
    words produces a uniform distribution over tokens.
    """
    vocabulary, rare_counts = build_vocabulary(docs, network.tokens, min_count)
    network = replace(network, vocabulary=len(vocabulary.counts))
    parameters = network.initial_parameters(vocabulary.counts)
    model = MaskedModel(network, vocabulary, rare_counts, parameters)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(averaging_steps))
    # Each task emits a model-sized delta, so give it about as many words as there are
    # parameters. Shuffle volume then grows at most linearly with the corpus.
    cores = docs.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(
        vocabulary.counts.sum() / (averaging_steps * len(parameters) * cores)
    )
    for step in range(epochs * averaging_steps):
        shard_df = docs.where(shard == step % averaging_steps).select("text")
        model = _run_averaging_step(
            model, shard_df.coalesce(max(tasks_per_core, 1) * cores), step
        )
    return model


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    Uses natural logarithms and per-word perplexity. Null or empty text has no tokens, a log
    likelihood of 0 and a null perplexity. Long texts are not truncated. Each row's score depends
    only on its text, even if its ID is null or duplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    network = model.network
    vocabulary = model.vocabulary
    parameters = model.parameters

    def score_texts(texts: pa.Array) -> pa.Array:
        words = hash_words(texts)
        tokens, rare_indices = vocabulary.encode(words)
        windows = network.windows(words.rows, tokens)
        log_probs = vocabulary.log_shares.take(tokens)
        for batch in network.batches(tokens, np.arange(len(tokens)), BATCH_TOKENS):
            contexts = windows.take(batch, axis=0)
            log_probs[batch] += network.log_probs(
                parameters, contexts, tokens.take(batch)
            )
        log_likelihoods = np.bincount(words.rows, log_probs, len(texts)).astype(float)
        token_counts = np.bincount(words.rows, minlength=len(texts))
        rare_offsets = lengths_to_offsets(
            np.bincount(words.rows[rare_indices], minlength=len(texts))
        )
        rare_words = pa.ListArray.from_arrays(rare_offsets, words.keys[rare_indices])
        field_names = ["n_tokens", "log_likelihood", "rare_words"]
        return pa.StructArray.from_arrays(
            [token_counts, log_likelihoods, rare_words], field_names
        )

    scored_df = docs.select(
        "doc_id", compute_text_column(score_texts, SCORES_SCHEMA).alias("score")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    scored_df = materialize(scored_df.select(row_id, "doc_id", "score.*"))
    # Rare words were scored as unseen above. Correct the scores using their actual corpus counts.
    corrections_df = (
        scored_df.select("row", F.explode("rare_words").alias("word"))
        .join(model.rare_counts, "word")
        .groupBy("row")
        .agg(F.sum(F.log(F.col("n") / UNSEEN_COUNT)).alias("gain"))
    )
    log_likelihood = F.col("log_likelihood") + F.coalesce("gain", F.lit(0.0))
    perplexity = F.exp(-F.try_divide("log_likelihood", "n_tokens"))
    return (
        scored_df.join(corrections_df, "row", "left")
        .select("doc_id", "n_tokens", log_likelihood.alias("log_likelihood"))
        .withColumn("pseudo_perplexity", perplexity)
    )


def build_vocabulary(
    docs: DataFrame, min_tokens: int, min_count: int | None = None
) -> tuple[WordVocabulary, DataFrame]:
    """Return the vocabulary of words that reach ``min_count``, and the counts of all other words.

    The vocabulary size is a perfect square no smaller than ``min_tokens``. The default minimum
    count is derived from ``MIN_COUNT_FACTOR`` and is at least 2.
    """
    n_shapes = int(min_tokens * SHAPE_TOKEN_FRACTION)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 8 * BLOCK_BYTES):
            words = hash_words(block["text"])
            codes, keys = pd.factorize(words.keys, size_hint=len(words.keys) // 4)
            word_indices = np.empty(len(keys), np.intp)
            word_indices[codes] = np.arange(len(codes))
            unique_words = words.spelled(word_indices)
            hashes = hash_strings(unique_words).view(np.int64)
            columns = [
                keys,
                _hash_word_shapes(unique_words, n_shapes),
                hashes,
                np.bincount(codes),
            ]
            yield pa.record_batch(columns, ["word", "outline", "tie", "n"])

    partial_df = map_texts(
        docs.select("text"), count_words, "word long, outline long, tie long, n long"
    )
    counts_df = materialize(
        partial_df.groupBy("word", "outline", "tie").agg(F.sum("n").alias("n"))
    )
    shape_counts = counts_df.groupBy("outline").agg(F.sum("n")).toArrow()
    totals = np.bincount(
        shape_counts[0].to_numpy(), shape_counts[1].to_numpy(), n_shapes
    )
    if min_count is None:
        min_count = max(math.ceil(MIN_COUNT_FACTOR * math.sqrt(totals.sum())), 2)
    is_frequent = F.col("n") >= min_count
    frequent = counts_df.where(is_frequent).toArrow()
    # Break frequency ties with a standard hash so token IDs do not depend on how keys are computed.
    frequent = frequent.sort_by(
        [("n", "descending"), ("tie", "ascending")]
    ).drop_columns("tie")
    keys, word_shapes, word_counts = (column.to_numpy() for column in frequent.columns)

    n_used = n_shapes + len(keys)
    counts = np.zeros(math.ceil(math.sqrt(max(min_tokens, n_used))) ** 2)
    counts[:n_shapes] = totals - np.bincount(word_shapes, word_counts, n_shapes)
    counts[n_shapes:n_used] = word_counts
    order = np.argsort(-counts, kind="stable")
    log_probs = np.where(order < n_shapes, -np.log1p(counts[order] / UNSEEN_COUNT), 0)
    vocabulary = WordVocabulary(
        n_shapes, pd.Index(keys), np.argsort(order), counts[order], log_probs
    )
    return vocabulary, counts_df.where(~is_frequent).select("word", "n")


def _hash_word_shapes(words: pa.Array, n_buckets: int) -> np.ndarray:
    """Bucket words by first and last character, which captures capitalisation and punctuation."""
    shapes = pc.utf8_replace_slice(words, 1, -1, "").dictionary_encode()
    hashes = hash_strings(shapes.dictionary)
    return (hashes % np.uint64(n_buckets)).astype(np.int64)[shapes.indices.to_numpy()]


def _run_averaging_step(
    model: MaskedModel, shard_df: DataFrame, step: int
) -> MaskedModel:
    """Run AdaGrad on each partition from the same initial parameters and average the results."""
    network = model.network
    vocabulary = model.vocabulary
    initial_parameters = model.parameters

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters = initial_parameters.copy()
        sq_grads = np.ones_like(initial_parameters)
        rng, n_words = np.random.default_rng(step), 0
        for block in iter_blocks(batches, 2 * BLOCK_BYTES):
            words = hash_words(block["text"])
            tokens, _ = vocabulary.encode(words)
            windows = network.windows(words.rows, tokens)
            n_words += len(tokens)
            for batch in network.batches(
                tokens, rng.permutation(len(tokens)), BATCH_TOKENS
            ):
                contexts = windows.take(batch, axis=0)
                network.descend(
                    parameters, sq_grads, contexts, tokens.take(batch), LEARNING_RATE
                )
        if n_words:
            parameters -= initial_parameters
            yield from _chunk_parameter_delta(parameters, n_words)

    def average_deltas(group: pa.Table) -> pa.Table:
        deltas = [
            np.frombuffer(delta, np.float32) for delta in group["change"].to_pylist()
        ]
        mean_delta = np.average(deltas, 0, group["words"].to_numpy()).astype(np.float32)
        return pa.table({"first": group["first"][:1], "change": [mean_delta.tobytes()]})

    deltas_df = map_texts(
        shard_df, train_partition, "first long, words long, change binary"
    )
    means = (
        deltas_df.groupBy("first")
        .applyInArrow(average_deltas, "first long, change binary")
        .toArrow()
    )
    if not len(means):
        return model
    mean_delta = np.frombuffer(
        b"".join(means.sort_by("first")["change"].to_pylist()), np.float32
    )
    return replace(model, parameters=initial_parameters + mean_delta)


def _chunk_parameter_delta(delta: np.ndarray, n_words: int) -> Iterator[pa.RecordBatch]:
    """Split a task's parameter delta into record batches with one row per chunk."""
    chunk_starts = range(0, len(delta), ENTRIES_PER_CHUNK)
    for i in range(0, len(chunk_starts), CHUNKS_PER_BATCH):
        offsets = list(chunk_starts[i : i + CHUNKS_PER_BATCH])
        chunks = [
            delta[offset : offset + ENTRIES_PER_CHUNK].tobytes() for offset in offsets
        ]
        yield pa.record_batch(
            [offsets, [n_words] * len(chunks), chunks], ["first", "words", "change"]
        )
