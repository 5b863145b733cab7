"""Deduplicate repeated line sequences across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at each local minimum.
Boundaries depend on the surrounding lines rather than their position, so a passage is split the
same way wherever it appears, and every chunk has at least two lines.

Chunking alone would miss the edges of a copied passage, and short passages entirely. To cover
these, each pair of consecutive non-blank lines is also hashed, as is each line longer than
``PASSAGE_WORDS`` words. Every longer passage is made up of these units. They are only compared for
lines not already covered by a duplicate chunk.

Only hashes and positions are shuffled for the full set of chunks. Text is shuffled for one chunk
per candidate duplicate line, and is compared byte for byte before anything is removed. Both
groupings use map-side partial aggregation, so very frequent chunks do not cause skew. Only Spark
built-in functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.documents import bind_once, document_key
from eventmart.operators.joins import join_summaries, materialize_lookup
from eventmart.operators.latest import earliest_per_key
from eventmart.session import materialize

WINDOW_LINES = 2
PASSAGE_WORDS = 50

POSITION_COLUMNS = ("document", "first", "size")

# Line ranges are packed into a single long because set operations on structs take quadratic time.
SIZE_BITS = 32


def remove_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    passage_words: int = PASSAGE_WORDS,
    drop_emptied: bool = False,
    count_column: str | None = None,
) -> DataFrame:
    """Remove the lines flagged by :func:`find_repeated_chunks` from the ``text`` column.

    A repeated sequence of whole lines is always removed, regardless of chunk boundaries, if it has
    two non-blank lines or more than ``passage_words`` words. The first occurrence of every line is
    kept. If ``drop_emptied`` is set, documents that lose all their words are dropped.
    ``count_column`` adds or replaces a column with the number of lines removed.

    Null and empty texts are unchanged, and long texts are chunked without truncation. Rows with the
    same id and text are treated as one document and get the same result. All other columns pass
    through regardless of their names, and empty input returns no rows.
    """
    duplicate_chunks = find_repeated_chunks(docs, window_lines, passage_words)
    duplicate_lines = materialize_lookup(
        duplicate_chunks.groupBy("document").agg(
            F.array_distinct(F.flatten(F.collect_list(_line_numbers()))).alias("lines")
        )
    )
    removed_indices = duplicate_lines["lines"]

    def join_remaining_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    deduped_text = F.when(removed_indices.isNull(), docs["text"]).otherwise(
        bind_once(_lines(docs), join_remaining_lines)
    )
    row = F.struct(docs["*"]).withField("text", deduped_text)
    if count_column:
        row = row.withField(
            count_column, F.coalesce(F.array_size(removed_indices), F.lit(0))
        )
    deduped_docs = docs.join(
        duplicate_lines, document_key(docs) == duplicate_lines["document"], "left"
    ).select(row.alias("row"), removed_indices.isNotNull().alias("changed"))
    if drop_emptied:
        deduped_docs = deduped_docs.where(
            ~F.col("changed") | F.col("row.text").rlike(r"\S")
        )
    return deduped_docs.select("row.*")


def find_repeated_chunks(
    docs: DataFrame,
    window_lines: int = WINDOW_LINES,
    passage_words: int = PASSAGE_WORDS,
) -> DataFrame:
    """Return ``document``, ``first`` and ``size`` for chunks that duplicate an earlier chunk.

    The result covers every line that belongs to a duplicate chunk. Occurrences are ordered by
    ``doc_id`` (nulls last), then by line number. A hash breaks ties between different texts with
    the same id. Line numbers are zero-based.
    """
    chunks = bind_once(
        _lines(docs), lambda lines: _build_chunks(lines, window_lines, passage_words)
    )
    hashed_chunks = materialize(
        docs.select(document_key(docs).alias("document"), F.inline(chunks))
    )
    candidates = materialize_lookup(
        _find_duplicate_candidates(hashed_chunks)
        .groupBy("document")
        .agg(F.collect_set(F.struct("first", "size")).alias("chunks"))
    )

    def with_content(lines: Column) -> Column:
        return F.transform(
            candidates["chunks"],
            lambda chunk: chunk.withField(
                "content", F.array_join(_slice_chunk(lines, chunk), "\n")
            ),
        )

    candidates_with_content = docs.join(
        candidates, document_key(docs) == candidates["document"]
    ).select(candidates["document"], F.inline(bind_once(_lines(docs), with_content)))
    first_occurrences = earliest_per_key(
        candidates_with_content, ["content"], POSITION_COLUMNS
    ).select(*POSITION_COLUMNS)
    return candidates.select("document", F.inline("chunks")).join(
        first_occurrences, list(POSITION_COLUMNS), "left_anti"
    )


def _find_duplicate_candidates(hashed_chunks: DataFrame) -> DataFrame:
    """Return the positions of one chunk per hash-matched line and of its first occurrence."""
    position = F.struct(*POSITION_COLUMNS)
    hash_stats = hashed_chunks.groupBy("hash").agg(
        F.count("*").alias("n"), F.min(position).alias("original")
    )
    hash_matches = (
        join_summaries(hashed_chunks, hash_stats.where("n > 1"), "hash", "n")
        .where(position != F.col("original"))
        .groupBy("document")
        .agg(
            F.collect_set(F.struct("is_passage", "first", "size", "original")).alias(
                "chunks"
            )
        )
        .select("document", F.inline("chunks"))
    )
    matches_by_line = hash_matches.withColumn("line", F.explode(_line_numbers()))
    selected_chunks = earliest_per_key(
        matches_by_line, ["document", "line"], ["is_passage", "size", "first"]
    )
    return selected_chunks.select(F.inline(F.array(position, "original")))


def _line_numbers() -> Column:
    return F.sequence("first", F.col("first") + F.col("size") - 1)


def _lines(docs: DataFrame) -> Column:
    return F.split(docs["text"], "\n")


def _slice_chunk(values: Column, chunk: Column) -> Column:
    return F.slice(values, chunk["first"] + 1, chunk["size"])


def _build_chunks(lines: Column, window_lines: int, passage_words: int) -> Column:
    """Build (first, size, is_passage, hash) for passages and for chunks with 2+ non-blank lines."""

    def boundaries_to_ranges(boundaries: Column) -> Column:
        return F.transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, i: _pack_range(boundaries[i], end),
        )

    def has_multiple_nonblank_lines(packed_range: Column) -> Column:
        return (
            F.size(
                F.filter(
                    _slice_chunk(lines, _unpack_range(packed_range)),
                    lambda line: line.rlike(r"\S"),
                )
            )
            >= 2
        )

    def build_hashed_chunks(line_hashes: Column) -> Column:
        def to_chunk_structs(ranges: Column, is_passage: bool) -> Column:
            return F.transform(
                F.transform(ranges, _unpack_range),
                lambda chunk: chunk.withField(
                    "is_passage", F.lit(is_passage)
                ).withField("hash", _chunk_hash(_slice_chunk(line_hashes, chunk))),
            )

        def with_passages(ranges: Column) -> Column:
            passages = F.array_except(_passages(lines, passage_words), ranges)
            return F.concat(
                to_chunk_structs(ranges, False), to_chunk_structs(passages, True)
            )

        ranges = F.filter(
            bind_once(_cuts(line_hashes, window_lines), boundaries_to_ranges),
            has_multiple_nonblank_lines,
        )
        return bind_once(ranges, with_passages)

    return bind_once(
        F.transform(lines, lambda line: F.xxhash64(line)), build_hashed_chunks
    )


def _passages(lines: Column, passage_words: int) -> Column:
    """Return packed ranges for consecutive non-blank line pairs and for long single lines.

    A line is long if it has more than ``passage_words`` words.
    """

    def build_ranges(nonblank_indices: Column) -> Column:
        def pack_pair(last_line: Column, i: Column) -> Column:
            return _pack_range(nonblank_indices[i], last_line + 1)

        def is_long(i: Column) -> Column:
            return F.regexp_count(lines[i], F.lit(r"\S+")) > passage_words

        pair_ranges = F.transform(
            F.slice(nonblank_indices, 2, F.size(nonblank_indices)), pack_pair
        )
        long_line_ranges = F.transform(
            F.filter(nonblank_indices, is_long), lambda i: _pack_range(i, i + 1)
        )
        return F.concat(pair_ranges, long_line_ranges)

    line_indices = F.transform(lines, lambda line, i: F.when(line.rlike(r"\S"), i))
    return bind_once(F.array_compact(line_indices), build_ranges)


def _pack_range(first: Column, end: Column) -> Column:
    return F.shiftleft(first.cast("long"), SIZE_BITS) + (end - first)


def _unpack_range(packed_range: Column) -> Column:
    first = F.shiftright(packed_range, SIZE_BITS)
    size = packed_range % 2**SIZE_BITS
    return F.struct(first.cast("int").alias("first"), size.cast("int").alias("size"))


def _chunk_hash(line_hashes: Column) -> Column:
    return F.xxhash64(line_hashes)


def _cuts(line_hashes: Column, window_lines: int) -> Column:
    """Return chunk boundaries: each chunk's starting line number, then the total line count."""
    num_lines = F.size(line_hashes)

    def compute_rolling_hash(current_hash: Column, i: Column) -> Column:
        lagged_hashes = (
            F.shiftleft(F.coalesce(F.get(line_hashes, i - lag), F.lit(0)), lag)
            for lag in range(1, window_lines)
        )
        return reduce(
            lambda left, right: left.bitwiseXOR(right), lagged_hashes, current_hash
        )

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            is_local_min = rolling_hashes[i - 1] < F.least(
                rolling_hashes[i - 2], rolling_hashes[i]
            )
            return F.when(i.between(2, num_lines - 2), is_local_min).otherwise(
                (i == 0) | (i == num_lines)
            )

        return F.filter(F.sequence(F.lit(0), num_lines), is_boundary)

    return bind_once(F.transform(line_hashes, compute_rolling_hash), find_boundaries)
