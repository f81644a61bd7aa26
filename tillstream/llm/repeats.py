"""Exact substring deduplication using suffix arrays over the corpus (based on Lee et al., 2022).

Not every suffix has to be sorted. Equal windows share an anchor (see :mod:`tillstream.llm.anchors`), so only suffixes
that start at anchors are sorted, and anchors with a unique hash are skipped. The remaining segments are shuffled
into buckets by anchor hash. Each bucket gets two suffix arrays, one reading forward from the anchor and one reading
backward. Two windows are equal if and only if they fall in the same run of sufficiently long common prefixes in both.

A bucket that is too large for one task is split into sub-buckets. Each sub-bucket emits its own repeats and forwards
one copy of each distinct window to the next pass under a longer key, until no bucket is oversized.

Word-level repeats are found with the same algorithm, after replacing each word with a 64-bit hash.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm import anchors
from tillstream.llm.arrays import (
    to_binary_array,
    enumerate_rows,
    get_byte_buffers,
    run_offsets,
)
from tillstream.llm.documents import (
    join_annotations,
    bind,
    document_key,
    document_key_type,
)
from tillstream.llm.suffix_sort import suffix_array
from tillstream.llm.tasks import (
    Batches,
    make_sliced_udf,
    map_groups,
    map_partitions,
    iter_slices,
)
from tillstream.llm.words import hash_words
from tillstream.operators.joins import look_up
from tillstream.runtime import scratch_tables, materialize

# Each pass writes three row types, all describing the byte range ``start`` to ``end`` of a document. A row with
# ``bytes`` is an excerpt. A row with ``bucket`` is a segment of the excerpt at ``origin``, with its anchor at offset
# ``lead`` in the segment. A row with neither is a repeated span.
_FIELDS = dict.fromkeys(("start", "end", "origin", "lead"), pa.int32()) | {
    "bucket": pa.int64(),
    "bytes": pa.binary(),
}
_SCHEMA = "start int, end int, origin int, lead int, bucket long, bytes binary"

# Each subsequent pass distributes a segment's windows across at most this many buckets.
_FAN_OUT = 18

_WORD_BYTES = 8


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    *,
    passage_words: int | None = None,
    bucket_segments: int = 512,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in ``docs``.

    All occurrences are removed, within or across documents, including overlapping ones. Matches never cross document
    boundaries, and duplicate rows count as repeats of each other. The added columns are ``spans`` (the maximal
    removed ranges, as ``start`` and ``end`` byte offsets), ``n_removed`` and ``kept_bytes``. ``text`` is replaced by
    the remaining bytes, excluding any partial characters left at span boundaries. A null or empty text has no spans
    and no kept bytes, and is returned unchanged.

    A passage of many short words can be smaller than ``min_bytes``. If ``passage_words`` is set, repeated sequences of
    that many words are also reported, regardless of byte length and whitespace, but nothing extra is removed. This adds
    ``word_spans`` (the maximal covered ranges, as ``start`` and ``end`` word offsets) and ``n_passage_words``.

    ``bucket_segments`` is the approximate maximum number of segments sorted together. It does not affect the result.
    """
    if not 0 < min_bytes <= anchors.MAX_WINDOW or bucket_segments < 4:
        raise ValueError(
            f"min_bytes must be from 1 to {anchors.MAX_WINDOW}, and bucket_segments at least 4"
        )
    if (
        passage_words is not None
        and not 0 < passage_words * _WORD_BYTES <= anchors.MAX_WINDOW
    ):
        raise ValueError(
            f"passage_words must be from 1 to {anchors.MAX_WINDOW // _WORD_BYTES}"
        )

    def build_output_columns(annotation: Column) -> dict[str, Column]:
        spans = F.coalesce(annotation["spans"], F.array())
        is_unchanged = annotation["spans"].isNull()
        byte_exact_text, char_aligned_text = (
            bind(_text_bytes(), partial(_text_outside_spans, spans, cut))
            for cut in (_slice_bytes, _slice_at_char_boundaries)
        )
        output_columns = {
            "text": F.when(is_unchanged, F.col("text")).otherwise(char_aligned_text),
            "spans": spans,
            "n_removed": _total_span_length(spans),
            "kept_bytes": F.when(is_unchanged, _text_bytes()).otherwise(
                byte_exact_text.cast("binary")
            ),
        }
        if passage_words is not None:
            word_spans = F.coalesce(annotation["word_spans"], F.array())
            output_columns |= {
                "word_spans": word_spans,
                "n_passage_words": _total_span_length(word_spans),
            }
        return output_columns

    repeats_df = _find_repeated_spans(docs, _text_bytes(), min_bytes, bucket_segments)
    if passage_words is not None:
        repeats_df = repeats_df.join(
            _find_repeated_word_spans(docs, passage_words, bucket_segments),
            "doc",
            "full",
        )
    return join_annotations(docs, document_key(), repeats_df, build_output_columns)


def _total_span_length(spans: Column) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _text_bytes() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _slice_at_char_boundaries(data: Column, start: Column, end: Column) -> Column:
    def align_to_char_boundary(offset: Column, step: int) -> Column:
        def skip_continuation_byte(pos: Column, _: Column) -> Column:
            return F.when(
                _slice_bytes(data, pos, pos + 1).between(
                    F.lit(b"\x80"), F.lit(b"\xbf")
                ),
                pos + step,
            ).otherwise(pos)

        return F.aggregate(F.array_repeat(F.lit(0), 3), offset, skip_continuation_byte)

    return _slice_bytes(
        data, align_to_char_boundary(start, 1), align_to_char_boundary(end, -1)
    )


def _text_outside_spans(
    spans: Column, cut: Callable[..., Column], data: Column
) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    return F.array_join(
        F.zip_with(
            starts, ends, lambda start, end: cut(data, start, end).cast("string")
        ),
        "",
    )


def _find_repeated_word_spans(
    docs: DataFrame, window: int, bucket_segments: int
) -> DataFrame:
    """Return the ``word_spans`` of each ``doc`` that contains a repeated sequence of ``window`` words."""

    def to_word_offsets(span: Column) -> Column:
        # Round inwards, because the hashes of different words next to a repeat can match in their adjacent bytes.
        start = F.ceil(span["start"] / _WORD_BYTES)
        end = F.floor(span["end"] / _WORD_BYTES)
        return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))

    hash_words_udf = make_sliced_udf(
        docs.sparkSession, lambda texts: to_binary_array(*hash_words(texts)), "binary"
    )
    repeats_df = _find_repeated_spans(
        docs, hash_words_udf(_text_bytes()), window * _WORD_BYTES, bucket_segments
    )
    return repeats_df.select(
        "doc", F.transform("spans", to_word_offsets).alias("word_spans")
    )


def _find_repeated_spans(
    docs: DataFrame, content: Column, window: int, bucket_segments: int
) -> DataFrame:
    """Return the ``spans`` of each ``doc`` whose binary ``content`` contains repeats."""
    excerpts_df = docs.select(
        document_key().alias("doc"), F.lit(0).alias("origin"), content.alias("bytes")
    )
    schema = f"doc {document_key_type(docs)}, {_SCHEMA}"
    width = anchors.count_anchor_offsets(window)
    with scratch_tables(docs.sparkSession) as store:
        pass_dfs, span_dfs = [
            store(map_partitions(excerpts_df, partial(_segment_texts, window), schema))
        ], []
        while not (pending_df := pass_dfs[-1].filter("bucket IS NOT NULL")).isEmpty():
            candidates_df = store(_find_candidate_segments(pending_df, bucket_segments))
            duplicates_df = candidates_df.filter("is_copied")
            span_dfs.append(
                duplicates_df.selectExpr(
                    "doc", "origin AS start", "array_max(segments.end) AS end"
                )
            )
            width = -(-width // _FAN_OUT)
            compare = partial(_compare_segments, window, width, len(pass_dfs))
            pass_dfs.append(
                store(
                    map_groups(
                        _with_segment_bytes(candidates_df, excerpts_df),
                        "bytes",
                        compare,
                        schema,
                    )
                )
            )
            excerpts_df = (
                pass_dfs[-1]
                .filter("bytes IS NOT NULL")
                .selectExpr("doc", "start AS origin", "bytes")
            )
        span_dfs += [
            pass_df.filter("bucket IS NULL AND bytes IS NULL").select(
                "doc", "start", "end"
            )
            for pass_df in pass_dfs
        ]
        return materialize(_merged(reduce(DataFrame.union, span_dfs)))


def _find_candidate_segments(segments: DataFrame, bucket_segments: int) -> DataFrame:
    """Collect each excerpt's ``segments`` that share a bucket with another segment.

    ``is_copied`` flags excerpts that come from duplicate rows. Each segment gets a ``group`` key, salted to split
    oversized buckets, and an ``is_part`` flag that is true if its bucket was split.
    """
    bucket_sizes_df = segments.groupBy("bucket").count().filter("count > 1")
    num_splits = F.ceil(F.col("count") / bucket_segments)
    salted_key = F.xxhash64(
        "bucket", F.pmod(F.xxhash64("bucket", "doc", "start"), num_splits)
    )
    distinct_segments = F.collect_set(
        F.struct(
            "start",
            "end",
            "lead",
            salted_key.alias("group"),
            (num_splits > 1).alias("is_part"),
        )
    )
    by_excerpt = look_up(segments, bucket_sizes_df, ["bucket"]).groupBy("doc", "origin")
    return by_excerpt.agg(
        distinct_segments.alias("segments"),
        (F.count("*") > F.size(distinct_segments)).alias("is_copied"),
    )


def _with_segment_bytes(candidates_df: DataFrame, excerpts_df: DataFrame) -> DataFrame:
    """Extract the bytes of the candidate segments from their excerpts, reading each excerpt once."""

    def slice_segments(data: Column) -> Column:
        def slice_segment(segment: Column) -> Column:
            start, end = (
                segment[field] - F.col("origin") for field in ("start", "end")
            )
            return segment.withField("bytes", _slice_bytes(data, start, end))

        return F.transform("segments", slice_segment)

    # A single join key with exactly the same type on both sides lets the join reuse the deduplication shuffle.
    candidates_df = candidates_df.withColumn("excerpt", F.struct("doc", "origin"))
    join_key = (
        F.struct("doc", "origin")
        .cast(candidates_df.schema["excerpt"].dataType)
        .alias("excerpt")
    )
    joined_df = (
        excerpts_df.select(join_key, "bytes")
        .dropDuplicates(["excerpt"])
        .join(candidates_df, "excerpt")
    )
    return joined_df.select("doc", F.inline(bind(F.col("bytes"), slice_segments)))


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently, so there is a gap wherever an end precedes the next start.
    """
    starts, ends = F.col("starts"), F.col("ends")
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    grouped_df = spans.groupBy("doc").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    sorted_df = grouped_df.selectExpr(
        "doc", "sort_array(spans.start) AS starts", "sort_array(spans.end) AS ends"
    )
    return sorted_df.select("doc", merged_spans.alias("spans"))


def _rows(doc: pa.Array, **values) -> pa.RecordBatch:
    columns = {
        name: pa.array(values[name], dtype)
        for name, dtype in _FIELDS.items()
        if name in values
    }
    return pa.record_batch(
        {"doc": doc}
        | {name: pa.nulls(len(doc), dtype) for name, dtype in _FIELDS.items()}
        | columns
    )


def _find_selected_runs(
    is_selected: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of consecutive selected elements with the same label."""
    boundaries = run_offsets(2 * labels + is_selected)
    is_selected_run = is_selected[boundaries[:-1]]
    return boundaries[:-1][is_selected_run], boundaries[1:][is_selected_run] - 1


def _segment_texts(window: int, batches: Batches) -> Batches:
    """Yield each text's distinct segments, plus spans for those repeated within it (common in periodic text)."""
    for batch in iter_slices(batches, "bytes"):
        data, offsets = get_byte_buffers(batch["bytes"])
        text_indices, starts, ends, anchor_starts, hashes = anchors.segments(
            data, offsets, window
        )
        content, seen = data.tobytes(), {}
        segment_bounds = enumerate(
            zip(text_indices.tolist(), starts.tolist(), ends.tolist())
        )
        first_occurrences = np.fromiter(
            (
                seen.setdefault((text_index, content[start:end]), i)
                for i, (text_index, start, end) in segment_bounds
            ),
            int,
        )
        occurrence_counts = np.bincount(first_occurrences, minlength=len(text_indices))
        anchor_offsets = anchor_starts - starts
        starts = starts - offsets[text_indices]
        ends = ends - offsets[text_indices]

        first, last = _find_selected_runs(
            occurrence_counts[first_occurrences] > 1, text_indices
        )
        yield _rows(
            batch["doc"].take(text_indices[first]), start=starts[first], end=ends[last]
        )
        distinct_indices = np.flatnonzero(occurrence_counts)
        segments = {
            "start": starts,
            "end": ends,
            "origin": np.zeros_like(starts),
            "lead": anchor_offsets,
            "bucket": hashes,
        }
        yield _rows(
            batch["doc"].take(text_indices[distinct_indices]),
            **{name: values[distinct_indices] for name, values in segments.items()},
        )


def _compare_segments(
    window: int, width: int, seed: int, segments: pa.RecordBatch
) -> Batches:
    """Yield the repeated spans within complete segment groups, plus the next pass's input for split buckets.

    Windows whose anchor offsets fall in the same bin of size ``width`` share a long core substring, whose hash is
    their bucket key in the next pass. At width 1, the core is the entire window.
    """
    data, offsets = get_byte_buffers(segments["bytes"])
    starts = segments["start"].to_numpy()
    anchor_offsets = segments["lead"].to_numpy()
    segment_indices, positions = enumerate_rows(np.diff(offsets) - window + 1)
    bytes_before_anchor = anchor_offsets[segment_indices] - positions

    group_offsets = run_offsets(segments["group"].to_numpy())
    anchor_starts = offsets[:-1] + anchor_offsets
    forward = suffix_array(data, anchor_starts, offsets[1:], group_offsets)
    backward = suffix_array(
        data[::-1], len(data) - anchor_starts, len(data) - offsets[:-1], group_offsets
    )
    window_keys = bytes_before_anchor * len(segments) + _assign_prefix_ids(
        *forward, segment_indices, window - bytes_before_anchor
    )
    window_keys = window_keys * len(segments) + _assign_prefix_ids(
        *backward, segment_indices, bytes_before_anchor
    )
    order = np.argsort(window_keys)
    runs = run_offsets(window_keys[order])

    is_repeated = np.ones(len(order), bool)
    is_repeated[order[runs[:-1][np.diff(runs) == 1]]] = False
    first, last = _find_selected_runs(is_repeated, segment_indices)
    start = starts[segment_indices[first]]
    yield _rows(
        segments["doc"].take(segment_indices[first]),
        start=start + positions[first],
        end=start + positions[last] + window,
    )

    needs_next_pass = np.zeros(len(order), bool)
    needs_next_pass[np.minimum.reduceat(order, runs[:-1])] = True
    needs_next_pass &= segments["is_part"].to_numpy(zero_copy_only=False)[
        segment_indices
    ]
    first, last = _find_selected_runs(
        needs_next_pass, segment_indices * window + bytes_before_anchor // width
    )
    parent_indices = segment_indices[first]
    content = memoryview(data)
    excerpts = segments.take(np.unique(parent_indices))
    yield _rows(
        excerpts["doc"],
        start=excerpts["start"],
        end=excerpts["end"],
        bytes=excerpts["bytes"],
    )

    bins, offsets_in_bin = np.divmod(bytes_before_anchor[first], width)
    cores = zip(
        (offsets[parent_indices] + positions[first] + offsets_in_bin).tolist(),
        (seed * window + bins).tolist(),
    )
    yield _rows(
        segments["doc"].take(parent_indices),
        start=starts[parent_indices] + positions[first],
        end=starts[parent_indices] + positions[last] + window,
        origin=starts[parent_indices],
        lead=bytes_before_anchor[first],
        bucket=[
            xxhash.xxh3_64_intdigest(content[pos : pos + window - width + 1], salt) >> 1
            for pos, salt in cores
        ],
    )


def _assign_prefix_ids(
    order: np.ndarray, lcp: np.ndarray, suffixes: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Assign an ID to each suffix's prefix of the given length. For the same length, equal IDs mean equal bytes."""
    min_length = lengths.min()
    ranks = np.argsort(order)
    is_new_prefix = lcp < np.arange(min_length, lengths.max() + 1)[:, None]
    return (
        np.cumsum(is_new_prefix, axis=1, dtype=np.int32).ravel()[
            (lengths - min_length) * len(order) + ranks[suffixes]
        ]
        - 1
    )
