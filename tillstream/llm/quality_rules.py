"""Rule-based filtering by cross-document line frequency, using only built-in DataFrame functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.documents import WORD_PATTERN, bind, sanitised_text
from tillstream.llm.lines import (
    count_documents_per_line,
    hash_lines,
    lines_by_document,
    remove_lines,
)
from tillstream.runtime import scratch_tables, materialize

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW = 3


@dataclass(frozen=True)
class Rules:
    """Thresholds for :func:`apply_rules`. A value exactly at a threshold passes."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum documents per host that may share a line. Short lines recur by chance, so they get a higher limit.
    max_documents: int = 10
    max_documents_if_short: int = 50
    short_line_words: int = 3
    max_removed_percent: int = 50


def apply_rules(
    docs: DataFrame, host_col: str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Remove high-frequency lines from ``text`` and add quality metrics and pass/fail flags to ``docs``.

    Lines are compared after lowercasing, stripping punctuation and normalising numbers. A line is removed if it
    appears in more distinct documents from one host than the rules allow. The added columns are:

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than once), all
      computed on the original text;
    - ``n_removed_lines`` and ``n_removed_words``;
    - ``base_failed``, true if the document has too few words or too many repeated words;
    - ``kept``, true unless ``base_failed`` is set or line removal drops too large a fraction of the words.

    A null or empty text has all-zero metrics, fails the rules, and is returned unchanged. Duplicate rows count as
    one document. Rows with a null host are grouped as a single host.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines_df = hash_lines(docs, host_col, _normalise_line)
        lines_df = store(
            lines_df.withColumn(
                "words", F.regexp_count("content", F.lit(WORD_PATTERN))
            ).drop("content")
        )
        is_short = F.max("words") <= rules.short_line_words
        limit = F.when(is_short, rules.max_documents_if_short).otherwise(
            rules.max_documents
        )
        frequent_lines_df = store(
            count_documents_per_line(lines_df, limit.alias("limit"))
            .filter("documents > limit")
            .select("line")
        )
        removals_df = materialize(
            lines_by_document(
                lines_df, frequent_lines_df, F.sum("words").alias("n_removed_words")
            )
        )

    # Name the struct after its first field to avoid a temporary column that could collide with an input column.
    metrics_df = docs.withColumn("n_words", _compute_metrics(sanitised_text()))
    metrics_df = metrics_df.withColumns(
        {name: F.col("n_words")[name] for name in METRIC_COLUMNS}
    )
    word_count = F.col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    exceeds_removal_limit = (
        100 * F.col("n_removed_words") > rules.max_removed_percent * word_count
    )
    return remove_lines(metrics_df, host_col, removals_df).withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~exceeds_removal_limit}
    )


def _normalise_line(line: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[^\p{L}0-9]+", ""), "[0-9]+", "0"
    )


def _compute_metrics(text: Column) -> Column:
    def build_metrics_struct(words: Column) -> Column:
        non_blank_lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        values = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            bind(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            F.when(F.size(words) > _WINDOW, _count_repeated_words(words)).otherwise(0),
        )
        return F.struct(
            *(
                value.cast("long").alias(name)
                for name, value in zip(METRIC_COLUMNS, values)
            )
        )

    return bind(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), build_metrics_struct
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, by sorting within the row.

    Each n-gram is sorted as a long with its hash in the high bits and its position in the low bits. Only n-grams
    with matching hashes are then compared as text, so the count is exact despite hash collisions.
    """

    def pack_hash_and_start(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*(words[start + offset] for offset in range(_WINDOW))), 32
            )
            + start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, _WINDOW), " ").alias("window"),
            start.alias("start"),
        )

    hashed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW), pack_hash_and_start
    )
    candidates = F.transform(
        _values_with_duplicate_keys(
            hashed_ngrams, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    starts = _values_with_duplicate_keys(
        candidates, lambda candidate: candidate["window"]
    )["start"]
    return F.size(
        F.array_distinct(
            F.flatten(
                F.transform(
                    starts, lambda start: F.sequence(start, start + _WINDOW - 1)
                )
            )
        )
    )


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. The key must be a prefix of the values' sort order."""

    def filter_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                *(key(F.get(sorted_values, i + offset)) for offset in (-1, 1))
            ),
        )

    return bind(F.sort_array(values), filter_adjacent_duplicates)
