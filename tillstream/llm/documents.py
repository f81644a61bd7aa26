"""Column expressions for document keys, and a helper that joins results back to documents."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def document_key(*extra_cols: Column | str) -> Column:
    """Build a non-null key from ``doc_id`` and a hash of ``text`` and ``extra_cols``."""
    return F.struct(
        F.col("doc_id"),
        F.xxhash64(F.coalesce(F.col("text"), F.lit("")), *extra_cols).alias("digest"),
    )


def document_key_type(docs: DataFrame) -> str:
    """Return the DDL type string of :func:`document_key`."""
    return docs.select(document_key()).dtypes[0][1]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it for each array element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def join_annotations(
    docs: DataFrame,
    key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` to ``docs`` on ``key`` and add the columns returned by ``build_columns``.

    The first column of ``annotations`` is its join key and must be unique. ``build_columns`` receives the matching
    row as a struct, or null if there is no match. Temporary column names cannot collide with those in ``docs``.
    """
    key_col, struct_col = (
        f"{prefix}_{uuid.uuid4().hex}" for prefix in ("key", "facts")
    )
    packed = annotations.select(
        F.col(annotations.columns[0]).alias(key_col),
        F.struct(*annotations.columns[1:]).alias(struct_col),
    )
    # Force a sort-merge join: annotations grow with the corpus, so never broadcast them, even if they compress well.
    joined = docs.withColumn(key_col, key).join(packed.hint("merge"), key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(struct_col)))).drop(
        key_col, struct_col
    )
