"""Corpus preprocessing for language model training: filtering, deduplication, scoring, tokenisation and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- a null ``doc_id`` is passed through, and rows with the same id but different text are distinct documents;
- duplicate rows each produce their own, identical result;
- other columns are preserved, except that an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.

The rest of the library does not depend on this package.
"""
