"""Small test corpora. All texts are synthetic."""

import base64
import random
import re

import pyarrow as pa
import tiktoken

from tillstream.llm.documents import WORD_PATTERN

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# The standard pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Names that collide with the operators' internal or output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc digest line host position positions content count bytes group bucket node row copy kept score n_tokens "
    "n_words spans cluster piece class_id ids is_training a.b"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_prose(rng: random.Random, n_words: int) -> str:
    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in", "is"])
        return "".join(
            rng.choices("ka lo mi ren tu é sha por ü ni".split(), k=rng.randint(2, 4))
        )

    return " ".join(
        random_word() + ("." if rng.random() < 0.1 else "") for _ in range(n_words)
    )


def random_edge_case_text(rng: random.Random, n_fragments: int) -> str:
    """Generate a random mix of contractions, unusual whitespace, digits, multibyte characters and a special token."""
    fragments = [
        *"astmd'' 1!\n\t\r\xa0　\x1c\x85\0é中😀²́\U000323b0",
        "re",
        "ll",
        "ve",
        "  ",
        "<|endoftext|>",
    ]
    return "".join(rng.choices(fragments, k=n_fragments))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(first_id)
    duplicate_row = (first_id, random_prose(rng, 90), "a")
    return [
        duplicate_row,
        duplicate_row,
        (first_id, random_prose(rng, 70), "b"),
        (first_id + 1, None, "a"),
        (first_id + 2, "", None),
        (first_id + 3, " \n\t\n", "b"),
        (first_id + 4, "One", None),
        (first_id + 5, random_prose(rng, 170_000), "a"),
        (first_id + 6, "x" * 40_000, "b"),
        (None, random_prose(rng, 80), "a"),
        (None, random_prose(rng, 60), None),
        (None, None, None),
    ]


def documents(spark, rows: list[tuple], n_partitions: int = 3):
    """Create a DataFrame of (doc_id, text, source) rows, with each of ``CONFLICTING_COLUMNS`` set to "extra"."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(n_partitions)


def assert_extra_columns_preserved(result: list, *overwritten: str) -> None:
    assert all(
        row[name] == "extra"
        for row in result
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def load_reference_encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "library", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
