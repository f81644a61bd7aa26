import pyarrow.parquet as pq
import pytest

from tillstream.llm.plans import MULTILINGUAL_RANKS, TOKENIZER
from tillstream.llm.vocabularies import vocabulary_path
from tillstream.sources.tables import table_path


@pytest.fixture(scope="session")
def tokenizer_path():
    return vocabulary_path(TOKENIZER)


@pytest.fixture(scope="session")
def ranks_path():
    return vocabulary_path(MULTILINGUAL_RANKS)


@pytest.fixture(scope="session")
def corpus_dir(sample_dir):
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir):
    table = pq.read_table(table_path(corpus_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
