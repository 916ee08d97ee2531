"""Fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from listenlake.llm.queries import TOKENIZER
from listenlake.llm.tokens import vocabulary_file
from tests.llm.corpus import edge_case_documents, read_sample_documents, write_corpus


@pytest.fixture(scope="session")
def mixed_records(data_root) -> list[dict]:
    """Return the smallest sample corpus plus all edge-case documents."""
    return read_sample_documents(f"{data_root}/sf0.001") + edge_case_documents()


@pytest.fixture(scope="session")
def mixed_dir(mixed_records, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("mixed"), mixed_records)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a full text to reference token IDs using ``tokenizers``."""
    tokenizer = Tokenizer.from_file(vocabulary_file(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
