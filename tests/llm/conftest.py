import os

import pytest

from tests.support import read_stored_records


@pytest.fixture(scope="session")
def corpus_dir(sample_root: str) -> str:
    return f"{sample_root}/sf0.01"


@pytest.fixture(scope="session")
def documents(corpus_dir: str) -> list[dict]:
    return read_stored_records(corpus_dir, "documents")


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]
