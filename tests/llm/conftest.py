import os

import pytest
from tokenizers import Tokenizer

from platewise.llm.queries import TOKENIZER_FILE
from platewise.llm.tables import get_tokenizer_path


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
