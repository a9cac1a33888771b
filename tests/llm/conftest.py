import os

import pytest


@pytest.fixture(scope="session")
def vocabularies() -> str:
    # The folder holding the public vocabulary files.
    return os.environ["TOKENIZER_DIR"]
