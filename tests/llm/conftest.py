import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabularies")
    return os.environ["TOKENIZER_DIR"]
