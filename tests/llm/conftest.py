import pytest

from tests.conftest import get_dir_from_env


@pytest.fixture(scope="session")
def tokenizer_dir():
    return get_dir_from_env("TOKENIZER_DIR")
