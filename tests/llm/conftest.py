import os
from pathlib import Path

import pytest

from tests.llm.corpus import make_edge_case_rows, write_data_dir


@pytest.fixture(scope="session")
def rows():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, rows):
    return write_data_dir(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return Path(os.environ["TOKENIZER_DIR"])
