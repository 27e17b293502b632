import os
from pathlib import Path

import pytest

from topicloom.llm.queries import TOKENIZER_FILE, TOKENIZER_FOLDER_VARIABLE


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ[TOKENIZER_FOLDER_VARIABLE]) / TOKENIZER_FILE)
