"""Fixture that locates the tokenizer files for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder of the tokenizer files.", pytrace=False
        )
    return Path(os.environ["TOKENIZER_DIR"])
