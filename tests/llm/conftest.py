import os
import re

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def space_words():
    """Words as the dedup operators see them: runs of bytes other than ASCII white space."""
    return lambda text: (text or "").encode().split()


@pytest.fixture(scope="session")
def plain_words():
    """Words as decontamination sees them, in lower case."""
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return lambda text: pattern.findall((text or "").encode().lower())
