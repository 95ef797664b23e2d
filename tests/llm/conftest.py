import base64
import os
from pathlib import Path

import pytest
import tiktoken

from viewtally.llm.bpe import SPLIT_PATTERN, Vocabulary
from viewtally.llm.queries import RANKS_FILE


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(RANKS_FILE)


@pytest.fixture(scope="session")
def library_encoder() -> tiktoken.Encoding:
    """Build a tiktoken encoder from the same BPE ranks as an independent reference."""
    lines = (Path(os.environ["TOKENIZER_DIR"]) / RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
