import base64
import os
from pathlib import Path

import pytest
import tiktoken

from postingmill.llm.byte_bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN


@pytest.fixture(scope="session")
def rank_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes()


@pytest.fixture(scope="session")
def plain_encoding(rank_file) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
