import base64
import os
from pathlib import Path

import pytest
import tiktoken

from skyledger.llm.bpe import SPLIT_PATTERN
from skyledger.llm.queries import RANK_FILE
from tests.llm.plain import generate_text


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Return synthetic edge-case inputs for the text operators, including one duplicate."""
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Two Words",
        "a b c a b c a b",
        "Ünï\u00a0cöde 漢字 \U0001f600 İstanbul \x00 \x1c x\u2028y e\u0301",
        "line\nline\n \n \nline\r\nline\n",
        "#*$%&|<> 123 !!!",
        generate_text(1),
        generate_text(1),
        "x" * 70_000,
        generate_text(2, 90_000),
    ]


@pytest.fixture(scope="session")
def rank_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE


@pytest.fixture(scope="session")
def tokenizer(rank_file: Path) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token_b64): int(rank) for token_b64, rank in lines}
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
