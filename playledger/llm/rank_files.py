"""Byte-level BPE vocabularies in the `.tiktoken` format: a base64 token and its rank per line."""

from __future__ import annotations

import base64
import os
from pathlib import Path

ENGLISH_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_FILE = "byte_bpe_multi_50k.tiktoken"


def read_ranks(
    path: str | None = None, default: str = ENGLISH_FILE
) -> dict[bytes, int]:
    """Load the mapping from each token to its rank, which is also its id.

    `path` is a local file on the submitting machine. If omitted, `default` is read from
    `$TOKENIZER_DIR`.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default)
    entries = (line.split(b" ") for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{file} lacks single bytes, so it cannot encode every text")
    return ranks
