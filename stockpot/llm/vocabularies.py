"""Locate and read the vocabulary files of public tokenizers."""

import os
from pathlib import Path

from stockpot.errors import ConfigurationError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_VOCABULARY_BYTES = 64 << 20


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file for broadcast. Relative paths resolve against ``$TOKENIZER_DIR``."""
    file = Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path)
    if not file.is_file():
        raise ConfigurationError(
            f"No tokenizer at {file}: give its path or set {TOKENIZER_DIR_ENV_VAR}"
        )
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ConfigurationError(f"{file} is too large for a vocabulary")
    return file.read_bytes()
