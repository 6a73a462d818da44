"""Shared helpers for operators that use a tokenizer vocabulary."""

import os
from collections.abc import Iterable
from itertools import pairwise

import numpy as np

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text per batch; each distinct chunk in a batch is tokenized once. Larger values trade memory for speed.
CHUNKED_BYTES = 1 << 25


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def build_byte_pair_table(strings: Iterable[str]) -> np.ndarray:
    """Build a 256x256 boolean lookup table of the adjacent byte pairs that occur in any of the strings."""
    table = np.zeros((256, 256), bool)
    for pair in {pair for string in strings for pair in pairwise(string.encode())}:
        table[pair] = True
    return table
