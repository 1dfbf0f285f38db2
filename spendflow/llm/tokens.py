"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property
from pathlib import Path

import numpy as np

#: The vocabulary as ranks for the fast encoder, and as the file that the slower one reads.
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


def vocabulary_dir() -> str:
    """The folder that ``TOKENIZER_DIR`` names."""
    return os.environ["TOKENIZER_DIR"]


class Encoder:
    """Turns texts into ids.

    Both libraries give the same ids.  ``tiktoken`` is several times as fast, but
    gives up on very long runs of white space; such a text goes to ``tokenizers``.
    """

    def __init__(self, folder: str):
        import tiktoken

        self.folder = folder
        lines = Path(folder, RANKS).read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)

    @cached_property
    def patient(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_file(str(Path(self.folder, TOKENIZER)))

    def ids(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
