"""Where the vocabulary files of public tokenizers are."""

from __future__ import annotations

import os


def tokenizer_file(name: str) -> str:
    """The path of ``name`` in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
