"""Locate pretrained tokenizer files. This package does not train or bundle tokenizers."""

from __future__ import annotations

import os
from pathlib import Path


def resolve_tokenizer_path(path: str | Path | None, default_name: str) -> Path:
    """Return `path` if given, otherwise `default_name` in the `TOKENIZER_DIR` directory."""
    if path is not None:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {default_name}, or set TOKENIZER_DIR to its folder"
        )
    return Path(os.environ["TOKENIZER_DIR"]) / default_name
