"""Load tokenizer files. They are read on the driver and broadcast, so executors do not need a local copy."""

from __future__ import annotations

import os
from pathlib import Path

from lorehouse.errors import ConfigurationError

# Public tokenizer files are typically a few megabytes, and a few dozen at most.
MAX_TOKENIZER_BYTES = 64 << 20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer file as text, rejecting files that are too large to broadcast."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ConfigurationError(f"{path} is too large to be a tokenizer")
    return Path(path).read_text(encoding="utf-8")
