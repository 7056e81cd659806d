"""Locate tokenizer files, which are read on the driver and shipped to executors with the tasks."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, directory: str | Path | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder of {name}, as an argument or in {TOKENIZER_DIR_ENV_VAR}."
        )
    return Path(directory) / name
