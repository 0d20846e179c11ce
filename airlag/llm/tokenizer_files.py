"""Locate tokenizer vocabulary files. They are read on the driver and shipped to executors with the job."""

import os

from airlag.errors import MissingInputError

TOKENIZER_DIR = "TOKENIZER_DIR"


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return a file's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR)
    if not tokenizer_dir:
        raise MissingInputError(
            f"Set {TOKENIZER_DIR} to the folder that holds {filename}."
        )
    return os.path.join(tokenizer_dir, filename)
