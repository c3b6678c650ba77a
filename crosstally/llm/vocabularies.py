"""Path resolution for tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file. Its contents are shipped to the executors with the job.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return str(Path(directory) / name)
