"""Locating and loading tokenizer files."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from pathlib import Path

from xxhash import xxh3_128_hexdigest

PathLike = str | os.PathLike


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file. Instances compare by digest, which makes them cheap cache keys."""

    digest: str
    content: bytes = field(compare=False, repr=False)


def read_vocabulary(path: PathLike) -> Vocabulary:
    """Read a tokenizer file. A bare filename is resolved against the TOKENIZER_DIR environment variable.

    The file is read on the driver and serialised with the tasks, so executors do not need a local copy.
    """
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    content = Path(base_dir, path).read_bytes()
    return Vocabulary(xxh3_128_hexdigest(content), content)
