"""Reading byte-level BPE vocabularies and encoding texts chunk by chunk."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable

#: Unicode's white space, as a character class.
SPACE = "\t-\r \x85\xa0  -     　"
#: The split pattern of the vocabularies; each match is encoded by itself.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A coarser split at white space.  No match of ``SPLIT`` crosses its ends, and they
#: don't depend on what follows, so equal chunks always have equal ids.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file or a byte-level BPE ``.json`` file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # Byte-level files write printable Latin-1 bytes as themselves and the others from U+0100 on.
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


class ChunkEncoder:
    """Encodes texts through a table of chunks met before; new chunks go to ``encode`` together.

    ``encode`` maps a list of chunks to their ids as little-endian unsigned 32-bit bytes.
    The table is emptied when it holds ``limit`` chunks, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 500_000):
        self.encode, self.limit, self.known = encode, limit, {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        chunks = [CHUNK.findall(t or "") for t in texts]
        if len(self.known) > self.limit:
            self.known.clear()
        known = self.known
        new = list(set().union(*chunks).difference(known))
        known.update(zip(new, self.encode(new)))
        return [b"".join(map(known.__getitem__, c)) for c in chunks]
