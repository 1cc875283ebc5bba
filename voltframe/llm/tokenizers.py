"""Loading tokenizer files in tasks."""

from __future__ import annotations

import json
import os

# How byte-level vocabularies split text before merging bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """Contents of a tokenizer's JSON file, read on the driver (a megabyte or two)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte: printable Latin-1 as it is, the rest from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_encoder(text: str):
    """``encode(text) -> uint32 array`` for a byte-level BPE tokenizer file whose ids follow its merge order.

    Gives the ids that the file's own library gives, several times as fast.
    Special tokens' strings inside a text become special tokens, as there.
    """
    import tiktoken

    spec = json.loads(text)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    letters = _bytes_of_letters()
    ranks = {bytes(letters[c] for c in piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
    encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    return lambda t: encoding.encode_to_numpy(t, allowed_special="all")
