"""Token ids of texts, fast enough for whole corpora.

Byte-level BPE is read from a rank file (a line per token: its bytes in base64, its id) by `tiktoken`, which gives the
ids of the `tokenizers` file with the same vocabulary several times faster.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import cache

import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A run of white space this long could exhaust the stack of `tiktoken`'s pattern search.
_LONG_BLANK = re.compile(r"\s{100000}")


class TextIds:
    """Encodes texts to little-endian unsigned 32-bit ids. Special tokens' strings in a text are ordinary text."""

    def __init__(self, tokenizer_file: str):
        self.file = tokenizer_file
        with open(tokenizer_file.removesuffix(".json") + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding("text", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a null text has none."""
        if not text:
            return b""
        if len(text) >= 100_000 and _LONG_BLANK.search(text):
            slow = Tokenizer.from_file(self.file)
            slow.encode_special_tokens = True
            return array("I", slow.encode(text, add_special_tokens=False).ids).tobytes()
        return array("I", self.fast.encode_ordinary(text)).tobytes()


@cache
def text_ids(tokenizer_file: str) -> TextIds:
    """One encoder per task process and tokenizer file (`.json`, with the rank file beside it)."""
    return TextIds(tokenizer_file)
