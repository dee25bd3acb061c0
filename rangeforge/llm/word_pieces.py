"""Token ids of whole texts, encoding each distinct word once.

Tokenizers that split at white space give a word the same ids wherever it stands, so
a text's ids are its words' ids in a row. Words repeat so often that a lookup per
word replaces most of the encoding.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np

#: Distinct words held by one Python worker before it starts afresh.
WORDS_HELD = 400_000


class WordEncoder:
    """Encodes texts with a ``tokenizers`` definition given as its JSON text.

    The definition must drop white space and split there, as word-level BPE with
    word-end marks does; special tokens are not added.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._ids: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as little-endian unsigned 32-bit integers."""
        if len(self._ids) > WORDS_HELD:
            self._ids.clear()
        split = [t.split() for t in texts]
        new = list(set().union(*split) - self._ids.keys())
        encoded = self._tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        for word, e in zip(new, encoded, strict=True):
            self._ids[word] = np.array(e.ids, "<u4").tobytes()
        return [b"".join(map(self._ids.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The worker's encoder, kept between tasks with the words it knows."""
    return WordEncoder(definition)
