"""Count tokens per section of a document, encoding the document once as a whole.

Encoding sections one by one gives other tokens than encoding the text they stand
in. Here the whole text is encoded, every token gets its place from the bytes it
stands for, and the places are joined to the sections' intervals. Boundaries fall on
whole characters, so places in bytes and in characters give the same sections.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rangeforge.llm.common import documents_of, text_slices

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: White space too long for the split pattern, which steps back through it.
LONG_SPACE = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{50000,}}")


@lru_cache(maxsize=2)
def _encoding(ranks_text: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_text.splitlines())}
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        lengths[rank] = len(token)
    words, spaces = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}) for name, pattern in (("sections", SPLIT_PATTERN), ("spaces", r"\s+")))
    return lambda text: encode_text(text, words.encode_ordinary, spaces.encode_ordinary), lengths


def encode_text(text: str, words: Callable[[str], list[int]], spaces: Callable[[str], list[int]]) -> list[int]:
    """Token ids of a text, as ``words`` gives them, but with very long white space encoded apart.

    The split pattern takes white space as one piece, but for its last character if a
    word follows; the cuts are made there, so the ids are the same.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        ids += words(text[at : run.start()]) + spaces(text[run.start() : end])
        at = end
    return ids + words(text[at:])


def count_by_section(docs: DataFrame, ranks_file: str, separator: str = "\n", crossing: str = "first", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every section of every document.

    Sections end after each ``separator``, which belongs to the section before it; the
    last section may be empty, and an empty or null text is one empty section. A
    token that crosses a boundary counts for the section of its ``first`` or ``last``
    byte, as ``crossing`` says, so a document's counts add up to its tokens.
    ``ranks_file`` is a byte-level vocabulary in tiktoken's format. Returns
    ``doc_id``, ``section`` (from 0), ``n_bytes`` and ``n_tokens``.
    """
    if crossing not in ("first", "last"):
        raise ValueError("crossing is 'first' or 'last'")
    with open(ranks_file, "rb") as f:
        ranks_text = f.read()
    mark = separator.encode()

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, lengths = _encoding(ranks_text)
        for ids, texts in text_slices(batches):
            parts = [_sections(text, encode, lengths, mark, crossing) for text in texts]
            sizes = [len(n) for n, _ in parts]
            yield pa.record_batch(
                [
                    pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes))),
                    pa.array(np.concatenate([np.arange(n) for n in sizes]), pa.int32()),
                    pa.array(np.concatenate([n for n, _ in parts]), pa.int64()),
                    pa.array(np.concatenate([n for _, n in parts]), pa.int64()),
                ],
                names=["doc_id", "section", "n_bytes", "n_tokens"],
            )

    return documents_of(docs, id_col, text_col).mapInArrow(counts, "doc_id long, section int, n_bytes long, n_tokens long")


def _sections(text: bytes, encode: Callable[[str], list[int]], lengths: np.ndarray, mark: bytes, crossing: str) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.fromiter((len(part) + len(mark) for part in text.split(mark)), np.int64)
    sizes[-1] -= len(mark)
    widths = lengths[np.array(encode(text.decode()), np.int64)]
    ends = np.cumsum(widths)
    place = ends - widths if crossing == "first" else ends - 1
    bounds = np.searchsorted(place, np.cumsum(sizes)[:-1])
    return sizes, np.diff(np.concatenate([[0], bounds, [len(place)]]))
