"""Very long runs of white space, digits and numbers. All texts are made up for the tests."""

from __future__ import annotations

import base64
import re
import time

import numpy as np
import pytest

from rangeforge.llm import personal_data as PD
from rangeforge.llm import section_tokens as ST


@pytest.fixture(scope="module")
def ranks():
    """A made-up vocabulary: all bytes, and some merges of white space and letters."""
    tokens = [bytes([b]) for b in range(256)] + [b"  ", b"    ", b"\n\n", b" a", b"ab", b" ab"]
    return b"\n".join(base64.b64encode(t) + b" " + str(i).encode() for i, t in enumerate(tokens))


@pytest.mark.parametrize("text", ["ab{}ab", "{}ab ab", "ab ab{}", "a{}b{}", "{}"])
@pytest.mark.parametrize("space", [" ", "\n", " \n", "\n　 "])
def test_cutting_long_space_keeps_the_tokens(ranks, monkeypatch, text, space):
    monkeypatch.setattr(ST, "LONG_SPACE", re.compile(ST.LONG_SPACE.pattern.replace("50000", "5")))
    encode, _ = ST._encoding(ranks)
    text = text.replace("{}", space * 6)
    import tiktoken

    whole = tiktoken.Encoding("whole", pat_str=ST.SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in map(bytes.split, ranks.splitlines())}, special_tokens={})
    assert encode(text) == whole.encode_ordinary(text)


@pytest.mark.parametrize("space", [" ", "\n"])
def test_a_million_spaces(ranks, space):
    encode, lengths = ST._encoding(ranks)
    text = "ab" + space * 1_000_000 + "ab"
    assert lengths[np.array(encode(text))].sum() == len(text)


def test_a_million_digits_take_linear_time():
    start = time.process_time()
    assert PD.pattern_spans("1" * 1_000_000 + " 10.0.0.1 1.2.3.4.5.6.7.8") == [("ip", 1_000_001, 1_000_009), ("ip", 1_000_010, 1_000_017), ("ip", 1_000_018, 1_000_025)]
    assert time.process_time() - start < 10


def test_long_and_short_runs_are_decoded_as_if_alone():
    model = PD.train(steps=20)
    runs = [["call", "555-0100", "now"], ["12"] * 300, ["a@b"], ["call", "10.0.0.1", "or", "4111"]]
    for together, run in zip(model.decode(runs), runs, strict=True):
        assert together.tolist() == model.decode([run])[0].tolist()
    assert model.decode([]) == []
