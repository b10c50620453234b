import os
import random
from array import array

import pytest
import tiktoken

from demandflow.llm.byte_bpe import SPLIT_PATTERN, coder_for, decode, encode


@pytest.fixture(scope="module")
def ranks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=coder_for(ranks).ranks, special_tokens={})


@pytest.mark.parametrize("letters", ["ab", "aAbB c'", "etaoin shrdlu", "é😀 \n\t  x1ß  ", "0123456789 ", "<|endoftext|>= "])
def test_ids_equal_those_of_plain_merges(ranks, library, letters):
    rng, coder = random.Random(3), coder_for(ranks)
    for _ in range(1500):
        text = "".join(rng.choice(letters) for _ in range(rng.randrange(60)))
        assert coder.encode(text) == array("I", library.encode_ordinary(text)).tobytes(), text


def test_long_pieces(ranks, library):
    for text in ("ab" * 20_000, "x" * 50_000 + " " * 999 + "y"):
        assert coder_for(ranks).encode(text) == array("I", library.encode_ordinary(text)).tobytes()


def test_round_trip_keeps_rows_and_clashing_columns(ranks, frame):
    texts = [None, "", " ", "one two  three\n", "é😀" * 4000, "one two  three\n"]
    docs = frame([*enumerate(texts), (None, "no id"), (0, None)]).withColumnRenamed("lang", "ids")
    rows = decode(encode(docs, ranks), ranks).collect()
    assert len(rows) == 8
    assert all(r.decoded == (r.text or "").encode() for r in rows)
    assert encode(docs.limit(0), ranks).count() == 0
