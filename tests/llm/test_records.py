"""Record files: round trips, reads in any order, and damage; all texts are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from dugout.llm import records

SPECIAL = [(20, "one<|endoftext|>two <|startoftext|> three", "a"), (21, "naïve ÉTÉ 你好 12,5%\t<|end", "a")]


def vocabulary() -> str:
    return f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


@pytest.mark.parametrize("ids", [[], [0, 65535], [1, 65536, 2 ** 32 - 1]])
def test_ids_of_any_size(ids):
    data = np.array(ids, "<u4").tobytes()
    assert records.unpack(memoryview(records.pack(None, data))) == (False, 0, data)


@pytest.mark.parametrize("at", [0, 9, 15, -1])
def test_every_damaged_byte_is_noticed(at):
    record = bytearray(records.pack(5, b"abcdefgh"))
    assert records.unpack(memoryview(bytes(record))) == (True, 5, b"abcdefgh")
    record[at] ^= 1
    with pytest.raises(records.DamagedRecord):
        records.unpack(memoryview(bytes(record)))
