"""Remembered chunks and single-token words give what the library gives."""

import os
import random

import numpy as np
import pytest

from tidewater.llm.tokenizing import ChunkEncoder, TokenCounter, load_tokenizer

PARTS = ["a", "The", "word", ",", ".", " ", "  ", "\n", "\t", "'s", "'ll", "é", "ñandú", "中文", "١٢", "42", "<|endoftext|>",
         " ", "　", "\x85", "\x1c", "​", "́", "😀", "՘", "꟎", "loser.", "-", "x,"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_and_counts_equal_the_library(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    encoder, counter, library = ChunkEncoder(path), TokenCounter(path), load_tokenizer(path)
    rng = random.Random(5)
    texts = [""] + ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(4000)]
    texts += [" ".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(4000)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)
        assert counter.count(text) == len(ids), repr(text)


def test_new_words_of_a_text_go_to_the_library_together():
    encoder, asked = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    library = encoder._library
    encoder._library = lambda text: asked.append(text) or library(text)
    encoder.encode("Some words, a stop. And others")
    assert len(asked) == 1
