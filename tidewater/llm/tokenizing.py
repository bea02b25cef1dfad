"""Worker-side tokenizing with public tokenizer files: remembered chunks and single-token words.

The tokenizers are loaded once per Python worker. Both classes below keep what
they have already tokenized in a table of bounded size, because words repeat
far more often than they are new.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import pairwise

import numpy as np

REMEMBERED = 800_000  # entries a worker keeps before it starts again

# Scripts and punctuation whose letter, digit and blank classes no Unicode version disputes.
SETTLED = re.compile("[\u0000-՗‐-⁤₠-₿　-〩ぁ-ゖ一-龥가-힣]*")
LATIN_WORD_WITH_STOP = re.compile("[A-Za-zÀ-ÖØ-öø-ɏ]+[.,]")
# How byte-level BPE tokenizers cut text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, one per worker, on the task's own core only."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _is_plain_byte_level(tokenizer) -> bool:
    """Whether text is cut by ``PRE_TOKENS`` and nothing else changes it."""
    import json

    rules = json.loads(tokenizer.to_str())
    cut = rules["pre_tokenizer"] or {}
    return (
        rules["normalizer"] is None
        and rules["post_processor"] is None
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut.get("add_prefix_space")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in rules["added_tokens"])
    )


class ChunkEncoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    Such tokenizers always cut before a single space that stands between two
    other characters, so the ids of a text are those of its space-separated
    chunks, one after another. The library encodes each new chunk once, those of a
    text together: a chunk begins at each token with a space. Texts with two
    blanks in a row, or with a blank at an end, go to the library whole.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.chunked = _is_plain_byte_level(self.tokenizer)
        self.known: dict[str, bytes] = {}
        if self.chunked:
            vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
            self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
            self.begins[[i for token, i in vocabulary.items() if token[0] == "Ġ"]] = True  # how byte-level vocabularies write a space
            self.stops = {stop: self._library(stop).tobytes() for stop in ".,"}

    def _library(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _learn(self, first: str, chunks: set[str]) -> bytes:
        """Remembers the ids of ``chunks``, and gives those of ``first``, which no space precedes."""
        stopped = {c for c in chunks if LATIN_WORD_WITH_STOP.fullmatch(c)}
        fresh = list((chunks - stopped) | {c[:-1] for c in stopped if c[:-1] not in self.known})
        ids = self._library(" ".join([first, *fresh]))
        raw, cuts = ids.tobytes(), [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)]
        self.known.update(zip(fresh, [raw[a:b] for a, b in pairwise(cuts)], strict=True))
        for c in stopped:
            self.known[c] = self.known[c[:-1]] + self.stops[c[-1]]
        return raw[:cuts[0]]

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if not text:
            return b""
        if not self.chunked:
            return self._library(text).tobytes()
        first, *rest = text.split(" ")
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = set(rest).difference(self.known)
        # A chunk with a blank at an end is never remembered, so every text that has one is noticed here.
        if any(not c or c[0].isspace() or c[-1].isspace() for c in (first, *new)):
            return self._library(text).tobytes()
        return self._learn(first, new) + b"".join(map(self.known.__getitem__, rest))


class TokenCounter:
    """Number of tokens of whole texts, by a table of the words that are one token.

    Every vocabulary string is encoded on its own once; those that give exactly
    one token are the shortcut. Any other pre-token is merged by the library the
    first time it is seen, and its count is remembered.
    """

    def __init__(self, path: str):
        import regex

        self.tokenizer = load_tokenizer(path)
        self.plain = _is_plain_byte_level(self.tokenizer)
        self.cut = regex.compile(PRE_TOKENS).findall
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.single = self.prove_single_tokens() if self.plain else {}
        self.counts = dict(self.single)

    def prove_single_tokens(self) -> dict[str, int]:
        """Vocabulary strings that, encoded alone, give exactly one token."""
        ids = sorted(self.tokenizer.get_vocab(with_added_tokens=False).values())
        words = [w for w in self.tokenizer.decode_batch([[i] for i in ids]) if w and "�" not in w]
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return {w: 1 for w, e in zip(words, found, strict=True) if len(e.ids) == 1}

    def _pieces(self, text: str) -> list[str]:
        if SETTLED.fullmatch(text):
            return self.cut(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if not text:
            return 0
        if not self.plain:
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            pieces = self._pieces(part)
            new = list({p for p in pieces if p not in self.counts})
            if new:
                if len(self.counts) > REMEMBERED:
                    self.counts = dict(self.single)
                    new = list({p for p in pieces if p not in self.counts})
                merged = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
                self.counts.update((w, len(e.ids)) for w, e in zip(new, merged, strict=True))
            total += sum(map(self.counts.__getitem__, pieces))
        return total


@lru_cache(maxsize=4)
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for ``path``; what it remembers outlives a task."""
    return ChunkEncoder(path)


@lru_cache(maxsize=4)
def token_counter(path: str) -> TokenCounter:
    """The worker's counter for ``path``; what it remembers outlives a task."""
    return TokenCounter(path)
