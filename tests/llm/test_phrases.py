"""Phrases against a plain count of every n-gram."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.llm import phrases as ph


def plain_phrases(rows):
    """The definition, with dictionaries."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        covered = Counter()
        for p, a in often.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    covered[p[i : i + k]] = max(covered[p[i : i + k]], a)
        found = []
        for p, a in often.items():
            score, _, left, right = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            if 100 * covered[p] < 80 * a:
                found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:2000])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, odd blanks and marks, a text of over a megabyte, nulls and repeated rows."""
    rng = random.Random(3)
    words = ["the", "of", "Über", "New", "york", "x-1", " a", "|", "tea"] + [f"w{i}" for i in range(60)]
    idioms = ["in spite of", "New York City hall", "as well as", "\tkick the  bucket"]
    make = lambda n: "".join(rng.choice(idioms if rng.random() < 0.15 else words) + rng.choice([" "] * 8 + ["\t", ". ", "\n", "\x0b", "; "]) for _ in range(n))
    out = [(rng.choice(["en", "de", None, "und", ""]), make(rng.randint(0, 300))) for _ in range(150)]
    return out + [("en", make(250_000)), ("de", None), (None, ""), ("fr", "one text"), out[0], out[0]]


@pytest.mark.parametrize("sent", [1_000_000, 0])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, sent):
    monkeypatch.setattr(ph, "SENT_WORDS", sent)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, id int, word string")
    assert sorted(map(tuple, ph.mine_phrases(docs).collect())) == plain_phrases(rows)


def test_no_documents_no_phrases(spark):
    assert ph.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_permutation_is_undone():
    rng = np.random.default_rng(1)
    high, low = rng.integers(0, 2**64, (2, 1000), dtype=np.uint64)
    assert (ph.permuted(ph.permuted(high, low), low, back=True) == high).all()


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9 * 10**15
    counts = spark.createDataFrame([([1, 2], big), ([1], big + 1), ([2], 2 * big)], "phrase array<int>, f long")
    row = ph.scored_phrases(counts.filter("size(phrase) = 2"), counts).first()
    assert row.score == 2000000 * big // (3 * big + 1)
