"""SimHash groups against all pairs, and the promise of the Golay keys."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import pytest
import xxhash

from tidewater.llm import fingerprints as fp


def plain_fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]).encode(), 42) for i in range(len(words) - n + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits: set[int]) -> dict[int, int]:
    parent = {b: b for b in bits}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(bits, 2):
        if (a ^ b).bit_count() <= 2:
            parent[top(a)] = top(b)
    return {b: top(b) for b in bits}


def test_every_codeword_pattern_leads_to_a_codeword():
    table = fp.golay_errors()
    assert (fp._syndromes(table) == fp.np.arange(2048)[:, None]).all()
    assert len({tuple(r) for r in table}) == 2048


def signed(x: int) -> int:
    return x - 2**64 if x >> 63 else x


@pytest.mark.parametrize("paired", [48, 3, 1])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, paired):
    monkeypatch.setattr(fp, "PAIRED", paired)
    rng = random.Random(4)
    bits = set()
    for _ in range(40):
        base = rng.getrandbits(64)
        bits |= {base ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(0, 4))}) for _ in range(12)}
    centre = rng.getrandbits(64)  # a crowded neighbourhood
    bits |= {centre ^ 1 << i for i in range(64)} | {centre ^ 7 << i for i in range(60)}
    links = fp.close_pairs(spark.createDataFrame([(signed(b),) for b in bits], "bits long")).collect()
    assert all(((r.a ^ r.b) & 2**64 - 1).bit_count() <= 2 for r in links)
    found = {b: b for b in map(signed, bits)}
    for r in links * 8:  # spread the smallest value along the links
        found[r.a] = found[r.b] = min(found[r.a], found[r.b])
    groups = lambda of: Counter(frozenset(b for b in of if of[b] == c) for c in set(of.values()))
    assert groups(found) == groups({signed(b): signed(c) for b, c in plain_components(bits).items()})


def test_documents_equal_the_plain_version(spark):
    """Made-up texts: copies, near copies, one of over a megabyte, blanks, nulls and repeated ids."""
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdéXYZ", k=5)) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]
    texts += [t + " end" for t in texts[:20]] + texts[:5] + [None, "", " \n", "one", "ONE", " ".join(rng.choices(words, k=200_000))]
    rows = [(i + 3, t, "x", 5) for i, t in enumerate(texts)] + [(3, "another text", "x", 5), (None, texts[0], None, None), (None, "alone without id", None, None)]
    got = fp.fingerprint_components(spark.createDataFrame(rows, "doc_id long, text string, bits string, component long"))
    bits = [plain_fingerprint(r[1]) for r in rows]
    group = plain_components(set(bits))
    smallest = {c: min((r[0] for r, b in zip(rows, bits) if group[b] == c and r[0] is not None), default=None) for c in set(group.values())}
    assert Counter(map(tuple, got.collect())) == Counter((r[0], f"{b:016x}", smallest[group[b]]) for r, b in zip(rows, bits))
    assert fp.fingerprint_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
