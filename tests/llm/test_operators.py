"""Each operator against a plain version of its definition, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import jobs
from tidewater.llm.decontamination import MASKS, OVERLAP_WORDS, SIMILARITY, find_overlaps, remove_contaminated
from tidewater.llm.line_dedup import drop_repeated_lines, repeated_lines
from tidewater.llm.mixing import capped_targets, mix_documents
from tidewater.llm.near_duplicates import BAND_ROWS, BANDS, HASHES, MARGIN, near_duplicate_components
from tidewater.llm.personal_data import find_personal_data, sanitise
from tidewater.llm.quality import apply_quality_rules
from tidewater.llm.repeated_passages import remove_repeated_passages
from tidewater.llm.token_counts import count_tokens, default_tokenizer
from tidewater.llm.token_store import from_planes, read_token_store, to_planes, write_token_store
from tidewater.llm.toxicity import fit_sentence_model, score_toxicity
from tidewater.session import scratch_path

SCHEMA = "doc_id long, text string, source string, row long, words string"
BLANK = re.compile("[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 6))) + rng.choice(["", "", "", ".", ",", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, shared passages, a long text, nulls, repeated rows."""
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(30)] + [prose(rng, 6000), None, "", " \n\t ", "two words", "two words"]
    for base in texts[:6]:
        words = base.split(" ")
        for _ in range(4):
            edited = list(words)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = "changed"
            texts.append(" ".join(edited))
    texts += [texts[7] + "\n" + texts[30][500:900], texts[30][450:800] + " end", "ha " * 200]
    out = [(i, t, [None, "a", "b"][i % 3], 7, "other") for i, t in enumerate(texts)]
    return out + [out[3], out[3], (None, "no id but some text", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_counts_and_store(spark, docs, rows, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    ordered = sorted(((r[0] is not None, r[0] or 0, r[1] or "") for r in rows))
    start, expected = 0, Counter()
    for known, doc_id, text in ordered:
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        expected[(doc_id if known else None, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))] += 1
        start += len(ids)
    path = scratch_path(spark, "test-store")
    write_token_store(docs, path, default_tokenizer(), 2, block_ids=1000)
    assert Counter(map(tuple, read_token_store(spark, path).collect())) == expected
    counts = Counter((r.doc_id, r.n_tokens + 1) for r in count_tokens(docs, default_tokenizer()).collect())
    assert counts == Counter((i, n) for i, _, n, _ in expected.elements())
    ids = np.array([0, 50256, 7, 2**31], np.uint32)
    assert from_planes(to_planes(ids), 4).tolist() == ids.tolist()
    write_token_store(empty, path + "-empty", default_tokenizer(), 2)
    assert read_token_store(spark, path + "-empty").count() == 0


def test_mix_meets_targets_and_repeats(docs, rows, empty):
    found = mix_documents(docs, block_words=50).collect()
    assert Counter((r.doc_id, r["size"]) for r in found) == Counter((r[0], len(BLANK.findall(r[1] or ""))) for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
        assert own[0].source_size == sum(r["size"] for r in own)
    assert all(0 <= r.taken <= 2 * r["size"] for r in found)
    assert sorted(map(str, found)) == sorted(map(str, mix_documents(docs, block_words=50).collect()))
    assert mix_documents(empty).count() == 0
    assert capped_targets({"a": 10, "b": 1000}, {"a": 3.0, "b": 1.0}, 1500, 2) == {"a": 20.0, "b": 1480.0}


def test_mix_gives_a_tiny_source_its_target(spark):
    rows = [(i, "word " * 200, f"large{i % 5}") for i in range(100)] + [(100 + i, "one two three", f"tiny{i}") for i in range(6)]
    found = mix_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=lambda s: dict.fromkeys(s, 1.0), block_words=50).collect()
    assert {r.source: r.taken for r in found if r.source.startswith("tiny")} == {f"tiny{i}": 6 for i in range(6)}
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1


def test_quality_measures(docs, rows, empty):
    def measure(text):
        words = BLANK.findall(text or "")
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if BLANK.search(x)]
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered), failed

    found = apply_quality_rules(docs)
    assert found.columns[:5] == docs.columns
    assert Counter((r.doc_id, r.q_words, r.q_word_chars, r.q_dup_lines, r.q_repeat_words, r.q_failed) for r in found.collect()) == Counter(
        (r[0], *measure(r[1])) for r in rows)
    assert apply_quality_rules(empty).count() == 0


def test_near_duplicates_equal_all_pairs(docs, rows, empty):
    sets = []
    for r in rows:
        words = (r[1] or "").lower().split()
        sets.append(frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset())
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            group = [group[a] if g == group[b] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group, strict=True))
    found = near_duplicate_components(docs, words=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert near_duplicate_components(empty).count() == 0


@pytest.mark.parametrize("limit", [0.8, 0.85])
def test_links_at_the_limit_are_rarely_missed(limit):
    p = limit + (1 - limit) / 4
    short = sum(math.comb(HASHES, x) * p**x * (1 - p) ** (HASHES - x) for x in range(HASHES + 1) if (x / HASHES - 0.25) / 0.75 < limit - MARGIN)
    assert short + (1 - limit**BAND_ROWS) ** BANDS < 1e-6


def test_repeated_passages_equal_every_string(spark, docs, rows, empty):
    # Made-up near copies that differ in one letter only, each time by another pair of similar bytes.
    rng = random.Random(5)
    near = []
    for i, (a, b) in enumerate(["пр", "ос", ("19", "0v")]):
        start, end = ("".join(rng.choices("абвгдежз ", k=90)) for _ in range(2))
        near += [(800 + 2 * i, start + a + end, None, 1, ""), (801 + 2 * i, start + b + end, None, 1, "")]
    rows, docs = rows + near, docs.unionByName(spark.createDataFrame(near, SCHEMA))
    data = [(r[0], (r[1] or "").encode()) for r in rows]
    seen = Counter(t[i : i + 200] for _, t in data for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in data:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if seen[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        expected[(doc_id, len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest())] += 1
    found = remove_repeated_passages(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found) == expected
    assert any(r.n_removed for r in found)
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_lines_equal_all_pairs(docs, rows, empty):
    lines = []
    for doc_id, text in sorted({(r[0], r[1]) for r in rows if r[0] is not None}, key=lambda r: r[0]):
        for at, line in enumerate((text or "").split("\n")):
            words = frozenset(re.findall(r"[^\W_]+", line.lower()))
            if words:
                lines.append((doc_id, at, words))
    expected = {(d, at) for i, (d, at, w) in enumerate(lines)
                if any(100 * len(w & x) >= 80 * len(w | x) for _, _, x in lines[:i])}
    known = docs.filter("doc_id is not null")
    assert {(r.doc_id, r["at"]) for r in repeated_lines(known).collect()} == expected
    assert drop_repeated_lines(docs).count() == len(rows)
    assert repeated_lines(empty).count() == 0


def test_benchmark_passages_with_replaced_words(spark, docs, rows, empty):
    rng = random.Random(9)
    words = [f"item{i}" for i in range(40)]
    replaced = [w if i % 7 else "other" for i, w in enumerate(words)]
    items = spark.createDataFrame([(1, " ".join(words)), (1, " ".join(words)), (2, None), (3, "short")], "item_id long, text string")
    planted = [(900, prose(rng, 30) + " " + " ".join(words).upper() + "! " + prose(rng, 9), None, 1, ""),
               (901, " ".join(replaced), None, 1, ""), (902, " ".join(words[:6]) + " " + prose(rng, 30), None, 1, "")]
    both = docs.unionByName(spark.createDataFrame(planted, SCHEMA))
    assert {(r.doc_id, r.item_id) for r in find_overlaps(both, items).collect()} == {(900, 1), (901, 1)}
    assert remove_contaminated(both, items).count() == len(rows) + 1
    assert remove_contaminated(empty, items).count() == 0
    assert find_overlaps(docs, items.limit(0)).count() == 0


def test_long_benchmark_item(spark):
    rng = random.Random(12)
    item = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(20_000)]
    texts = [" ".join(item), " ".join(item[9000:9015]), " ".join(item[9000:9008]), " ".join(reversed(item))]
    found = find_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.equal_words) for r in found.collect()} == {(0, 15), (1, 15)}


def test_masks_hit_every_accepted_passage():
    for n in range(1, OVERLAP_WORDS + 1):
        masks = [m for m, (low, high) in MASKS.items() if low <= n <= high]
        allowed = max(k for k in range(n) if n - k >= SIMILARITY * n)
        for replaced in itertools.combinations(range(n), allowed):
            assert any(all(c == "0" or i + j not in replaced for j, c in enumerate(m)) for m in masks for i in range(n - len(m) + 1))


def test_short_benchmark_items(spark):
    items = ["one", "two words", "now three words", "a b c d e", "p q r s t u v"]
    texts = ["x one x", "two words", "so now three words", "now three", "a b other d e", "a b other d other", "other q r s t u v", ""]
    found = find_overlaps(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2), (4, 3), (6, 4)}


def test_personal_data_and_disclosing_terms(spark, empty):
    # Names, addresses and numbers are made up for the test.
    text = "x 0001.2.3.4 a@b.c_d@e.ff 1.2.3.4.5.6.7.8 000256.1.1.1 card 4111 1111 1111 1111 +44 (20) 7946-0958 é"
    rows = [(1, text), (2, None), (3, "")] + [(10 + i, f"word{'abcdefgh'[i]} filler text\nwrite zorblax at jo@example.org now") for i in range(4)]
    rows += [(20 + i, "filler text at now write") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert spans[1] == [("email", "a@b.c"), ("email", "_d@e.ff"), ("ip", "0001.2.3.4"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
                        ("card", "4111 1111 1111 1111"), ("phone", "+44 (20) 7946-0958")]
    clean = {r.doc_id: r.sanitised for r in sanitise(docs).collect()}
    assert clean[2] == clean[3] == "" and clean[20] == "filler text at now write"
    assert clean[10].endswith("write [term] at [email] now")
    assert sanitise(empty).count() == 0


def test_personal_data_in_a_long_text(spark):
    # Addresses and numbers are made up for the test.
    text = " ".join(f"Näme{i % 97} mail a{i}@ex.org or call +49 30 {1_000_000 + i}, host 10.0.{i % 250}.{i % 300}" for i in range(16_000))
    assert len(text) > 1_000_000
    docs = spark.createDataFrame([(1, text), (2, "mail or call")], "doc_id long, text string")
    found = {r.doc_id: r for r in sanitise(docs).collect()}
    spans, clean = found[1].spans, text
    assert Counter(s.kind for s in spans if s.kind != "term") == {
        "email": 16_000, "phone": 16_000, "ip": sum(i % 300 <= 255 for i in range(16_000))}
    assert all(text[s.start : s.end] == s.value for s in spans)
    pieces, at = [], 0
    for s in sorted(spans, key=lambda s: s.start):
        pieces += [text[at : s.start], f"[{s.kind}]"]
        at = s.end
    assert found[1].sanitised == "".join(pieces) + text[at:]
    assert found[2].sanitised == "mail or call"


def test_terms_disclose_people_named_once(spark):
    # Names, addresses and numbers are made up for the test.
    rows = [(1, "Élodie Wu lives here\n\nand the\nnumber is +1 (555) 010-9999 here"), (2, "the number is here and lives")]
    rows += [(10 + i, "and the number is here, lives") for i in range(100)] + [(None, "Zed lives\nhere: zed@example.org")]
    clean = {r.doc_id: r.sanitised for r in sanitise(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[1] == "[term] [term] lives here\n\nand the\nnumber is [phone] here"
    assert clean[2] == rows[1][1]
    assert clean[None] == "[term] lives\nhere: [email]"


def test_sentence_model_finds_the_sentence(spark, docs, rows, empty):
    rng = random.Random(4)
    texts = [". ".join(prose(rng, 8).replace(".", "").replace("\n", "") for _ in range(5)) for _ in range(400)]
    labels = [i % 2 for i in range(400)]
    texts = [t + ". you zzbad thing" if y else t for t, y in zip(texts, labels, strict=True)]
    model = fit_sentence_model(texts[:300], labels[:300])
    scores = [model.score(t) for t in texts[300:]]
    assert np.mean([(s[0] >= 0.5) == bool(y) for s, y in zip(scores, labels[300:], strict=True)]) > 0.95
    found = model.score(texts[301])
    assert "zzbad" in texts[301][found[1] : found[2]]
    scored = score_toxicity(docs, model).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert score_toxicity(empty, model).count() == 0


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs the tables")
def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = jobs.toxicity_report(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in found]) > 0.95
