"""Corpus operators against plain Python on small texts that are made up here."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from lowflow.llm import cutting_stock, language, line_dedup, near_dedup, ngram_quality, packing, personal_data, piece_codec, sharding, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _texts(seed: int = 3) -> list[str | None]:
    """Invented prose with copies, near copies, shared lines, nulls, empty and long texts."""
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choices("abcdefgilmnoprstuv", k=pick.randint(2, 9))) for _ in range(300)]
    line = lambda n: " ".join(pick.choices(vocabulary, k=n)).capitalize() + "."
    shared = [line(60), line(20), line(25), line(30)]
    texts: list[str | None] = [None, "", " \n\t ", "one two", "one two", "é à ü", "123 !!!"]
    for _ in range(40):
        texts.append("\n".join(line(pick.randint(3, 40)) for _ in range(pick.randint(1, 8))))
    for _ in range(8):
        texts.append("\n".join([line(12), *shared, line(9)]))
    base = [pick.choice(vocabulary) for _ in range(150)]
    for _ in range(40):
        changed = [pick.choice(vocabulary) if pick.random() < 0.03 else w for w in base]
        texts.append(" ".join(changed))
    texts += texts[8:14] + [line(6000)]
    return texts


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(_texts()))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_patterns_hold_the_demand_with_little_waste():
    pick = np.random.default_rng(5)
    sizes, demand = np.unique(pick.integers(1, 100, 3000), return_counts=True)
    held, used = collections.Counter(), 0
    for times, pattern in cutting_stock.pack_histogram(sizes, demand, 100):
        assert sum(sizes[i] * n for i, n in pattern.items()) <= 100
        used += times
        for i, n in pattern.items():
            held[i] += times * n
    assert [held[i] for i in range(len(sizes))] == demand.tolist()
    assert used <= 1.03 * (sizes @ demand) / 100 + 1


def test_model_gives_probabilities():
    pick = np.random.default_rng(2)
    grams, counts = np.unique(pick.integers(0, 64**4, 5000) & 0x3F3F3F, return_counts=True)
    shares = 2.0 ** -ngram_quality.surprise(ngram_quality.fit(grams, counts)).astype(float)
    assert np.allclose(shares.reshape(-1, 64).sum(axis=1), 1, atol=1e-3)


def _prose(seed: int) -> list[str]:
    pick = random.Random(seed)
    known = ["".join(pick.choices("abcdefghi", k=4)) for _ in range(40)]
    follow = {w: pick.sample(known, 12) for w in known}
    texts = []
    for _ in range(60):
        text = [pick.choice(known)]
        while len(text) < pick.randint(20, 60):
            text.append(pick.choice(follow[text[-1]]))
        texts.append(" ".join(text))
    return texts


def _plain_perplexities(texts: list[str]) -> list[float]:
    """The word model in plain Python, for texts of which every word occurs twice or more."""
    pairs_of = lambda t: list(zip(["", *t.split()], t.split()))
    count = collections.Counter(p for t in texts for p in pairs_of(t))
    ends = collections.Counter(w for _, w in count)

    def steps(counts):
        n = [0, *(max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4))]
        y = n[1] / (n[1] + 2 * n[2])
        raw = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        return [0, *(min(max(d, 0.05), top) for d, top in zip(raw, (0.95, 1.9, 2.9)))]

    upper, lower = steps(count.values()), steps(ends.values())
    spare = sum(lower[min(c, 3)] for c in ends.values()) / len(ends)
    alone = {w: (c - lower[min(c, 3)] + spare) / sum(ends.values()) for w, c in ends.items()}
    begins, taken = collections.Counter(), collections.Counter()
    for (v, _), c in count.items():
        begins[v] += c
        taken[v] += upper[min(c, 3)]
    result = []
    for t in texts:
        own, bits = collections.Counter(pairs_of(t)), 0.0
        for v, w in pairs_of(t):
            others = count[v, w] - own[v, w] * texts.count(t)
            bits -= np.log2((others - upper[min(others, 3)] + taken[v] * alone[w]) / begins[v])
        result.append(bits / sum(len(w) + 1 for w in t.split()))
    return result


def test_pairs_are_summed_alike_in_any_number_of_parts():
    pick = np.random.default_rng(3)
    blocks = [(pick.integers(0, 3000, 5000).astype(np.uint32) * np.uint32(70_001), pick.integers(0, 1 << 62, 40).astype(np.uint64)) for _ in range(3)]
    expected = collections.Counter(np.concatenate([p for p, _ in blocks]).tolist())
    for parts in (1, 7):
        rows = []
        for number, (pairs, texts) in enumerate(blocks):
            key, part, count, _ = ngram_quality.asked(pairs, texts, parts)
            rows += [(number, p, np.diff(key[part == p], prepend=np.uint64(0)), count[part == p]) for p in np.unique(part).tolist()]
        answers, sums = collections.defaultdict(list), 0
        for p in range(parts):
            own = [r for r in rows if r[1] == p]
            table = pa.table({"block": [r[0] for r in own], "part": [p] * len(own), "keys": [ngram_quality.packed(r[2]) for r in own], "counts": [ngram_quality.packed(r[3]) for r in own]})
            for r in ngram_quality.add_up(table).to_pylist():
                found = ngram_quality.unpacked(r["counts"])
                if r["block"] < 0:
                    sums = sums + found.astype(np.int64)
                else:
                    answers[r["block"]].append(found)
        assert sums.reshape(7, -1)[5].sum() == 15_000 and sums.reshape(7, -1)[6].sum() == len(expected)
        for number, (pairs, texts) in enumerate(blocks):
            place = ngram_quality.asked(pairs, texts, parts)[3][: len(pairs)]
            assert np.concatenate(answers[number])[place].tolist() == [expected[p] for p in pairs.tolist()]


OPERATORS = {
    "packing": lambda d: packing.pack_documents(d, _tokenizer("word_bpe_49k.json")),
    "sharding": lambda d: sharding.shard(d, ["lang", "source", "size"]),
    "lines": line_dedup.delete_repeated_lines,
    "quality": ngram_quality.filter_by_perplexity,
    "pieces": lambda d: piece_codec.encode_documents(d, _tokenizer("piece_bpe_32k.model")),
    "near": near_dedup.near_duplicates,
    "language": language.identify,
    "fingerprints": lambda d: simhash.fingerprints(d, ["doc_id"]),
    "personal": personal_data.find_personal_data,
    "masking": personal_data.mask_personal_data,
    "known": language.keep_known,
}
