"""Spelling variants, token counts and periodic runs against plain Python, on texts that are made up here."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from lowflow.llm import periodic_runs, token_counts

COLUMNS = "doc_id long, text string, word string, n int, runs int"  # the last three clash with names in the operators


def _one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_overlap_is_widened_where_no_token_is_common():
    assert token_counts.common_token(np.array([0, 2, 4, 6]), np.array([3, 5, 6]), 0) is None
    assert token_counts.common_token(np.array([0, 2, 4, 6]), np.array([1, 2, 4, 5]), 0) == (1, 1)
    assert token_counts.common_token(np.array([0, 2, 4, 6]), np.array([1, 2, 4, 5]), 2) is None


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by trying each period at each place."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        i = 0
        while i + period < len(words):
            if words[i] == words[i + period]:
                start = i
                while i + period < len(words) and words[i] == words[i + period]:
                    i += 1
                length = i - start + period
                inner = any(a <= start and start + length <= a + n and period % q == 0 for a, n, q in found)
                if length >= max(24, 3 * period) and not inner:
                    found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_a_long_text_is_read_in_parts(monkeypatch):
    monkeypatch.setattr(periodic_runs, "CHUNK", 50)
    words = [*"abcdefgh", *("one", "two", "three") * 40, "x" * 400, "end"]
    chunk = next(periodic_runs.chunks(pa.array([" ".join(words)])))
    runs, text = periodic_runs.collapse(chunk)
    assert runs.to_pylist() == [[{"start": 8, "length": 120, "period": 3}]]
    assert text.to_pylist() == [" ".join([*words[:11], *words[-2:]])]
