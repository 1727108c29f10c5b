"""Reject documents whose text a language model finds too predictable or too surprising.

The model is a modified Kneser-Ney model of word pairs over the most frequent
``VOCABULARY`` words; all other words share one place in it and are spelt by a
modified Kneser-Ney model of characters.  The pairs of all texts are counted
whole.  Their number grows with the corpus, so no task ever holds them all:

- texts are read in blocks, and each block asks once for each of its distinct
  pairs, as a sorted array of 32-bit pair hashes (free of collisions) cut by range;
- each range is summed by one task, which answers every block in the same order;
- the block's texts, as word numbers, meet these answers and are scored.

What is known of single words and of character n-grams has a fixed largest size
and is sent to every task.

A text is judged by what other texts say: the count of each pair is taken
without the text's own pairs and those of copies of the passage around it, so
neither copies nor near copies make a text predictable.  Passages are told by
five-word windows, about one in ``ANCHOR`` chosen by its hash.  Each language has
its own lower and upper limit of the perplexity, taken from all its documents.

Null and empty texts have no words and are rejected by the word count. A null
language is a language of its own. Repeated rows are judged alike, and so are
texts that score the same; a score on a limit is kept. An empty table gives an
empty result; columns other than doc_id, text and lang are not looked at. The
table is read several times and must give its rows in the same order each time,
as a stored one does; otherwise the job fails. One text is handled whole, in about
60 times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowflow.llm.bytetext import CASELESS, SPACE, Chunk, Words, chunks, hashes, mixed, words
from lowflow.llm.shipping import ship_package
from lowflow.llm.storage import stored

ORDER = 4
#: Half the width of a language's band: so many times the distance between its quartiles, and more for short texts.
SPREAD, SHORT = 4.0, 6.0
SALTS = 256
#: Words that the pair model tells apart, the most frequent ones; with OTHER and BEGIN they fill 16 bits.
VOCABULARY = (1 << 16) - 2
OTHER, BEGIN = 0, (1 << 16) - 1
#: One five-word window in so many tells how often its passage occurs.
ANCHOR = 32
#: Bytes of text in a block, and words of text whose pairs one task sums.
BLOCK, PART = 3 << 22, 1 << 22
#: Spreads pairs evenly over all 32-bit numbers, and back.
_SPREAD = 0x9E3779B1
_BACK = pow(_SPREAD, -1, 1 << 32)
_TEXT = np.uint64(1 << 63)
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes"]


def _symbols() -> np.ndarray:
    """Symbol of each byte value; 0 stands before a text begins."""
    table = np.full(256, 57, np.uint32)  # other ASCII signs
    table[97:123] = np.arange(1, 27)
    table[65:91] = np.arange(27, 53)
    table[48:58] = 53
    table[[32, 9]] = 54
    table[[10, 13]] = 55
    table[[44, 46]] = 56
    table[128:192] = 58 + np.arange(64) % 5  # following bytes of other scripts
    table[192:] = 63
    return table


_SYMBOLS = _symbols()
_SIGNS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])


class Model(NamedTuple):
    """For each order from 1 up: sorted n-gram hashes and probabilities, context hashes and back-off weights."""

    grams: list[np.ndarray]
    shares: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]


def grams(chunk: Chunk) -> np.ndarray:
    """Hash of the n-gram that ends at each byte."""
    symbol = _SYMBOLS[chunk.data]
    result = symbol.copy()
    place = np.arange(len(symbol)) - np.repeat(chunk.offsets[:-1], np.diff(chunk.offsets))
    for k in range(1, ORDER):
        result[k:] |= np.where(place[k:] >= k, symbol[:-k], 0).astype(np.uint32) << np.uint32(6 * k)
    return result


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each n-gram occurs in all texts: gram, count."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(64**ORDER, np.int64)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                np.add.at(total, grams(chunk), 1)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], names=["gram", "count"])

    return docs.select("text").mapInArrow(count, "gram int, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes off counts of 0, 1, 2 and more, from the numbers of n-grams seen one to four times."""
    n1, n2, n3, n4 = (max(float(n), 1.0) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])


def fit(gram: np.ndarray, count: np.ndarray) -> Model:
    """Modified Kneser-Ney estimates from the counts of the highest order.

    Lower orders count in how many contexts an n-gram occurs. Three discounts, for counts of one, two
    and more, come from the numbers of n-grams seen one to four times.
    """
    order = np.argsort(gram)
    gram, count = gram[order].astype(np.int64), count[order].astype(np.float64)
    model = Model([], [], [], [])
    for level in range(ORDER, 0, -1):
        off = np.minimum(discounts(*((count == k).sum() for k in (1, 2, 3, 4)))[np.minimum(count, 3).astype(int)], count)
        context, first, which = np.unique(gram >> 6, return_index=True, return_inverse=True)
        total = np.add.reduceat(count, first) if len(gram) else count
        model.grams.insert(0, gram)
        model.shares.insert(0, (count - off) / total[which])
        model.contexts.insert(0, context)
        model.weights.insert(0, np.add.reduceat(off, first) / total if len(gram) else count)
        gram, count = np.unique(gram & (1 << 6 * (level - 1)) - 1, return_counts=True)
        count = count.astype(np.float64)
    return model


def surprise(model: Model) -> np.ndarray:
    """Bits of every possible n-gram's last symbol after the others, looked up by the hash."""
    below = np.full(64, 1 / 64, np.float32)
    for level in range(ORDER):
        weight = np.ones(64**level, np.float32)
        weight[model.contexts[level]] = model.weights[level]
        table = (weight.reshape(-1, len(below) // 64, 1) * below.reshape(1, -1, 64)).ravel()
        table[model.grams[level]] += model.shares[level].astype(np.float32)
        below = table
    np.maximum(below, 1e-12, out=below)  # in place, as each worker holds this table
    np.log2(below, out=below)
    return np.negative(below, out=below)


def _repeated(keys: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether its text has it twice or more, and whether it has it earlier."""
    order = np.lexsort((keys, text))
    k, t = keys[order], text[order]
    same = (k[1:] == k[:-1]) & (t[1:] == t[:-1])
    later = np.concatenate([[False], same]) if len(k) else np.zeros(0, bool)
    any_ = later.copy()
    any_[:-1] |= same
    repeated, earlier = np.zeros(len(k), bool), np.zeros(len(k), bool)
    repeated[order], earlier[order] = any_, later
    return repeated, earlier


def text_measures(chunk: Chunk) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    sums = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[chunk.offsets])
    found = words(chunk)
    count = np.diff(found.of)
    text = np.repeat(np.arange(chunk.n), count)
    own = hashes(chunk, found.starts, found.ends)
    window = np.zeros(max(len(own) - 4, 0), np.uint64)
    for k in range(5):
        window = mixed(window + own[k : k + len(window)])
    inside = np.arange(len(window)) + 5 <= np.repeat(found.of[1:], count)[: len(window)]
    at = np.flatnonzero(inside)
    twice = at[_repeated(window[at], text[at])[0]]
    cover = np.zeros(len(own) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + 5, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])

    # Lines end at a line feed or with the text; those without a word do not count.
    n = len(chunk.data)
    feeds = np.flatnonzero(chunk.data == 10)
    starts = np.concatenate([chunk.offsets[:-1], feeds + 1])
    ends = np.concatenate([feeds, chunk.offsets[1:]])
    starts, ends = np.sort(starts), np.sort(ends)
    wordy = np.searchsorted(found.starts, starts) < np.searchsorted(found.starts, ends)
    starts, ends = starts[wordy], ends[wordy]
    line_text = np.searchsorted(chunk.offsets, starts, "right") - 1
    earlier = _repeated(hashes(chunk, starts, ends), line_text)[1] if n else np.zeros(0, bool)
    return {
        "n_words": count,
        "word_chars": sums(~SPACE[chunk.data] & (chunk.data & 0xC0 != 0x80)),
        "n_symbols": sums(_SIGNS[chunk.data]),
        "n_dup_lines": np.bincount(line_text[earlier], minlength=chunk.n),
        "n_repeat_words": np.diff(covered[found.of]),
    }


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Bytes that begin a word without white space: each character of scripts that write none, and what follows it."""
    after = np.append(data[1:], 0)[: len(data)]
    lead = data & 0xC0 != 0x80
    wide = (data >= 0xE3) | (data == 0xE0) & (after >= 0xB8) | (data == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F))
    leads = np.flatnonzero(lead)
    cut = lead & wide
    cut[leads[1:]] |= cut[leads[:-1]]
    return cut


def _found(chunk: Chunk) -> tuple[Words, np.ndarray]:
    """The words of a chunk and a 40-bit hash of each."""
    found = words(chunk, _unspaced(chunk.data) if (chunk.data >= 0xE0).any() else None)
    return found, hashes(chunk, found.starts, found.ends, CASELESS) >> np.uint64(24)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word (its hash), count."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in blocks(batches, 0):
            word, n = np.unique(np.concatenate([_found(chunk)[1] for _, chunk in block]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.astype(np.int64)), pa.array(n)], names=["word", "count"])

    return docs.select("text").mapInArrow(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def blocks(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[int, list[tuple[pa.RecordBatch, Chunk]]]]:
    """Runs of rows with about ``BLOCK`` bytes of text, under a number that only the reading order decides."""
    number = TaskContext.get().partitionId() << 32
    block, held = [], 0
    for batch in batches:
        for chunk in chunks(batch.column(column)):
            block.append((batch.slice(chunk.first, chunk.n), chunk))
            held += len(chunk.data)
            if held >= BLOCK:
                yield number, block
                number, block, held = number + 1, [], 0
    if block:
        yield number, block


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all lowest bytes first; small numbers cost little."""
    planes = np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def numbered(word: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Place of each word in the sorted vocabulary, from 1; OTHER if it has none."""
    if not len(vocabulary):
        return np.zeros(len(word), np.uint32)
    at = np.minimum(np.searchsorted(vocabulary, word), len(vocabulary) - 1)
    return np.where(vocabulary[at] == word, at + 1, OTHER).astype(np.uint32)


def word_pairs(word: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Each word with the one before it; texts of ``n_words`` words follow each other in ``word``."""
    before = np.concatenate([[BEGIN], word[:-1]])[: len(word)].astype(np.uint32)
    before[(np.cumsum(n_words) - n_words)[n_words > 0]] = BEGIN
    return before << np.uint32(16) | word.astype(np.uint32)


def anchors(word: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the five-word windows that stand for their passages."""
    window = np.zeros(max(len(word) - 4, 0), np.uint64)
    for k in range(5):
        window = mixed(window + word[k : k + len(window)])
    inside = np.arange(len(window)) + 5 <= np.repeat(np.cumsum(n_words), n_words)[: len(window)]
    at = np.flatnonzero(inside & (window % np.uint64(ANCHOR) == 0))
    return at, mixed(window[at])


def passage_copies(text: np.ndarray, copies: np.ndarray, at: np.ndarray, found: np.ndarray) -> np.ndarray:
    """How often the corpus has the passage around each word.

    ``text``: the word's text; ``copies``: how often each text occurs; ``found``: how often the window at each of ``at`` does.
    """
    result = copies[text]
    if len(at):
        after = np.searchsorted(at, np.arange(len(text)), "right")
        for near in (np.maximum(after - 1, 0), np.minimum(after, len(at) - 1)):
            result = np.where(text[at[near]] == text, np.maximum(result, found[near]), result)
    return result


def asked(pairs: np.ndarray, texts: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
    """What a block asks for: distinct keys of pairs and of texts or passages by part, their parts and counts.

    Last comes the place among them of each pair and then of each text or passage.
    """
    keys = np.concatenate([(pairs * np.uint32(_SPREAD)).astype(np.uint64), texts | _TEXT])
    keys, which, count = np.unique(keys, return_inverse=True, return_counts=True)
    high = np.where(keys & _TEXT, keys >> np.uint64(31), keys) & np.uint64(0xFFFFFFFF)
    part = (high * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place = np.empty(len(keys), np.int64)
    place[order] = np.arange(len(keys))
    return keys[order], part[order], count[order], place[which]


def add_up(group: pa.Table) -> pa.Table:
    """Answer every block with the corpus's counts of the keys it asked for, in its order.

    One more row, of block -1, says for each word how many pairs that it begins were seen once, twice, three times,
    four times and more often, how often it begins a pair, and how many pairs it ends.
    """
    keys = [np.cumsum(unpacked(x)) for x in group["keys"].to_pylist()]
    known, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, np.concatenate([unpacked(x) for x in group["counts"].to_pylist()])).astype(np.int64)
    answers = np.split(total[which], np.cumsum([len(x) for x in keys])[:-1])
    pair = known < _TEXT
    seen, pairs = total[pair], known[pair].astype(np.uint32) * np.uint32(_BACK)
    first, second = (pairs >> np.uint32(16)).astype(np.int64), (pairs & np.uint32(0xFFFF)).astype(np.int64)
    sums = [np.bincount(first * 5 + np.minimum(seen, 5) - 1, minlength=5 << 16).reshape(-1, 5).T.ravel()]
    sums += [np.bincount(first, seen, 1 << 16), np.bincount(second, minlength=1 << 16)]
    part = group["part"][0].as_py()
    return pa.table({"block": [*group["block"].to_pylist(), -1], "part": pa.array([part] * (len(keys) + 1), pa.int32()), "counts": [*map(packed, answers), packed(np.concatenate(sums))]})


class WordModel(NamedTuple):
    """By word number: how often it begins a pair, its back-off weight, and its own probability after back-off."""

    begins: np.ndarray
    weight: np.ndarray
    alone: np.ndarray
    discounts: np.ndarray


def fit_words(sums: np.ndarray) -> WordModel:
    """Modified Kneser-Ney estimates from the sums of ``add_up`` over all parts, one row for each."""
    *seen, begins, ends = sums.astype(np.float64)
    off = discounts(*(x.sum() for x in seen[:4]))
    weight = (off[1] * seen[0] + off[2] * seen[1] + off[3] * (seen[2] + seen[3] + seen[4])) / np.maximum(begins, 1)
    lower = discounts(*((ends == k).sum() for k in (1, 2, 3, 4)))[np.minimum(ends, 3).astype(int)]
    known, total = max(float((ends > 0).sum()), 1.0), max(float(ends.sum()), 1.0)
    return WordModel(begins, weight, (ends - lower + lower.sum() / known * (ends > 0)) / total, off)


def pair_bits(model: WordModel, pairs: np.ndarray, text: np.ndarray, total: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Surprise of each pair's second word after the first.

    ``text``: the pair's text; ``total``: the pair's count in the corpus; ``copies``: how often the corpus has the passage around it.
    """
    others = np.zeros(len(pairs))
    several = np.flatnonzero(total > copies)
    _, which = np.unique(text[several].astype(np.uint64) << np.uint64(32) | pairs[several], return_inverse=True)
    others[several] = np.maximum(total[several] - np.bincount(which, copies[several])[which], 0)
    first, second = pairs >> np.uint32(16), pairs & np.uint32(0xFFFF)
    known = (others - model.discounts[np.minimum(others, 3).astype(int)]) / model.begins[first]
    return -np.log2(np.maximum(known, 0) + model.weight[first] * model.alone[second])


@contextmanager
def _same_splits(spark: SparkSession) -> Iterator[None]:
    """Cut files alike in every read, also if the cluster loses or gains executors in between."""
    name = "spark.sql.files.minPartitionNum"
    before = spark.conf.get(name, None)
    if before is None:
        spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def score(docs: DataFrame) -> DataFrame:
    """doc_id, lang, the text measures, n_bytes and bits, the mean surprise of a byte, of every document."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "lang", "text")
    spelling = count_grams(docs).toArrow()  # at most 64 ** ORDER rows
    gram, count = spelling["gram"].to_numpy(), spelling["count"].to_numpy()
    frequent = count_words(docs).filter("count > 1").orderBy(F.desc("count"), "word").limit(VOCABULARY).toArrow()
    vocabulary = spark.sparkContext.broadcast(np.sort(frequent["word"].to_numpy().astype(np.uint64)))
    parts = 1 + int(count.sum()) // (6 * PART)  # no result depends on it
    keys = lambda chunk: hashes(chunk, chunk.offsets[:-1], chunk.offsets[1:])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in blocks(batches, 2):
            found = [_found(chunk) for _, chunk in block]
            word, n_words = np.concatenate([x for _, x in found]), np.concatenate([np.diff(x.of) for x, _ in found])
            pairs = word_pairs(numbered(word, vocabulary.value), n_words)
            key, part, n, _ = asked(pairs, np.concatenate([*(keys(chunk) for _, chunk in block), anchors(word, n_words)[1]]), parts)
            cuts = np.flatnonzero(np.diff(part, prepend=-1))
            pieces = [slice(i, j) for i, j in zip(cuts, [*cuts[1:], len(key)])]
            arrays = [pa.array([number] * len(cuts), pa.int64()), pa.array(part[cuts].astype(np.int32))]
            arrays += [pa.array([packed(np.diff(key[x], prepend=np.uint64(0))) for x in pieces], pa.binary()), pa.array([packed(n[x]) for x in pieces], pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["block", "part", "keys", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((7, 1 << 16), np.int64)
        for batch in batches:
            for x in batch.column(0).to_pylist():
                sums += unpacked(x).astype(np.int64).reshape(7, -1)
        seen = np.flatnonzero(sums.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(x[seen]) for x in sums)], names=["word", *(f"s{i}" for i in range(7))])

    requests = docs.mapInArrow(ask, "block long, part int, keys binary, counts binary")
    answers = stored(requests.groupBy("part").applyInArrow(add_up, "block long, part int, counts binary"), "pair-counts")
    names = [f"s{i}" for i in range(7)]
    merged = answers.filter("block < 0").select("counts").mapInArrow(merge, "word long, " + ", ".join(f"{x} long" for x in names))
    by_word = merged.groupBy("word").agg(*(F.sum(x).alias(x) for x in names)).toArrow()  # at most 2 ** 16 rows
    sums = np.zeros((7, 1 << 16))
    sums[:, by_word["word"].to_numpy()] = [by_word[x].to_numpy() for x in names]
    sent = spark.sparkContext.broadcast((fit(gram, count), fit_words(sums)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = surprise(sent.value[0])
        for number, block in blocks(batches, 2):
            word, raw, columns = [], [], []
            for _, chunk in block:
                found, own = _found(chunk)
                raw.append(own)
                own = numbered(own, vocabulary.value)
                total = np.concatenate([[0], np.cumsum(table[grams(chunk)], dtype=np.float64)])
                spelt = np.concatenate([[0], np.cumsum(np.where(own == OTHER, total[found.ends] - total[found.starts], 0))])
                size = np.concatenate([[0], np.cumsum(found.ends - found.starts + 1)])
                word.append(own)
                measures = text_measures(chunk) | {"n_bytes": np.diff(chunk.offsets)}
                columns.append([*measures.values(), np.diff(found.of), np.diff(size[found.of]), keys(chunk).view(np.int64), np.diff(spelt[found.of])])
            lists = [pa.concat_arrays([rows.column(i) for rows, _ in block]) for i in (0, 1)]
            lists += [pa.array(np.concatenate(x)) for x in zip(*columns)]
            at, window = anchors(np.concatenate(raw), lists[-4].to_numpy())
            whole = [packed(np.concatenate(word)), packed(np.diff(at, prepend=0)), window.tobytes()]
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *(pa.array([x], pa.binary()) for x in whole), *map(one, lists)], names=["block", "words", "at", "windows", *columns_of_text])

    def meet(texts: pa.Table, counts: pa.Table) -> pa.Table:
        if len(texts) != 1:
            raise ValueError("the documents were read in another order the second time; store them first")
        column = {x: texts[x].combine_chunks().flatten() for x in columns_of_text}
        n_words, own_keys = column["found"].to_numpy(), column["key"].to_numpy().view(np.uint64)
        text = np.repeat(np.arange(len(n_words)), n_words)
        pairs = word_pairs(unpacked(texts["words"][0].as_py()), n_words)
        at, windows = np.cumsum(unpacked(texts["at"][0].as_py())).astype(np.int64), np.frombuffer(texts["windows"][0].as_py(), np.uint64)
        key, _, _, place = asked(pairs, np.concatenate([own_keys, windows]), parts)
        answer = np.concatenate([unpacked(x) for x in counts.sort_by("part")["counts"].to_pylist()] or [np.zeros(0)]).astype(np.float64)
        if len(answer) != len(key):
            raise ValueError("the documents were read in another order the second time; store them first")
        total, whole, found = np.split(answer[place], [len(pairs), len(pairs) + len(own_keys)])
        bits = pair_bits(sent.value[1], pairs, text, total, passage_copies(text, whole, at, found))
        with np.errstate(invalid="ignore"):
            mean = (np.bincount(text, bits, len(n_words)) + column["spelt"].to_numpy()) / column["size"].to_numpy()
        return pa.table({x: column[x] for x in ["doc_id", "lang", *_MEASURES]} | {"bits": pa.array(mean, mask=n_words == 0)})

    columns_of_text = ["doc_id", "lang", *_MEASURES, "found", "size", "key", "spelt"]
    fields = [docs.schema["doc_id"], docs.schema["lang"], *(T.StructField(x, T.LongType()) for x in columns_of_text[2:-1]), T.StructField("spelt", T.DoubleType())]
    row = T.StructType([T.StructField("block", T.LongType()), *(T.StructField(x, T.BinaryType()) for x in ("words", "at", "windows")), *(T.StructField(x.name, T.ArrayType(x.dataType)) for x in fields)])
    result = T.StructType([*fields[: 2 + len(_MEASURES)], T.StructField("bits", T.DoubleType())])
    return docs.mapInArrow(read, row).groupBy("block").cogroup(answers.filter("block >= 0").groupBy("block")).applyInArrow(meet, result)


def judge(measured: DataFrame, spread: float = SPREAD, short: float = SHORT) -> DataFrame:
    """Add base_failed, the language's limits (low, high) and kept to the rows of ``measure``.

    base_failed: under ten words, or over a fifth of the words in repeated five-word windows. The limits
    are the median surprise of the language's other documents and ``spread`` quartile distances to
    either side; a text of n bytes gets ``short`` / sqrt(n) bits more, as its mean varies more.
    """
    measured = measured.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    quartile = F.percentile_approx("bits", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 10_000)
    bands = measured.filter(~F.col("base_failed")).groupBy(F.coalesce("lang", F.lit("")).alias("band")).agg(quartile.alias("q"))
    # Most documents may share one language, so its limits are repeated and its documents dealt over the copies.
    bands = bands.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = measured.withColumn("band", F.coalesce("lang", F.lit(""))).withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
    joined = salted.join(bands, ["band", "salt"], "left")
    q = lambda i: F.get("q", F.lit(i))
    room = spread * (q(2) - q(0)) + short / F.sqrt(F.greatest(F.col("n_bytes"), F.lit(1)))
    joined = joined.withColumn("low", q(1) - room).withColumn("high", q(1) + room)
    kept = ~F.col("base_failed") & F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(False))
    return joined.withColumn("kept", kept).drop("band", "salt", "q")


def filter_by_perplexity(docs: DataFrame) -> DataFrame:
    """Judge every document of ``docs`` (doc_id, text, lang) by a model of the same documents."""
    with _same_splits(docs.sparkSession):
        return judge(stored(score(docs), "perplexity"))
