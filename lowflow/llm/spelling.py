"""Group spelling variants: words that differ by one letter, and the form that most texts use.

Words stand in a trie by how often each group of letters occurs in them, one
group a level.  One inserted letter is a surplus of one in one group, one deleted
letter a deficit of one, and a replaced letter both.  So a depth-first search
from a word may spend one surplus and one deficit on its way down, and reaches
every word at one edit, with others of like letters; the words at its leaves are
then compared letter by letter.

The counts of the first few letter groups cut the trie into subtrees.  Each word
lives in one and visits those within its budget.  Large subtrees are cut into
blocks, and so are their visitors, so that a task holds a bounded number of
words, however large the vocabulary is.

A word is a run of letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z in lower case.
Null and empty texts have none, and an empty table gives an empty result.
Repeated rows count as often as they occur. Among equally frequent near words
the first in code-point order wins. Only the column text is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowflow.llm.bytetext import CASELESS, Chunk, Words, chunks, hashes
from lowflow.llm.shipping import ship_package
from lowflow.llm.storage import stored

#: A letter's group is its code modulo this, which puts letters with accents in few groups.
GROUPS = 32
#: Groups of the letters e, a and n, whose counts name a subtree, and the levels of the trie.
HEAD = (5, 1, 14)
LEVELS = [*HEAD, *(g for g in range(GROUPS) if g not in HEAD)]
#: Words of a subtree, and visitors, that one task holds at most, up to chance.
BLOCK, VISITORS = 40_000, 200_000
#: Rows that the search keeps of one level, and distinct words that a counting task holds.
FRONTIER, HELD = 1 << 20, 1 << 20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True  # 0xC3 begins the letters from U+00C0 to U+00FF


def letter_runs(chunk: Chunk) -> Words:
    """Longest runs of letters."""
    n = len(chunk.data)
    inside = _LETTER[chunk.data]
    inside[1:] |= chunk.data[:-1] == 0xC3
    edge = np.zeros(n + 1, bool)
    edge[chunk.offsets] = True
    starts, ends = inside.copy(), inside.copy()
    if n:
        starts[1:] &= ~inside[:-1] | edge[1:n]
        ends[:-1] &= ~inside[1:] | edge[1:n]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, chunk.offsets))


def _cut_out(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The stretches of ``data``, which do not overlap and are in order, as strings."""
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[np.cumsum(marks[:-1], dtype=np.int8) > 0]))


def count_words(docs: DataFrame, least_letters: int = 5) -> DataFrame:
    """word and n, its occurrences in all texts, of words with enough letters."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        merged = lambda: pa.concat_tables(found).group_by("word", use_threads=False).aggregate([("n", "sum")]).select(["word", "n_sum"]).rename_columns(["word", "n"])
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                runs = letter_runs(chunk)
                letters = np.concatenate([[0], np.cumsum(chunk.data & 0xC0 != 0x80)])
                long = letters[runs.ends] - letters[runs.starts] >= least_letters
                starts, ends = runs.starts[long], runs.ends[long]
                _, first, n = np.unique(hashes(chunk, starts, ends, CASELESS), return_index=True, return_counts=True)
                order = np.argsort(first)
                data = np.where((chunk.data >= 65) & (chunk.data <= 90), chunk.data + 32, chunk.data).astype(np.uint8)
                found.append(pa.table({"word": _cut_out(data, starts[first[order]], ends[first[order]]), "n": n[order]}))
                held += len(n)
                if held > HELD:
                    found = [merged()]
                    held = len(found[0])
                    if held > HELD // 2:
                        yield from found.pop().to_batches()
                        held = 0
        if found:
            yield from merged().to_batches()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Lexicon(NamedTuple):
    """Words by their letters: ``letters[starts[i]:starts[i] + length[i]]`` is word i; ``counts`` has its letter groups by level."""

    letters: np.ndarray
    starts: np.ndarray
    length: np.ndarray
    counts: np.ndarray


def lexicon(words: pa.Array) -> Lexicon:
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    kept = data != 0xC3
    at = np.concatenate([[0], np.cumsum(kept)])[offsets - offsets[0]]
    letters = data[kept]
    letters = np.where(letters >= 0x80, letters + 0x40, letters).astype(np.uint8)
    length = np.diff(at)
    place = np.repeat(np.arange(len(words)) * GROUPS, length) + letters % GROUPS
    counts = np.bincount(place, minlength=len(words) * GROUPS).reshape(-1, GROUPS)[:, LEVELS]
    return Lexicon(letters, at[:-1], length, counts.astype(np.int32))


class Trie(NamedTuple):
    """Words in the order of their counts. At each level: the nodes' parents and counts as one number, and their first children."""

    order: np.ndarray
    edges: list[np.ndarray]
    children: list[np.ndarray]


_STEP = 1 << 32


def trie(counts: np.ndarray) -> Trie:
    order = np.lexsort(counts.T[::-1])
    rows = counts[order]
    fresh = np.zeros(len(rows), bool)
    fresh[:1] = True
    parent = np.zeros(len(rows), np.int64)
    edges, children = [], []
    firsts = np.zeros(1, np.int64)
    for level in range(GROUPS):
        fresh[1:] |= rows[1:, level] != rows[:-1, level]
        at = np.flatnonzero(fresh)
        edges.append(parent[at] * _STEP + rows[at, level])
        children.append(np.append(np.searchsorted(at, firsts), len(at)))
        parent, firsts = np.cumsum(fresh) - 1, at
    children.append(np.append(firsts, len(rows)))  # below the last level lie the words
    return Trie(order, edges, children)


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges first to last: the number of the range, and each value in it."""
    size = last - first
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(len(which)) + np.repeat(first - np.cumsum(size) + size, size)


def like_words(own: Trie, other: Trie) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of words, one of each trie, whose letter counts differ by one surplus and one deficit at most.

    Both tries are searched together, so words with a common start share its way.
    """
    nothing = np.zeros(1, np.int64)
    stack = [(0, nothing, nothing, np.zeros(1, np.int8))]
    while stack:
        level, a, b, spent = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:], spent[half:]), (level, a[:half], b[:half], spent[:half])]
        elif level == GROUPS:
            below = other.children[GROUPS]
            which, x = _spread(own.children[GROUPS][a], own.children[GROUPS][a + 1])
            b = b[which]
            size = np.cumsum(below[b + 1] - below[b])
            for part in np.split(np.arange(len(b)), np.searchsorted(size, np.arange(FRONTIER, size[-1], FRONTIER))):
                which, y = _spread(below[b[part]], below[b[part] + 1])
                yield own.order[x[part][which]], other.order[y]
        else:
            which, child = _spread(own.children[level][a], own.children[level][a + 1])
            b, spent, count = b[which], spent[which], own.edges[level][child] % _STEP
            found = []
            for more, bit in ((0, 0), (1, 1), (-1, 2)):  # a surplus sets bit 1, a deficit bit 2
                able = np.flatnonzero((spent & bit == 0) & (count + more >= 0))
                wanted = b[able] * _STEP + count[able] + more
                at = np.minimum(np.searchsorted(other.edges[level], wanted), len(other.edges[level]) - 1)
                met = other.edges[level][at] == wanted
                found.append((child[able[met]], at[met], spent[able[met]] | np.int8(bit)))
            a, b, spent = (np.concatenate(x) for x in zip(*found))
            if len(a):
                stack.append((level + 1, a, b, spent))


def one_edit(own: Lexicon, other: Lexicon, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Which pairs of words differ by exactly one inserted, deleted or replaced letter."""
    shorter, longer = np.minimum(own.length[x], other.length[y]), np.maximum(own.length[x], other.length[y])

    def agree(a: np.ndarray, b: np.ndarray, step: int, most: np.ndarray) -> np.ndarray:
        """Letters that agree from places a and b on, ``most`` at most."""
        result, alive, k = np.zeros(len(a), np.int64), np.flatnonzero(most > 0), 0
        while len(alive):
            alive = alive[own.letters[a[alive] + step * k] == other.letters[b[alive] + step * k]]
            k += 1
            result[alive] = k
            alive = alive[most[alive] > k]
        return result

    near = np.flatnonzero(longer - shorter <= 1)
    x, y, shorter, longer = x[near], y[near], shorter[near], longer[near]
    front = agree(own.starts[x], other.starts[y], 1, shorter)
    back = agree(own.starts[x] + own.length[x] - 1, other.starts[y] + other.length[y] - 1, -1, shorter - front)
    return near[(front < longer) & (front + back >= longer - 1)]


def _near_in_block(block: pa.Table) -> pa.Table:
    """For each visitor with near words among the residents: word, n_near and the most frequent one with its n."""
    block = block.combine_chunks()
    home = block["home"].to_numpy()
    column = lambda name, rows: block[name].filter(pa.array(rows)).combine_chunks()
    words, guests, n = column("word", home), column("word", ~home), column("n", home).to_numpy()
    none = pa.table({"word": pa.array([], pa.string()), "n_near": pa.array([], pa.int64()), "form": pa.array([], pa.string()), "form_n": pa.array([], pa.int64())})
    if not len(words) or not len(guests):
        return none
    by_name = pc.sort_indices(words).to_numpy()
    order = np.argsort(-n[by_name], kind="stable")
    words, n = words.take(pa.array(by_name[order])), n[by_name[order]]  # the best form comes first
    own, other = lexicon(guests), lexicon(words)
    count, best = np.zeros(len(guests), np.int64), np.full(len(guests), len(words))
    for x, y in like_words(trie(own.counts), trie(other.counts)):
        good = one_edit(own, other, x, y)
        count += np.bincount(x[good], minlength=len(count))
        np.minimum.at(best, x[good], y[good])
    met = np.flatnonzero(count)
    return pa.table({"word": guests.take(pa.array(met)), "n_near": count[met], "form": words.take(pa.array(best[met])), "form_n": n[best[met]]})


def _counts() -> list[Column]:
    """How often each of the ``HEAD`` groups occurs in ``word``, as columns count_0 and so on."""
    letters = ["".join(chr(start + group) for start in (0x60, 0xC0, 0xE0)) for group in HEAD]
    return [(F.length("word") - F.length(F.translate("word", x, ""))).alias(f"count_{i}") for i, x in enumerate(letters)]


def _head(changes: tuple[int, ...] = (0,) * len(HEAD)) -> Column:
    """Name of the subtree of a word with its ``_counts``, or of the one with other counts; null if a count is below zero."""
    counts = [F.col(f"count_{i}") + change for i, change in enumerate(changes)]
    return F.when(F.least(*counts) >= 0, F.concat_ws(" ", *(c.cast("string") for c in counts)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near, form and form_n of every word of ``vocabulary`` (word, n) with near words; form is the most frequent of these."""
    vocabulary = stored(vocabulary.select("word", "n", *_counts()), "letter-counts")
    budget = [c for c in product((-1, 0, 1), repeat=len(HEAD)) if c.count(1) <= 1 and c.count(-1) <= 1]
    visits = F.explode(F.array_compact(F.array(*map(_head, budget)))).alias("subtree")
    residents = vocabulary.groupBy(_head().alias("subtree")).agg(F.count("*").alias("residents"))
    visitors = vocabulary.select(visits).groupBy("subtree").agg(F.count("*").alias("visitors"))
    parts = lambda count, most: F.ceil(F.col(count) / most).cast("int")
    sizes = residents.join(visitors, "subtree").select("subtree", parts("residents", BLOCK).alias("rows"), parts("visitors", VISITORS).alias("columns"))

    def dealt(words: DataFrame, own: str, others: str, home: bool) -> DataFrame:
        """Each word to one row (or column) of its subtree's blocks, in all columns (or rows)."""
        return words.join(sizes, "subtree").select("subtree", F.pmod(F.xxhash64("word"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(others), "word", "n", F.lit(home).alias("home"))

    homes = dealt(vocabulary.withColumn("subtree", _head()), "rows", "columns", True)
    guests = dealt(vocabulary.select("word", "n", visits), "columns", "rows", False)
    blocks = homes.unionByName(guests).groupBy("subtree", "rows", "columns")
    found = blocks.applyInArrow(_near_in_block, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def group_spellings(docs: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word of ``docs`` (text) with the form it is a variant of.

    Columns: word; n, its occurrences; n_near, other frequent words at one edit; form, the most frequent of
    these if it occurs ``ratio`` times as often or more, and form_n; root, the last form after form after form.
    """
    vocabulary = stored(count_words(docs, least_letters).filter(F.col("n") >= least_count), "vocabulary")
    found = vocabulary.join(near_words(vocabulary), "word", "left")
    varies = F.col("form_n") >= ratio * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(varies, F.col("form")).alias("form"), F.when(varies, F.col("form_n")).alias("form_n"))
    found = stored(found.withColumn("root", F.coalesce("form", "word")), "spellings")
    while True:  # each round doubles the forms that a word has followed
        further = found.filter("form IS NOT NULL").select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = found.join(further, "root", "left")
        if step.filter("further IS NOT NULL").isEmpty():
            return found
        found = stored(step.withColumn("root", F.coalesce("further", "root")).select(found.columns), "spellings")
