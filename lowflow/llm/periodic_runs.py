"""Find stretches of words that repeat with a period, such as stuck generators and pasted lists leave.

The dictionary of basic factors names every stretch of 8, 16, 32, ... words by a
hash.  Where the next occurrence of a stretch lies within twice its length, the
distance is proposed as a period.  That misses none: of a run of three periods or
more, some stretch of at least half a period occurs just once in each, so its next
occurrence is one period away; and no nearer one is, so no multiple of a period
is proposed.  Proposals are extended to both sides as far as words one period
apart are the same, which the same names tell, and those that lead to one run
count once.

Words are what lies between ASCII white space. Null and empty texts have no
words and no runs; an empty table gives an empty result. Repeated rows are
searched alike, each for itself. Of the columns only the id and the text are
looked at. A long text takes about twenty times its size in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowflow.llm.bytetext import CHUNK, SPACE, Chunk, Words, chunks, hashes, mixed, words
from lowflow.llm.shipping import ship_package

#: A run has so many words and periods at least. The shortest factor may not be longer than a third of the words.
LEAST_WORDS, LEAST_PERIODS, FACTOR = 24, 3, 8
_BASE = 0x9E3779B97F4A7C15
_RUN = T.StructType([T.StructField(x, T.LongType()) for x in ("start", "length", "period")])


class Runs(NamedTuple):
    """Runs in the order of their starts and then periods."""

    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def word_names(chunk: Chunk) -> tuple[Words, np.ndarray]:
    """Limits and hashes of the words; a long text is read in parts that end between words."""
    cuts = np.zeros(0, np.int64)
    if len(chunk.data) > 2 * CHUNK:
        gaps = np.flatnonzero(SPACE[chunk.data])
        cuts = np.unique(gaps[np.searchsorted(gaps, np.arange(CHUNK, gaps[-1], CHUNK))]) if len(gaps) else cuts
    limits = [0, *cuts.tolist(), len(chunk.data)]
    starts, ends, names = [], [], []
    for a, b in zip(limits, limits[1:]):
        part = Chunk(0, np.array([0, b - a]), chunk.data[a:b]) if len(cuts) else chunk
        found = words(part)
        starts.append(found.starts + a)
        ends.append(found.ends + a)
        names.append(hashes(part, found.starts, found.ends))
    starts = np.concatenate(starts)
    return Words(starts, np.concatenate(ends), np.searchsorted(starts, chunk.offsets)), np.concatenate(names)


class Factors:
    """Names of stretches of words."""

    def __init__(self, names: np.ndarray):
        one = np.ones(1, np.uint64)
        power = lambda base: np.cumprod(np.append(one, np.full(len(names), base, np.uint64)))
        self.total = np.append(one, names * power(_BASE)[:-1]).cumsum()
        self.inverse = power(pow(_BASE, -1, 1 << 64))

    def __call__(self, at: np.ndarray, length: int) -> np.ndarray:
        return mixed((self.total[at + length] - self.total[at]) * self.inverse[at])


def find_runs(names: np.ndarray) -> Runs:
    """All runs in a row of words given by their hashes."""
    n, factor = len(names), Factors(names)
    at, length, places, periods = np.arange(n - FACTOR + 1), FACTOR, [], []
    while len(at):
        name = factor(at, length)
        order = np.argsort(name, kind="stable")
        same = name[order[1:]] == name[order[:-1]]
        gap = at[order[1:]] - at[order[:-1]]
        proposed = same & (gap < 2 * length) & ((gap >= length) | (length == FACTOR))
        places.append(at[order[:-1][proposed]])
        periods.append(gap[proposed])
        again = np.zeros(len(at), bool)  # only what occurs again can be part of a longer stretch that does
        again[order[1:][same]] = again[order[:-1][same]] = True
        length *= 2
        at = at[again]
        at = at[at + length <= n]
    place, period = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (places, periods))
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    first = np.ones(len(place), bool)  # neighbouring proposals of a period lie in one run
    first[1:] = (period[1:] != period[:-1]) | (place[1:] != place[:-1] + 1)
    place, period = place[first], period[first]

    before, after = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    for step in (1 << k for k in reversed(range(n.bit_length()))):
        a = np.flatnonzero(place + period + after + step <= n)
        a = a[factor(place[a] + after[a], step) == factor(place[a] + period[a] + after[a], step)]
        after[a] += step
        b = np.flatnonzero(place - before - step >= 0)
        b = b[factor(place[b] - before[b] - step, step) == factor(place[b] + period[b] - before[b] - step, step)]
        before[b] += step
    found = np.unique(np.stack([place - before, period, before + period + after], 1), axis=0)
    start, period, length = found[(found[:, 2] >= LEAST_WORDS) & (found[:, 2] >= LEAST_PERIODS * found[:, 1])].T
    return Runs(start, length, period)


def _joined(chunk: Chunk, found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, with one space between them."""
    data = np.append(chunk.data, np.uint8(32))
    starts, ends = found.starts[kept], found.ends[kept]
    of = np.concatenate([[0], np.cumsum(kept)])[found.of]
    marks = np.zeros(len(data) + 1, np.int8)
    marks[starts] += 1
    marks[ends] -= 1
    inside = np.cumsum(marks[:-1], dtype=np.int8) > 0
    followed = np.ones(len(ends), bool)
    followed[of[1:][np.diff(of) > 0] - 1] = False  # the last word of a text
    inside[ends[followed]] = True
    data[ends[followed]] = 32
    offsets = np.concatenate([[0], np.cumsum(inside)])[chunk.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(chunk.n, pa.py_buffer(offsets), pa.py_buffer(data[inside]))


def collapse(chunk: Chunk) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without those that a run only repeats."""
    found, names = word_names(chunk)
    # After each text comes a word that occurs nowhere else, so no run goes beyond its text.
    limits = mixed(np.arange(chunk.n, dtype=np.uint64) + np.uint64(1 << 40))
    runs = find_runs(np.insert(names, found.of[1:], limits))
    text = np.searchsorted(found.of[1:] + np.arange(1, chunk.n + 1), runs.start, "right")
    place = runs.start - text
    repeats = np.zeros(len(names) + 1, np.int64)
    np.add.at(repeats, place + runs.period, 1)
    np.add.at(repeats, place + runs.length, -1)
    offsets = np.searchsorted(text, np.arange(chunk.n + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(place - found.of[text]), pa.array(runs.length), pa.array(runs.period)], ["start", "length", "period"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans), _joined(chunk, found, np.cumsum(repeats[:-1]) == 0)


def collapse_periodic_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every text of ``docs`` (doc_id, text).

    Columns: doc_id; runs, each with start (number of its first word), length and period in words, by start and
    then period; collapsed, the text's words with one space between, of each run only the first period.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                runs, text = collapse(chunk)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, chunk.n), runs, text], names=["doc_id", "runs", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())])
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """One line on each document of ``collapse_periodic_runs``.

    Columns: doc_id; n_runs; start, length, period and exponent_milli (thousandths of periods) of the run with most
    periods, the first of equals, or nulls; SHA-256 of all runs, as lines of start,length,period, and of the words left.
    """
    more = lambda best, r: best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"])
    best = F.reduce("runs", F.lit(None).cast(_RUN), lambda best, r: F.when(more(best, r), r).otherwise(best))
    line = lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
