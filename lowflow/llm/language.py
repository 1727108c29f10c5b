"""Tell the languages of documents, also of those that mix several.

Each language is a table of letter trigram frequencies.  A document is a
mixture: every word belongs to one language, and expectation-maximisation
estimates the languages' proportions from the likelihood of the words.  How
many languages a document has is decided by penalised likelihood.

Null texts and texts without a letter get ``und``. An empty table gives an
empty result. Repeated rows are predicted alike, and count as often as they
occur in training. Columns that are not named are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowflow.llm.bytetext import Chunk, chunks, words
from lowflow.llm.shipping import ship_package

SLOTS = 1 << 16
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[*range(33, 65), *range(91, 97), *range(123, 127)]] = 32  # signs and digits say nothing


def _slots(chunk: Chunk) -> np.ndarray:
    """Table slot of the three bytes that end at each byte; white space stands before each text."""
    byte = _LOWER[chunk.data]
    one, two = np.full(len(byte), 32, np.uint32), np.full(len(byte), 32, np.uint32)
    one[1:], two[2:] = byte[:-1], byte[:-2]
    starts = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    one[starts] = two[starts] = 32
    two[np.minimum(starts + 1, len(byte) - 1)] = 32
    return ((byte | one << np.uint32(8) | two << np.uint32(16)) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def train(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages named in ``docs`` (text, lang), sorted, and log-frequencies: a row for each, a column for each slot.

    Counts are summed by Spark; one table of 65,536 numbers for each language reaches the driver.
    """
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            for chunk in chunks(batch.column(0)):
                slot, own = _slots(chunk), langs[chunk.first : chunk.first + chunk.n]
                size = np.diff(chunk.offsets)
                for lang in set(own):
                    total[lang] = total.get(lang, 0) + np.bincount(slot[np.repeat(own == lang, size)], minlength=SLOTS)
        for lang, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen.astype(np.int32)), pa.array(counts[seen])], names=["lang", "slot", "count"])

    named = docs.filter("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
    found = named.mapInArrow(count, "lang string, slot int, count long").groupBy("lang", "slot").agg(F.sum("count").alias("count")).toArrow()
    langs = sorted(set(found["lang"].to_pylist()))
    table = np.full((len(langs), SLOTS), 0.5)
    if langs:
        row = np.searchsorted(np.array(langs), np.array(found["lang"].to_pylist()))
        table[row, found["slot"].to_numpy()] += found["count"].to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(likelihood: np.ndarray, of: np.ndarray, steps: int = 12, penalty: float = 2.0) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of the languages in each text, and which of them it has.

    ``likelihood``: a row for each word, scaled to a largest value of 1; text i has rows of[i]:of[i + 1],
    one at least. Languages join in order of their proportion, as many of them as make the log-likelihood
    largest after ``penalty`` times the logarithm of the number of words is taken off for each.
    """
    n, starts = np.diff(of), of[:-1]
    share = np.full((len(n), likelihood.shape[1]), 1 / likelihood.shape[1])
    for _ in range(steps):
        parts = np.repeat(share, n, axis=0) * likelihood
        parts /= parts.sum(axis=1, keepdims=True)
        share = np.add.reduceat(parts, starts, axis=0) / n[:, None]
    order = np.argsort(-share, axis=1, kind="stable")
    ranked = np.take_along_axis(share, order, axis=1)
    best = np.full(len(n), -np.inf)
    size = np.ones(len(n), int)
    text, row = np.repeat(np.arange(len(n)), n), np.arange(len(likelihood))
    mixed = np.zeros(len(likelihood))
    for k in range(1, share.shape[1] + 1):
        mixed += ranked[text, k - 1] * likelihood[row, order[text, k - 1]]
        fit = np.log(np.maximum(mixed / ranked[:, :k].sum(axis=1)[text], 1e-30))
        score = np.add.reduceat(fit, starts) - penalty * (k - 1) * np.log(n + 1)
        size[score > best + 1e-9] = k
        best = np.maximum(best, score)
    member = np.zeros(share.shape, bool)
    np.put_along_axis(member, order, np.arange(share.shape[1]) < size[:, None], axis=1)
    share = np.where(member, share, 0)
    return share / share.sum(axis=1, keepdims=True), member


def predict(docs: DataFrame, langs: list[str], table: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (doc_id alone if not given) and after them lang_pred, the main language; score, its proportion; languages, all that the text has."""
    keep = ["doc_id"] if keep is None else keep
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast((langs, table))  # 256 KB for each language
    letter = re.compile(r"[^\W\d_]")

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = sent.value
        for batch in batches:
            for chunk in chunks(batch.column(batch.num_columns - 1)):
                found, slot = words(chunk), _slots(chunk)
                logs = np.empty((len(found.starts), len(names)), np.float32)
                for i in range(len(names)):
                    total = np.concatenate([[0], np.cumsum(table[i][slot], dtype=np.float64)])
                    logs[:, i] = total[found.ends] - total[found.starts]
                has_letter = np.zeros(chunk.n, bool)
                ascii_letter = np.concatenate([[0], np.cumsum((chunk.data | 32) - np.uint8(97) < 26)])
                has_letter[np.diff(ascii_letter[chunk.offsets]) > 0] = True
                data = chunk.data.tobytes()
                for i in np.flatnonzero(~has_letter & (np.diff(chunk.offsets) > 0)):
                    has_letter[i] = letter.search(data[chunk.offsets[i] : chunk.offsets[i + 1]].decode("utf-8", "replace")) is not None
                told = np.flatnonzero(has_letter & (np.diff(found.of) > 0)) if names else np.zeros(0, int)
                pred, score, sets = [UNKNOWN] * chunk.n, np.zeros(chunk.n), [[] for _ in range(chunk.n)]
                if len(told):
                    count = np.diff(found.of)[told]
                    of = np.concatenate([[0], np.cumsum(count)])
                    own = logs[np.repeat(np.isin(np.arange(chunk.n), told), np.diff(found.of))]
                    share, member = mixtures(np.exp(np.maximum(own - own.max(axis=1, keepdims=True), -30)), of)
                    main = share.argmax(axis=1)
                    score[told] = share[np.arange(len(told)), main]
                    for i, m, has in zip(told.tolist(), main.tolist(), member):
                        pred[i], sets[i] = names[m], [names[k] for k in np.flatnonzero(has)]
                told_columns = [pa.array(pred, pa.string()), pa.array(score), pa.array(sets, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays([*(batch.column(i).slice(chunk.first, chunk.n) for i in range(len(keep))), *told_columns], names=result.names)

    result = T.StructType([*(T.StructField(f"c{i}", docs.schema[c].dataType) for i, c in enumerate(keep)), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("languages", T.ArrayType(T.StringType()))])
    return docs.select(*(F.col(c).alias(f"c{i}") for i, c in enumerate(keep)), "text").mapInArrow(tell, result).toDF(*keep, "lang_pred", "score", "languages")


def keep_known(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, lang and others) without the documents that show no language."""
    table = train(docs.filter(~held_out()))
    kept = predict(docs, *table, keep=docs.columns)
    renamed = kept.toDF(*(f"c{i}" for i in range(len(kept.columns))))
    n = len(docs.columns)
    return renamed.filter(F.col(f"c{n}") != UNKNOWN).select(*(F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)))


def held_out(folds: int = 5):
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0


def identify(docs: DataFrame) -> DataFrame:
    """Train on the labelled documents of ``docs`` (doc_id, text, lang) that are not held out; predict all."""
    return predict(docs, *train(docs.filter(~held_out()))).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
