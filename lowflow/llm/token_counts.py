"""Count the tokens of every document, huge ones included, exactly as the tokenizer library does.

A text of more than ``piece`` bytes is encoded in overlapping pieces, so memory
does not grow with its number of tokens.  Two pieces are joined at a token that
both have at the same place.  That gives the tokens of the whole text: byte-pair
encoding merges the best-scored neighbours first, so a row of tokens is the
encoding of its text if and only if each two neighbours are the encoding of
theirs, and any two neighbours of the joined row are neighbours in one of the
pieces.  Where the pieces share no token, the overlap is widened, at last to the
whole text.

Models to which this does not apply, such as unigram models or those with a
normaliser, encode whole texts.

Null and empty texts have no tokens. An empty table gives an empty result.
Repeated rows are counted alike, each for itself. Columns other than the id and
the text are not looked at.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowflow.llm.bytetext import chunks
from lowflow.llm.piece_codec import _NO_PREFIX, BPE, BYTE, CONTROL, MARK, NORMAL, UNKNOWN, parse_model, piece_bytes
from lowflow.llm.shipping import ship_package

#: Bytes of a text that are encoded at a time, and by how many two pieces overlap at first.
PIECE, OVERLAP = 1 << 15, 1 << 7
_counters: dict[tuple[int, int, int], TokenCounter] = {}


def common_token(old: np.ndarray, new: np.ndarray, first: int) -> tuple[int, int] | None:
    """Numbers, in either piece, of a token that both have; of the old one's from ``first`` on.

    ``old`` and ``new`` hold the limits of the pieces' tokens as places in the text.
    """
    _, i, j = np.intersect1d(old[first:], new, assume_unique=True, return_indices=True)
    both = np.flatnonzero((np.diff(i) == 1) & (np.diff(j) == 1))
    return (first + int(i[both[0]]), int(j[both[0]])) if len(both) else None


class TokenCounter:
    """Counts tokens by one model file."""

    def __init__(self, data: bytes, piece: int = PIECE, overlap: int = OVERLAP):
        from sentencepiece import SentencePieceProcessor

        model = parse_model(data)
        self.piece, self.overlap, self.prefix = piece, overlap, int(model.add_prefix)
        self.starting, self.inner = SentencePieceProcessor(model_proto=data), SentencePieceProcessor(model_proto=data + _NO_PREFIX)
        self.size = np.array([len(x) for x in piece_bytes(model)])
        kinds = {kind for _, _, kind in model.pieces}
        self.joins = model.kind == BPE and model.byte_fallback and not model.charsmap and not model.trim_spaces and kinds <= {NORMAL, UNKNOWN, CONTROL, BYTE}

    def limits(self, text: np.ndarray, start: int, end: int) -> np.ndarray:
        """Where the tokens of a part of the text begin, and where the last ends; the space before a text is at -1."""
        ids = (self.inner if start else self.starting).encode(text[start:end].tobytes().decode("utf-8", "replace"))
        return (start or -self.prefix) + np.concatenate([[0], np.cumsum(self.size[ids])])

    def huge(self, text: np.ndarray) -> int:
        """Tokens of one text, from overlapping pieces."""
        begins = lambda at: text[at] & 0xC0 != 0x80  # not within a character
        total, first, end = 0, 0, 0
        old = np.zeros(1, np.int64)
        while end < len(text):
            stop = min(end + self.piece, len(text))
            while stop < len(text) and not begins(stop):
                stop += 1
            overlap, found = self.overlap, None
            while found is None:
                # Pieces begin where the one before has a token, which most often is a token here as well.
                at = int(np.searchsorted(old, end - overlap))
                while at > first and not begins(old[at]):
                    at -= 1
                if at <= first or not end:  # the overlap has reached the last join: begin with the text again
                    total, found, new = 0, (first, 0), self.limits(text, 0, stop)
                    break
                new = self.limits(text, int(old[at]), stop)
                found = common_token(old, new, first)
                total += found[0] - first if found else 0
                overlap *= 4
            old, first, end = new, found[1], stop
        return total + len(old) - 1 - first

    def __call__(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of the first text, bytes and tokens of each, for some texts at a time."""
        for chunk in chunks(texts):
            size = np.diff(chunk.offsets)
            count = np.zeros(chunk.n, np.int64)
            huge = (size > self.piece) & self.joins
            for i in np.flatnonzero(huge):
                # The model reads its own sign for a space as a space.
                text = chunk.data[chunk.offsets[i] : chunk.offsets[i + 1]].tobytes().replace(MARK.encode(), b" ")
                count[i] = self.huge(np.frombuffer(text, np.uint8))
            rest = texts.slice(chunk.first, chunk.n).filter(pa.array(~huge)).fill_null("").to_pylist()
            count[~huge] = [len(ids) for ids in self.starting.encode(rest, num_threads=1)]
            yield chunk.first, size, count


def _counter(data: bytes, piece: int, overlap: int) -> TokenCounter:
    """This worker's counter for the model."""
    key = zlib.crc32(data), piece, overlap
    if key not in _counters:
        _counters[key] = TokenCounter(data, piece, overlap)
    return _counters[key]


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096, piece: int = PIECE, overlap: int = OVERLAP) -> DataFrame:
    """Tokens of every text of ``docs`` (doc_id, text) by a SentencePiece model file.

    Columns: doc_id; n_bytes of the text in UTF-8; n_tokens; over_limit, whether these are more than ``limit``.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(model, piece, overlap)
        for batch in batches:
            for first, size, tokens in counter(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(size)), pa.array(size), pa.array(tokens)], names=["doc_id", "n_bytes", "n_tokens"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", "text").mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
