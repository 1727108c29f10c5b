"""Pack documents into training sequences of a fixed number of tokens with little padding.

Documents are tokenised and closed with an end token.  Longer ones are cut into
full sequences and a rest; the rests are put together by cutting-stock column
generation (``cutting_stock``).  Only a histogram of at most a few hundred
length classes reaches the driver; pieces are numbered within their class in
salted groups, so one very common length does not meet in one task.

Null and empty texts are documents of one token, the end token.  Rows that
repeat are packed as often as they occur.  An empty table gives no pieces.
Columns other than the id and the text are not looked at.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowflow.llm.bytetext import CASELESS, EXACT, chunks, words
from lowflow.llm.cutting_stock import pack_histogram
from lowflow.llm.segments import SegmentEncoder
from lowflow.llm.shipping import ship_package
from lowflow.llm.storage import stored

SALTS = 256
#: Lengths are rounded up to a multiple of this for the histogram; it costs half as many tokens of padding a piece.
GRAIN = 8
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
_encoders: dict[int, SegmentEncoder] = {}


def _encoder(tokenizer_json: str) -> SegmentEncoder:
    """This worker's encoder; it stays between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        _encoders[key] = SegmentEncoder(lambda texts: [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)])
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_json: str, sequence_length: int = 4096, end_id: int = 2) -> DataFrame:
    """Token count and checksum of each piece of each document.

    For tokenizers that ignore case and white space and split before a comma or full stop that
    follows an ASCII letter or digit; texts are cut there.
    Columns: doc_id, start, length, ids_crc32, doc_tokens, size_class.
    """

    ship_package(docs.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_json)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                data = chunk.data
                cut = np.zeros(len(data), bool)
                cut[1:] = _STOP[data[1:]] & _ALNUM[data[:-1]]
                # Special tokens such as <|end|> are told apart by case.
                codes = EXACT if ((data[:-1] == 60) & (data[1:] == 124)).any() else CASELESS
                ids, of = encode(chunk, words(chunk, cut), codes)
                rows = []
                for k, (a, b) in enumerate(zip(of[:-1].tolist(), of[1:].tolist())):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    for start in range(0, len(own), sequence_length):
                        piece = own[start : start + sequence_length]
                        rows.append((k, start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                k, start, length, crc, total = np.array(rows, np.int64).T
                doc = batch.column(0).take(pa.array(chunk.first + k))
                yield pa.RecordBatch.from_arrays([doc, *map(pa.array, (start, length, crc, total, -(-length // GRAIN)))], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "size_class"])

    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(x, T.LongType()) for x in ("start", "length", "ids_crc32", "doc_tokens", "size_class"))])
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def _places(histogram: dict[int, int], sequence_length: int) -> tuple[dict[int, int], np.ndarray]:
    """Where the pieces of each class go, by the pieces' running number.

    Returns the first number of each class, and a row (first number, first sequence, first slot,
    pieces in each sequence) for each class of each pattern.
    """
    sizes = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[s] for s in sizes], np.int64)
    base = np.cumsum(counts) - counts
    used, rows, sequence = base.copy(), [], 0
    for times, pattern in pack_histogram(sizes, counts, sequence_length // GRAIN):
        slot = 0
        for i, each in pattern.items():
            rows.append((used[i], sequence, slot, each))
            used[i] += times * each
            slot += each
        sequence += times
    return dict(zip(sizes.tolist(), base.tolist())), np.array(sorted(rows), np.int64).reshape(-1, 4)


def _placed(places: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("number").to_numpy()
            row = places[np.searchsorted(places[:, 0], number, "right") - 1]
            done = number - row[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(row[:, 1] + done // row[:, 3]), pa.array(row[:, 2] + done % row[:, 3])], names=[*batch.schema.names, "sequence_id", "slot"])

    return place


def pack(pieces: DataFrame, sequence_length: int = 4096) -> DataFrame:
    """Give every piece a sequence and its offset there.

    ``pieces`` must be a stored table: it is read three times. Pieces of a class are ranked by salted groups.
    """
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SALTS)).cast("int"))
    groups = salted.groupBy("size_class", "salt").count()
    counted = {r.size_class: r.n for r in groups.groupBy("size_class").agg(F.sum("count").alias("n")).collect()}
    base, places = _places(counted, sequence_length)
    before = Window.partitionBy("size_class").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    class_base = F.create_map(*(F.lit(x) for pair in base.items() for x in pair))[F.col("size_class")] if base else F.lit(0)
    # At most SALTS rows for each length class.
    first = groups.select("size_class", "salt", (class_base + F.coalesce(F.sum("count").over(before), F.lit(0))).alias("first"))
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy("size_class", "salt").orderBy("doc_id", "start")))
    numbered = ranked.join(F.broadcast(first), ["size_class", "salt"]).withColumn("number", F.col("first") + F.col("rank") - 1)
    kept = numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "number")
    schema = T.StructType([*kept.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("slot", T.LongType())])
    earlier = Window.partitionBy("sequence_id").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    return (
        kept.mapInArrow(_placed(places), schema)
        .withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, sequence_length: int = 4096, end_id: int = 2) -> DataFrame:
    """Tokenise and pack ``docs`` (doc_id, text) with the tokenizer stored at ``tokenizer_path``.

    One row per piece: doc_id; start and length in the document's ids; ids_crc32 of the little-endian
    unsigned 32-bit ids; doc_tokens; sequence_id; offset in that sequence.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    return pack(stored(token_pieces(docs, tokenizer_json, sequence_length, end_id), "pieces"), sequence_length)
