"""Encode and decode texts by a SentencePiece model file through the tokenizers library.

The model's protobuf is read here: pieces with scores and kinds, the model type
and the normaliser's settings.  From these a ``tokenizers`` tokenizer is rebuilt
that gives the same ids: white space becomes the marker U+2581, characters
outside the vocabulary fall back to bytes.  Models that keep texts as they are
encode each distinct stretch of text once; others, such as those with a
normaliser, encode whole texts.  Either is also encoded by the ``sentencepiece``
library, which settles parity for the whole corpus.

Null and empty texts have no ids. An empty table gives an empty result.
Repeated rows are encoded alike. Columns other than the id and the text are
not looked at.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from lowflow.llm.bytetext import Chunk, Words, chunks
from lowflow.llm.segments import SegmentEncoder
from lowflow.llm.shipping import ship_package

MARK = "▁"
UNIGRAM, BPE = 1, 2
#: Kinds of pieces in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Set in the ids of a stretch that the two libraries encode differently.
_DIFFERS = 1 << 30
#: Appended to a model file, it turns off the space before a text: later fields of a message win.
_NO_PREFIX = b"\x1a\x02\x18\x00"
_codecs: dict[int, Callable[[Chunk], Encoded]] = {}


class Encoded(NamedTuple):
    """Ids of texts, ``of[i]:of[i + 1]`` those of text i; whether both libraries agree; whether the ids decode to the text."""

    ids: np.ndarray
    of: np.ndarray
    parity: np.ndarray
    round_trip: np.ndarray


class PieceModel(NamedTuple):
    pieces: list[tuple[str, float, int]]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    trim_spaces: bool


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, data[at : at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    pieces, kind, fallback, charsmap, prefix, trim = [], UNIGRAM, False, b"", True, True
    for part, value in _fields(data):
        if part == 1:
            own = dict(_fields(value))
            pieces.append((own[1].decode(), struct.unpack("<f", own[2])[0] if 2 in own else 0.0, own.get(3, NORMAL)))
        elif part == 2:
            own = dict(_fields(value))
            kind, fallback = own.get(3, UNIGRAM), bool(own.get(35, 0))
        elif part == 3:
            own = dict(_fields(value))
            charsmap, prefix, trim = own.get(2, b""), bool(own.get(3, 1)), bool(own.get(4, 1))
    return PieceModel(pieces, kind, fallback, charsmap, prefix, trim)


def rebuild(model: PieceModel, prefix: bool = True):
    """A ``tokenizers.Tokenizer`` with the model's normaliser, pieces and decoder."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    ids = {piece: i for i, (piece, _, _) in enumerate(model.pieces)}
    unknown = next((i for i, p in enumerate(model.pieces) if p[2] == UNKNOWN), None)
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], unknown, model.byte_fallback)
    else:
        # A piece arises from any two pieces that make it up; pieces with higher scores are merged first.
        merges = []
        for piece, score, kind in model.pieces:
            if kind in (NORMAL, USER_DEFINED):
                parts = [(ids[piece[:k]], ids[piece[k:]], piece[:k], piece[k:]) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
                merges += [(-score, a, b, x, y) for a, b, x, y in parts]
        merges.sort(key=lambda m: m[:3])
        core = models.BPE(ids, [(x, y) for *_, x, y in merges], unk_token=model.pieces[unknown][0] if unknown is not None else None, fuse_unk=True, byte_fallback=model.byte_fallback)
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.trim_spaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARK)] if prefix and model.add_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *([decoders.Strip(" ", 1, 0)] if model.add_prefix else [])])
    return tokenizer


def piece_bytes(model: PieceModel) -> list[bytes]:
    """The bytes that each id stands for."""
    return [bytes([int(p[3:5], 16)]) if kind == BYTE else b"" if kind in (CONTROL, UNKNOWN) else p.replace(MARK, " ").encode() for p, _, kind in model.pieces]


def _cuts(model: PieceModel) -> np.ndarray:
    """Bytes before which a text may be cut: line feed, comma and full stop, if no piece has them after another character."""
    table = np.zeros(256, bool)
    for c in "\n,.":
        table[ord(c)] = not any(c in p[1:] for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED))
    return table


def _stretches(chunk: Chunk, cuts: np.ndarray, prefix: bool) -> tuple[Chunk, Words]:
    """The texts with the space that goes before each, and their stretches: some spaces and what follows up to the next ones."""
    filled = np.diff(chunk.offsets) > 0
    if prefix:
        data = np.insert(chunk.data, chunk.offsets[:-1][filled], 32)
        chunk = Chunk(chunk.first, chunk.offsets + np.concatenate([[0], np.cumsum(filled)]), data)
    n = len(chunk.data)
    begins = np.zeros(n + 1, bool)
    if n:
        space = chunk.data == 32
        begins[1:n] = (space[1:] | cuts[chunk.data[1:]]) & ~space[:-1]
        begins[chunk.offsets] = True
    starts = np.flatnonzero(begins[:n])
    return chunk, Words(starts, np.append(starts[1:], n)[: len(starts)], np.searchsorted(starts, chunk.offsets))


def _by_stretches(data: bytes, model: PieceModel, threads: int) -> Callable[[Chunk], Encoded]:
    """Encodes texts by their distinct stretches."""
    from sentencepiece import SentencePieceProcessor

    tokenizer, other = rebuild(model, prefix=False), SentencePieceProcessor(model_proto=data + _NO_PREFIX)

    def encode(texts: list[str]) -> list[list[int]]:
        own = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
        return [a if a == b else [i | _DIFFERS for i in a] for a, b in zip(own, other.encode(texts, num_threads=threads))]

    pieces = piece_bytes(model)
    size = np.array([len(x) for x in pieces])
    encoder, cuts, content, at = SegmentEncoder(encode), _cuts(model), np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(size) - size

    def encoded(plain: Chunk) -> Encoded:
        chunk, stretches = _stretches(plain, cuts, model.add_prefix)
        ids, of = encoder(chunk, stretches)
        differs = np.concatenate([[0], np.cumsum(ids >= _DIFFERS)])
        ids &= _DIFFERS - 1
        length = size[ids]
        ends = np.concatenate([[0], np.cumsum(length)])
        decoded = content[np.arange(ends[-1]) + np.repeat(at[ids] - ends[:-1], length)]
        parts = ends[of]
        if len(decoded) == len(chunk.data) and (parts == chunk.offsets).all():
            wrong = np.concatenate([[0], np.cumsum(decoded != chunk.data)])[chunk.offsets]
            same = np.diff(wrong) == 0
        else:
            same = np.array([np.array_equal(decoded[a:b], chunk.data[c:d]) for a, b, c, d in zip(parts[:-1], parts[1:], chunk.offsets[:-1], chunk.offsets[1:])])
        return Encoded(ids, of, np.diff(differs[of]) == 0, same)

    return encoded


def _by_texts(data: bytes, model: PieceModel, threads: int) -> Callable[[Chunk], Encoded]:
    """Encodes whole texts, as a model needs that changes them or has pieces across spaces."""
    from sentencepiece import SentencePieceProcessor

    tokenizer, other = rebuild(model), SentencePieceProcessor(model_proto=data)

    def encoded(chunk: Chunk) -> Encoded:
        content = chunk.data.tobytes()
        texts = [content[a:b].decode("utf-8", "replace") for a, b in zip(chunk.offsets[:-1].tolist(), chunk.offsets[1:].tolist())]
        ids = [x.ids for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
        parity = np.array([a == b for a, b in zip(ids, other.encode(texts, num_threads=threads))])
        same = np.array([a == b for a, b in zip(texts, tokenizer.decode_batch(ids, skip_special_tokens=False))])
        of = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
        return Encoded(np.fromiter((i for own in ids for i in own), np.int32, int(of[-1])), of, parity, same)

    return encoded


def _codec(data: bytes, threads: int) -> Callable[[Chunk], Encoded]:
    """This worker's encoder for the model."""
    key = zlib.crc32(data)
    if key not in _codecs:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = parse_model(data)
        whole = model.trim_spaces or model.charsmap or any(MARK in p[1:].lstrip(MARK) for p, _, kind in model.pieces if kind == NORMAL)
        _codecs[key] = (_by_texts if whole else _by_stretches)(data, model, threads)
    return _codecs[key]


def encode_documents(docs: DataFrame, model_path: str, threads: int = 2) -> DataFrame:
    """Encode and decode every text of ``docs`` (doc_id, text), each task with so many threads.

    Columns: doc_id; n_ids; ids_crc32 of the little-endian 32-bit ids; ids, themselves; parity, whether both
    libraries agree; round_trip, whether the ids decode to the text.
    """
    ship_package(docs.sparkSession)
    with open(model_path, "rb") as file:
        model = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model, threads)
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids, of, parity, same = codec(chunk)
                crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(of[:-1], of[1:])]
                lists = pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(chunk.first, chunk.n), pa.array(np.diff(of)), pa.array(crc, pa.int64()), lists, pa.array(parity), pa.array(same)], names=["doc_id", "n_ids", "ids_crc32", "ids", "parity", "round_trip"])

    fields = {"n_ids": T.LongType(), "ids_crc32": T.LongType(), "ids": T.ArrayType(T.IntegerType()), "parity": T.BooleanType(), "round_trip": T.BooleanType()}
    return docs.select("doc_id", "text").mapInArrow(encode, T.StructType([docs.schema["doc_id"], *(T.StructField(k, v) for k, v in fields.items())]))
