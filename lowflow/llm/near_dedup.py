"""Find near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is its set of word shingles.  One permutation scatters the shingles
over a fixed range, a second one gives their ranks, and shifting the second by
k places gives the k-th coordinate of the signature.  Documents that agree in a
whole band of coordinates are candidates, and a candidate becomes a link only
if its full shingle sets are similar enough.

Equal sets count once.  In a band's bucket all documents are first compared
with one of them; only documents that are then still in different components
are compared with the others, so a large group of near copies needs about as
many comparisons as it has documents.

Null, empty and wordless texts have an empty set and are linked with nothing.
Shorter texts than one shingle are one shingle.  An empty table gives an empty
result; columns other than the id and the text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lowflow.llm.bytetext import CASELESS, chunks, hashes, mixed, words
from lowflow.llm.components import components
from lowflow.llm.shipping import ship_package
from lowflow.llm.storage import stored

SHINGLE = 5
#: Bands of so many coordinates each: a pair at similarity 0.75 misses all of them once in 190,000 times.
BANDS, ROWS = 32, 4
#: Range of the permutations.
UNIVERSE = 1 << 20
#: Bytes kept of each shingle's hash.
KEPT = 6
#: Coordinates, of 128 compared by two bits, that may differ in a pair worth comparing in full. At
#: similarity 0.75, 24 differ in the mean with a standard deviation of 4.4.
DIFFERENT = 44
_LONGS = BANDS * ROWS * 2 // 64
_tables: list[np.ndarray] = []


def _windows() -> np.ndarray:
    """Row s holds the ranks of slot s under all shifts of the second permutation."""
    if not _tables:
        ranks = np.random.default_rng(11).permutation(UNIVERSE).astype(np.uint32)
        _tables.append(np.concatenate([ranks, ranks[: BANDS * ROWS]]))
    return np.lib.stride_tricks.sliding_window_view(_tables[0], BANDS * ROWS)


def shingle_sets(chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of all texts (the text's place in the top 12 bits, 52 bits of hash), and where each text's begin."""
    found = words(chunk)
    own = hashes(chunk, found.starts, found.ends, CASELESS)
    total = np.zeros(max(len(own) - size + 1, 0), np.uint64)
    for k in range(size):
        total += own[k : k + len(total)] * np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 1 << 64))
    count = np.diff(found.of)
    text = np.repeat(np.arange(chunk.n, dtype=np.uint64), count)
    last = np.repeat(found.of[1:], count)
    inside = np.arange(len(own)) + size <= last
    keys = [text[inside] << np.uint64(52) | mixed(total[inside[: len(total)]]) >> np.uint64(12)]
    short = [(k, own[found.of[k] : found.of[k + 1]]) for k in np.flatnonzero((count > 0) & (count < size))]
    if short:
        sums = np.array([sum(int(w) * pow(0xD6E8FEB86659FD93, i + 1, 1 << 64) for i, w in enumerate(ws)) + len(ws) & (1 << 64) - 1 for _, ws in short], np.uint64)
        keys.append(np.array([k for k, _ in short], np.uint64) << np.uint64(52) | mixed(sums) >> np.uint64(12))
    keys = np.sort(np.concatenate(keys))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys, np.searchsorted(keys, np.arange(chunk.n + 1, dtype=np.uint64) << np.uint64(52))


def signatures(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of each text; texts without shingles get the largest numbers."""
    result = np.full((len(of) - 1, BANDS * ROWS), 0xFFFFFFFF, np.uint32)
    windows, step = _windows(), 4096
    slots = (mixed(keys << np.uint64(12)) % np.uint64(UNIVERSE)).astype(np.int64)
    text = (keys >> np.uint64(52)).astype(np.int64)
    for a in range(0, len(keys), step):
        here = text[a : a + step]
        starts = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
        result[here[starts]] = np.minimum(result[here[starts]], np.minimum.reduceat(windows[slots[a : a + step]], starts, axis=0))
    return result


def sketches(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id; n_shingles; set_hash; bands, a key for each band; bits, two of each coordinate; shingles, their hashes."""
    ship_package(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = mixed(np.arange(1, ROWS + 1, dtype=np.uint64))
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                keys, of = shingle_sets(chunk, shingle)
                rank = signatures(keys, of)
                bands = mixed((rank.reshape(-1, BANDS, ROWS).astype(np.uint64) * weights).sum(axis=2) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                bits = np.packbits(np.unpackbits((rank & 3).astype(np.uint8)[:, :, None], axis=2)[:, :, 6:].reshape(chunk.n, -1), axis=1).view(np.int64)
                own = keys & np.uint64((1 << 52) - 1)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mixed(own + np.uint64(seed)))]) for seed in (1 << 60, 1 << 61)]
                packed = (own >> np.uint64(4)).view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(chunk.first, chunk.n),
                        pa.array(np.diff(of)),
                        pa.FixedSizeListArray.from_arrays(pa.array(np.stack([s[of[1:]] - s[of[:-1]] for s in sums], axis=1).ravel().view(np.int64)), 2).cast(pa.list_(pa.int64())),
                        pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), BANDS).cast(pa.list_(pa.int64())),
                        pa.FixedSizeListArray.from_arrays(pa.array(bits.ravel()), _LONGS).cast(pa.list_(pa.int64())),
                        pa.array([packed[a * KEPT : b * KEPT] for a, b in zip(of[:-1].tolist(), of[1:].tolist())], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "set_hash", "bands", "bits", "shingles"],
                )

    longs = T.ArrayType(T.LongType())
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_shingles", T.LongType()), T.StructField("set_hash", longs), T.StructField("bands", longs), T.StructField("bits", longs), T.StructField("shingles", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _maybe_similar(a: str, b: str) -> Column:
    """Whether few enough coordinates differ by their kept bits."""
    differing = []
    for i in range(_LONGS):
        d = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        differing.append(F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 1)).bitwiseAND(0x5555555555555555)))
    return sum(differing[1:], differing[0]) <= DIFFERENT


def _unpacked(value: bytes) -> np.ndarray:
    """Shingle hashes from their kept bytes."""
    wide = np.zeros((len(value) // KEPT, 8), np.uint8)
    wide[:, :KEPT] = np.frombuffer(value, np.uint8).reshape(-1, KEPT)
    return wide.view(np.uint64).ravel()


def _similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least ``percent`` of a hundred of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets share at least ``percent`` of a hundred of their union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("left"), batch.column("right")):
                keep.append(_similar(_unpacked(x.as_py()), _unpacked(y.as_py()), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    # Sets whose sizes differ too much cannot be similar and need no look at their content.
    fits = 100 * F.least(F.length("left"), F.length("right")) >= percent * F.greatest(F.length("left"), F.length("right"))
    joined = pairs.select("a", "b").join(left, "a").join(right, "b").filter(fits)
    return joined.select("a", "b", "left", "right").mapInArrow(confirm, pairs.select("a", "b").schema)


def links_between(members: DataFrame, sets: DataFrame, percent: int, block_bytes: int = 1 << 20) -> DataFrame:
    """Links (a, b) between documents outside their group's component ``main`` and all others of the group.

    ``members``: main, doc_id, component. A group is cut into blocks of about ``block_bytes`` of shingles, and
    blocks are compared as wholes, so no pair becomes a row unless it is a link.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                left, right = left.as_py(), right.as_py()
                bits = [np.array([x["bits"] for x in side], np.int64).view(np.uint64) for side in (left, right)]
                differ = bits[0][:, None, :] ^ bits[1][None, :, :]
                count = np.bitwise_count((differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)).sum(axis=2, dtype=np.int64)
                joined: dict[int, int] = {}

                def top(x: int) -> int:
                    while x in joined:
                        x = joined[x]
                    return x

                own = [[_unpacked(x["shingles"]) for x in side] for side in (left, right)]
                for i, k in np.argwhere(count <= DIFFERENT).tolist():
                    a, b = top(left[i]["component"]), top(right[k]["component"])
                    if a != b and _similar(own[0][i], own[1][k], percent):
                        joined[max(a, b)] = min(a, b)
                        links.append((left[i]["doc_id"], right[k]["doc_id"]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], batch.column("main").type) for i in (0, 1)], names=["a", "b"])

    full = members.join(sets.select("doc_id", "bits", "shingles"), "doc_id")
    sizes = members.join(sets.select("doc_id", F.length("shingles").alias("size")), "doc_id").groupBy("main").agg(F.ceil(F.sum("size") / block_bytes).alias("blocks"))
    full = full.join(sizes, "main").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    block = lambda rows, name: rows.groupBy("main", "block").agg(F.collect_list(F.struct("doc_id", "component", "bits", "shingles")).alias(name)).drop("block")
    pairs = block(full.filter("component != main"), "left").join(block(full, "right"), "main")
    kind = members.schema["doc_id"].dataType
    return pairs.mapInArrow(compare, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _relabelled(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (doc_id, component) after joining the components that ``links`` connect."""
    of = lambda side: labels.select(F.col("doc_id").alias(side), F.col("component").alias(f"c{side}"))
    between = links.join(of("a"), "a").join(of("b"), "b").select(F.col("ca").alias("a"), F.col("cb").alias("b")).filter("a != b")
    merged = components(between).select(F.col("node").alias("component"), F.col("component").alias("lower"))
    return stored(labels.join(merged, "component", "left").select("doc_id", F.coalesce("lower", "component").alias("component")), "components")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = 75) -> DataFrame:
    """Component of near duplicates of every document of ``docs`` (doc_id, text).

    Columns: doc_id; n_shingles, the size of its set; component_id, the smallest id reachable over links;
    kept, whether that is its own. A row stored twice is returned twice.
    """
    all_sets = stored(sketches(docs, shingle), "sketches")
    full = all_sets.filter("n_shingles > 0")
    groups = full.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = stored(full.select("doc_id", "n_shingles", "set_hash").join(groups.filter("copies > 1"), ["n_shingles", "set_hash"]).groupBy("doc_id").agg(F.min("first").alias("first")), "copies")
    sets = full.join(copies.filter("doc_id != first"), "doc_id", "left_anti")

    keys = sets.select("doc_id", F.explode("bands").alias("key"))
    pivots = keys.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).filter("n > 1").select("key", "pivot")
    buckets = stored(keys.join(pivots, "key"), "buckets")
    bits = stored(sets.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "bits"), "bits")
    side = lambda name: bits.select(F.col("doc_id").alias(name), F.col("bits").alias(f"{name}_bits"))
    worth = _maybe_similar("a_bits", "b_bits")

    # Each document with the first of its buckets: one of these at first, then those that still lie apart.
    star = buckets.filter("doc_id != pivot").groupBy(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).agg(F.count("*").alias("shared"))
    star = stored(star.join(side("a"), "a").join(side("b"), "b").filter(worth).select("a", "b", "shared"), "candidates")
    best = star.groupBy("a").agg(F.max_by("b", F.struct("shared", -F.col("b"))).alias("b"))
    labels = buckets.select("doc_id").distinct().withColumn("component", F.col("doc_id"))
    labels = _relabelled(stored(labels, "components"), stored(similar_pairs(best, sets, percent), "links"))
    of = lambda name: labels.select(F.col("doc_id").alias(name), F.col("component").alias(f"c{name}"))
    apart = star.join(best.withColumnRenamed("b", "done"), "a").filter("b != done").join(of("a"), "a").join(of("b"), "b").filter("ca != cb")
    labels = _relabelled(labels, stored(similar_pairs(apart, sets, percent), "links"))

    # Buckets whose documents lie in several components: those outside the pivot's against all others.
    placed = buckets.join(labels, "doc_id").join(labels.select(F.col("doc_id").alias("pivot"), F.col("component").alias("main")), "pivot")
    open_keys = placed.filter("component != main").select("key").distinct()
    members = placed.join(open_keys, "key", "left_semi").groupBy("main", "doc_id", "component").agg(F.count("*").alias("n")).drop("n")
    labels = _relabelled(labels, stored(links_between(members, sets, percent), "links"))

    found = all_sets.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
    found = found.join(labels.withColumnRenamed("doc_id", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
