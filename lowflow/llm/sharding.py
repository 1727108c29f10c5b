"""Shard a table along a Hilbert curve, so that files can be skipped by several columns at once.

Each dimension is quantised at its own quantiles, the Hilbert index of a row's
cell orders all rows, and the order is cut into runs of equal row counts.
Neighbours on the curve are neighbours in every dimension, so the rows of one
shard span a narrow range of each.

Null dimension values come first. Rows in one cell are ordered by text checksum
and id, so a cell that holds a third of all rows is spread like any other.
Repeated rows each get their own slot; an empty table gives no rows; columns
other than the id, the text and the dimensions are not looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowflow.llm.storage import stored

#: Bits of monotonically_increasing_id() that count rows within a partition.
_ROW_BITS = 33


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """Index along the Hilbert curve of a cell whose coordinates are ``bits`` wide integers.

    Works through the coordinates' bits from the highest, undoing the rotation and reflection of
    each sub-cube, and interleaves the Gray-decoded result.
    """
    n = len(axes)
    steps = F.array(*(F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)))

    def turn(x: Column, step: Column) -> Column:
        low = step.bit - 1
        own = F.get(x, step.axis)
        high = own.bitwiseAND(step.bit) != 0
        swap = F.get(x, F.lit(0)).bitwiseXOR(own).bitwiseAND(low)
        return F.transform(x, lambda v, i: F.when(high, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v)).when((i == 0) | (i == step.axis), v.bitwiseXOR(F.when(step.axis == 0, F.lit(0).cast("long")).otherwise(swap))).otherwise(v))

    flips = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1))) if bits > 1 else F.array().cast("array<bigint>")
    places = F.array(*(F.struct(F.lit(i).alias("axis"), F.lit(1 << b).cast("long").alias("bit")) for b in range(bits - 1, -1, -1) for i in range(n)))
    zero = F.lit(0).cast("long")

    def running_xor(turned: Column) -> Column:
        return F.transform(turned, lambda _, i: F.aggregate(F.slice(turned, F.lit(1), i + 1), zero, lambda a, v: a.bitwiseXOR(v)))

    def corrected(gray: Column) -> Column:
        fix = F.aggregate(flips, zero, lambda t, q: F.when(F.get(gray, F.lit(n - 1)).bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t))
        return _once(fix, lambda t: F.transform(gray, lambda v: v.bitwiseXOR(t)))

    def interleaved(final: Column) -> Column:
        return F.aggregate(places, zero, lambda h, p: h * 2 + F.when(F.get(final, p.axis).bitwiseAND(p.bit) != 0, 1).otherwise(0))

    turned = F.aggregate(steps, F.array(*(a.cast("long") for a in axes)), turn)
    return _once(_once(_once(turned, running_xor), corrected), interleaved)


def _text_cuts(df: DataFrame, name: str, parts: int) -> list[str]:
    """The values of a text column that end each of ``parts`` equal shares of its rows but the last, in order.

    Distinct values are ranked by their row counts within the ranges of a distributed sort.
    """
    values = df.filter(F.col(name).isNotNull()).groupBy(F.col(name).alias("value")).agg(F.count("*").alias("n"))
    values = stored(values.repartitionByRange("value").withColumn("part", F.spark_partition_id()), "shard-values")
    # One row for each range.
    sizes = values.groupBy("part").agg(F.sum("n").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select("part", before.alias("first"), F.sum("size").over(Window.partitionBy()).alias("total"))
    running = F.sum("n").over(Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.withColumn("upto", running).join(F.broadcast(firsts), "part").withColumn("upto", F.col("first") + F.col("upto"))
    ends = ranked.filter(F.expr(f"upto * {parts} div total > (upto - n) * {parts} div total AND (upto - n) * {parts} div total < {parts - 1}"))
    return sorted((r.value for r in ends.select("value").collect()), key=str.encode)


def quantised(df: DataFrame, names: list[str], bits: int) -> list[Column]:
    """Each column as an integer of ``bits`` bits, cut at its quantiles."""
    texts = {name for name in names if df.schema[name].dataType.typeName() == "string"}
    shares = F.array(*(F.lit(i / 2**bits) for i in range(1, 2**bits)))
    numbers = [F.percentile_approx(F.col(name).cast("double"), shares, 10_000).alias(name) for name in names if name not in texts]
    edges = df.agg(*numbers).first().asDict() if numbers else {}
    edges |= {name: _text_cuts(df, name, 2**bits) for name in texts}

    def place(name: str) -> Column:
        if not edges[name]:
            return F.lit(0)
        value = F.col(name) if name in texts else F.col(name).cast("double")
        below = F.filter(F.array(*(F.lit(c) for c in sorted(set(edges[name])))), lambda c: c < value)
        return F.coalesce(F.size(below), F.lit(0))

    return [place(name) for name in names]


def shard(docs: DataFrame, dimensions: list[str], shards: int = 40, bits: int = 5) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text and the dimensions) in one of ``shards`` runs of the curve.

    ``size`` (the text's UTF-8 bytes plus 16) may be named as a dimension. Columns: doc_id; size;
    text_crc32 (null text: of no bytes); shard; slot, the place in the shard from 0; curve, the
    Hilbert index of the row's cell. Row counts of shards differ by one at most.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    slim = stored(docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), *(d for d in dimensions if d != "size")), "shard-keys")
    curve = hilbert_index(quantised(slim, dimensions, bits), bits)
    order = ["curve", "text_crc32", "doc_id"]
    keyed = slim.select("doc_id", "size", "text_crc32", curve.alias("curve"))
    ordered = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "shard-order")
    part = F.shiftright("at", _ROW_BITS)
    # One row for each partition of the sort.
    sizes = ordered.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    firsts = sizes.select("part", before.alias("first"), F.sum("count").over(Window.partitionBy()).alias("total"))
    ranked = ordered.withColumn("part", part).join(F.broadcast(firsts), "part")
    ranked = ranked.withColumn("rank", F.col("first") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1))
    placed = ranked.withColumn("shard", F.expr(f"int(rank * {shards} div total)"))
    return placed.select("doc_id", "size", "text_crc32", "shard", F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("slot"), "curve")


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` to a new folder ``path``, one subfolder for each shard, rows in slot order."""
    rows = docs.join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").drop("slot").write.partitionBy("shard").parquet(path)
