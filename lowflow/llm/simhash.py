"""SimHash fingerprints of texts, and the search for all that differ in few bits.

Every word votes on 64 bits with its hash, weighted by the square of its
length, since short words are common to all texts of a language.  The search
cuts fingerprints into blocks: two that differ in at most ``radius`` bits agree
in all but ``radius`` blocks, so one table for each choice of the other blocks
brings every such pair together.

Null, empty and wordless texts have the fingerprint 0. Repeated texts have
equal fingerprints; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
WORD_LIMIT = r"[\x20\x09-\x0D]+"


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """The columns ``keys``, which tell the texts apart, and ``fingerprint`` as a long."""
    word = F.explode(F.split(F.coalesce(F.col(text), F.lit("")), WORD_LIMIT))
    hashed = texts.select(*keys, word.alias("word")).select(*keys, F.xxhash64("word").alias("hash"), F.pow(F.length("word"), 2).cast("long").alias("weight"))
    votes = [F.sum(F.shiftright("hash", i).bitwiseAND(1) * F.col("weight")).alias(f"vote_{i}") for i in range(BITS)]
    voted = hashed.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes)
    bits = [F.when(2 * F.col(f"vote_{i}") > F.col("total"), F.shiftleft(F.lit(1).cast("long"), i)).otherwise(0) for i in range(BITS)]
    combined = bits[0]
    for bit in bits[1:]:
        combined = combined.bitwiseOR(bit)
    return voted.select(*keys, combined.alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of equal bits, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def near_fingerprints(found: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs a < b of different fingerprints in ``found`` (fingerprint) that differ in at most ``radius`` bits."""
    limits = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << k for i in own for k in range(limits[i], limits[i + 1])) for own in combinations(range(blocks), blocks - radius)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    tables = F.explode(F.array(*(F.struct(F.lit(i).alias("table"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("block")) for i, m in enumerate(signed))))
    entries = found.select("fingerprint").distinct().select("fingerprint", tables.alias("t")).select("t.table", "t.block", "fingerprint")
    a, b = entries.withColumnRenamed("fingerprint", "a"), entries.withColumnRenamed("fingerprint", "b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    # A pair may meet in several tables; the first of them counts, which the two fingerprints tell by themselves.
    before = reduce(lambda x, y: x | y, ((F.col("table") > i) & (differ.bitwiseAND(F.lit(m).cast("long")) == 0) for i, m in enumerate(signed)))
    return a.join(b, ["table", "block"]).filter((F.col("a") < F.col("b")) & (F.bit_count(differ) <= radius) & ~before).select("a", "b")


def count_near(found: DataFrame, radius: int = 3) -> DataFrame:
    """fingerprint and n_near: for a row with that fingerprint in ``found``, how many other rows differ in at most ``radius`` bits."""
    copies = found.groupBy("fingerprint").count()
    pairs = near_fingerprints(copies, radius)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*")
    others = both.join(copies.withColumnRenamed("fingerprint", "b"), "b").groupBy(F.col("a").alias("fingerprint")).agg(F.sum("count").alias("others"))
    return copies.join(others, "fingerprint", "left").select("fingerprint", (F.coalesce("others", F.lit(0)) + F.col("count") - 1).alias("n_near"))
