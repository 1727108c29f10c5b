"""Delete runs of lines that an earlier document, or earlier part, already has.

All lines with a word form one long sequence of line ids.  Prefix doubling
ranks its suffixes by their first 1, 2, 4, ... lines; suffixes of equal rank
share that many lines, so they are an interval of the suffix array with at
least this common prefix.  A passage is the fewest lines from a given one that
hold ``min_words`` words; two ranks, of its first and its last lines, tell all
its copies.  Every copy but the first (by doc_id, then place) is deleted,
with any lines after it that go on like the first copy.

Only lines that occur twice take part, and a stretch leaves as soon as it is
unique.  Ranks are counted in buckets, so a very common line is spread.

Null and empty texts stay as they are. Texts are compared by 128-bit hashes of
lines. Rows that repeat a doc_id are read as one document each and share the
deletions of that id. An empty table gives an empty result. Other columns than
doc_id and text pass through unread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowflow.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def line_table(docs: DataFrame) -> DataFrame:
    """Each line with a word: doc_id, pos among these, line in the text, id, n_words."""
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line"), F.unhex(F.md5(line.cast("binary"))).alias("id"), F.regexp_count(line, F.lit(WORD)).alias("n_words")))
    rows = docs.select("doc_id", F.posexplode(F.filter(numbered, lambda x: x.n_words > 0)).alias("pos", "x"))
    return rows.select("doc_id", "pos", "x.line", "x.id", "x.n_words")


def _ranked(groups: DataFrame, within: list[str], bucket: Column, order: str) -> DataFrame:
    """Add to each group the number of rows (``n``) in groups before it by ``order``: ``before``.

    Summed over ordered buckets first, then inside each bucket.
    """
    groups = groups.withColumn("bucket", bucket)
    earlier = Window.partitionBy(*within).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = groups.groupBy(*within, "bucket").agg(F.sum("n").alias("size")).select(*within, "bucket", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first"))
    inner = Window.partitionBy(*within, "bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    own = groups.withColumn("inner", F.coalesce(F.sum("n").over(inner), F.lit(0)))
    return own.join(sizes, [*within, "bucket"]).withColumn("before", F.col("first") + F.col("inner")).drop("bucket", "inner", "first")


def repeated_lines(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur twice or more: doc_id, pos, rank, ahead, need.

    rank: the line's place in the order of all such lines; ahead: it and the lines right after it, up to
    ``min_words`` of them; need: how many of these hold ``min_words`` words (null: too few).
    """
    groups = lines.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1")
    order = _ranked(groups, [], F.conv(F.substring(F.hex("id"), 1, 3), 16, 10).cast("int"), "id")
    own = lines.join(order.select("id", F.col("before").alias("rank")), "id")
    window = Window.partitionBy("doc_id").orderBy("pos").rowsBetween(0, min_words - 1)
    following = F.collect_list(F.struct("pos", "line", "rank", "n_words")).over(window)
    own = own.select("doc_id", "pos", "rank", following.alias("near"))
    own = own.withColumn("ahead", F.filter("near", lambda x, i: x.pos == F.col("pos") + i)).drop("near")
    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("lines"))
    taken = F.aggregate("ahead", start, lambda s, x: F.when(s.words >= min_words, s).otherwise(F.struct((s.words + x.n_words).alias("words"), (s.lines + 1).alias("lines"))))
    return own.withColumn("taken", taken).withColumn("need", F.when(F.col("taken.words") >= min_words, F.col("taken.lines"))).drop("taken")


def repeated_passages(suffixes: DataFrame) -> DataFrame:
    """Passages with an earlier copy: doc_id, pos, need, first_doc, first_pos (where the first copy begins).

    ``suffixes``: doc_id, pos, rank, need. Level k ranks suffixes by their first 2 ** k lines.
    """
    level, length, found = suffixes, 1, None
    total = suffixes.count()
    shift = max(total.bit_length() - 10, 0)
    while True:
        after = level.select("doc_id", "pos", F.col("rank").alias("last"))
        ready = level.filter((F.col("need") >= length) & (F.col("need") < 2 * length))
        ends = ready.withColumn("start", F.col("pos")).withColumn("pos", F.col("pos") + F.col("need") - length)
        whole = ends.join(after, ["doc_id", "pos"]) if length > 1 else ends.withColumn("last", F.col("rank"))
        whole = whole.select("doc_id", F.col("start").alias("pos"), "need", F.lit(length).alias("level"), "rank", "last")
        found = whole if found is None else found.union(whole)
        if level.filter(F.col("need") >= 2 * length).isEmpty():
            break
        pairs = level.join(after.withColumn("pos", F.col("pos") - length), ["doc_id", "pos"])
        groups = pairs.groupBy("rank", "last").agg(F.count("*").alias("n")).filter("n > 1")
        order = _ranked(groups, ["rank"], F.shiftright("last", shift), "last")
        finer = pairs.join(order.select("rank", "last", "before"), ["rank", "last"])
        level = stored(finer.select("doc_id", "pos", (F.col("rank") + F.col("before")).alias("rank"), "need"), "suffix-ranks")
        length *= 2
    found = stored(found, "passages")
    key = ["level", "need", "rank", "last"]
    first = found.groupBy(*key).agg(F.min(F.struct("doc_id", "pos")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    copies = found.join(first, key).select("doc_id", "pos", "need", F.col("first.doc_id").alias("first_doc"), F.col("first.pos").alias("first_pos"))
    return copies.filter((F.col("doc_id") != F.col("first_doc")) | (F.col("pos") != F.col("first_pos")))


def later_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Runs of lines to delete: doc_id, runs (array of from, to: first and last line in the text)."""
    suffixes = stored(repeated_lines(stored(line_table(docs), "lines"), min_words), "repeated-lines")
    copies = repeated_passages(suffixes.select("doc_id", "pos", "rank", "need"))
    in_doc = Window.partitionBy("doc_id").orderBy("pos")
    run = F.sum(F.when(F.col("pos") == F.lag("pos").over(in_doc) + 1, 0).otherwise(1)).over(in_doc)
    copies = copies.withColumn("run", run)
    last = F.max(F.struct("pos", "need", "first_doc", "first_pos"))
    runs = stored(copies.groupBy("doc_id", "run").agg(F.min("pos").alias("begin"), last.alias("end")).select("doc_id", "run", "begin", "end.*"), "copied-runs")

    # What follows the last passage of a run is shorter than a passage; it goes too where the first copy goes on alike.
    ahead = suffixes.select("doc_id", "pos", "ahead")
    begins = ahead.select("doc_id", F.col("pos").alias("begin"), F.get("ahead", F.lit(0)).line.alias("from"))
    ends = ahead.select("doc_id", "pos", F.col("ahead").alias("passage"))
    after = ahead.select("doc_id", F.col("pos").alias("next"), F.transform("ahead", lambda x: F.struct(x.line, x["rank"].alias("rank"))).alias("own"))
    model = ahead.select(F.col("doc_id").alias("first_doc"), F.col("pos").alias("first_next"), F.transform("ahead", lambda x: x["rank"]).alias("other"))
    joined = runs.withColumn("next", F.col("pos") + F.col("need")).withColumn("first_next", F.col("first_pos") + F.col("need"))
    joined = joined.join(begins, ["doc_id", "begin"]).join(ends, ["doc_id", "pos"]).join(after, ["doc_id", "next"], "left").join(model, ["first_doc", "first_next"], "left")
    differ = F.array_position(F.zip_with(F.transform("own", lambda x: x["rank"]), "other", lambda a, b: a.eqNullSafe(b)), F.lit(False))
    alike = F.when(differ > 0, differ - 1).otherwise(F.least(F.size("own"), F.coalesce(F.size("other"), F.lit(0))))
    to = F.coalesce(F.when(alike > 0, F.get("own", (alike - 1).cast("int")).line), F.get("passage", F.col("need") - 1).line)
    return joined.select("doc_id", "from", to.alias("to")).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("from", "to"))).alias("runs"))


def delete_repeated_lines(docs: DataFrame, min_words: int = 50, counted: str = "deleted_lines") -> DataFrame:
    """``docs`` with later copies of repeated runs of at least ``min_words`` words deleted.

    The column ``counted``, which takes the place of any of that name, says how many lines that were.
    """
    runs = later_copies(docs.select("doc_id", "text"), min_words)
    joined = docs.select("doc_id", "text", F.struct("*").alias("row")).join(runs, "doc_id", "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.exists("runs", lambda r: i.between(r["from"], r["to"])))
    text = F.when(F.col("runs").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    gone = F.when(F.col("runs").isNull(), 0).otherwise(F.size(lines) - F.size(left))
    cut = joined.select("row", text.alias("text"), gone.cast("long").alias("gone"))
    own = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != counted]
    return cut.select(*own, F.col("gone").alias(counted))
