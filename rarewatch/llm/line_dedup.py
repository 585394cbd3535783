"""Removal of passages that repeat across documents, by content-defined chunks of lines.

A text is a sequence of lines; a long line counts as one for each sentence. A
hash rolls over the lines, and where its value allows, a chunk ends. The same
lines therefore form the same chunks wherever they stand, whatever was inserted
before them. A chunk that stands in an earlier document is repeated as a whole.
From there the passage is extended line by line, two lines at a time, into the
chunks around it; passages too short to hold a chunk are found by these steps
alone. A passage stays at its first place and is removed elsewhere.

Lines go by their hashes, which is exact: the bytes of all lines with the same
hash are compared first, and a hash that stands for different lines is not used.
Texts are cut once for that and once for the hashes, which are then stored, so
no later step but the last reads a text.

Everything is DataFrame functions: no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored

#: A line ends after a line break or a sentence.
LINE_ENDS = ("\n", ". ", "! ", "? ")
_MARK = "\0"
#: Average lines of a chunk, a power of two.
CHUNK_LINES = 8
#: Repeated lines that follow one another make a passage from this many words on.
LEAST_WORDS = 25


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not again for every element it is used on."""
    return F.get(F.transform(F.array(value), use), 0)


def _lines(text: Column) -> Column:
    """The lines of a text with their ends; a text that holds the mark itself takes the slower way."""
    marked = text
    for end in LINE_ENDS:
        marked = F.replace(marked, F.lit(end), F.lit(end + _MARK))
    return (F.when(F.contains(text, F.lit(_MARK)), F.split(text, r"(?<=\n|[.!?] )", -1))
            .otherwise(F.split(marked, _MARK, -1)))


def _words(line: Column) -> Column:
    """How many words a line has, told by the spaces between them."""
    return F.octet_length(F.trim(line)) - F.octet_length(F.replace(line, F.lit(" "))) + 1


def _hash(line: Column) -> Column:
    return F.xxhash64(line)


def _ambiguous(docs: DataFrame) -> DataFrame:
    """One row with the list of hashes that stand for lines of different bytes, nearly always empty."""
    lines = docs.select(F.explode(_lines(F.col("text"))).alias("line"))
    return (lines.distinct().groupBy(_hash(F.col("line")).alias("hash")).count().where("count > 1")
            .agg(F.collect_list("hash").alias("ambiguous")))


def _hashed(text: Column, ambiguous: Column) -> Column:
    """Hash and words of each line; no hash where it does not tell the line's bytes."""
    def known(value: Column) -> Column:
        return F.when(F.size(ambiguous) == 0, value).when(~F.array_contains(ambiguous, value), value)

    return F.transform(_lines(text), lambda line: F.struct(
        known(_hash(line)).alias("hash"), _words(line).alias("words")))


def _chunks(lines: Column) -> Column:
    """The chunks of a text: first line, number of lines, and the lines with the one that follows.

    A chunk ends where the hash rolled over a line and the one before it is divisible by CHUNK_LINES.
    """
    def ends(hashes: Column) -> Column:
        last = F.size(hashes) - 1
        rolled = lambda at: F.shiftleft(F.get(hashes, at - 1), 1).bitwiseXOR(F.get(hashes, at))
        return F.filter(F.sequence(F.lit(0), last),
                        lambda at: (at == last) | (rolled(at).bitwiseAND(F.lit(CHUNK_LINES - 1)) == 0))

    def cut(ends: Column) -> Column:
        befores = F.concat(F.array(F.lit(-1)), F.slice(ends, 1, F.size(ends) - 1))
        return F.zip_with(befores, ends, lambda before, end: F.struct(
            (before + 1).alias("first"), (end - before).alias("size"),
            F.slice(lines, before + 2, end - before + 1).alias("lines")))

    # The hashes are taken out of the lines once, not again for every line.
    return _once(_once(lines["hash"], ends), cut)


def _steps(chunks: DataFrame) -> DataFrame:
    """Each line of the chunks with the next one: place, number of further lines, words of both, and hashes.

    A line of LEAST_WORDS words is a step by itself as well. Of a chunk that is repeated as a whole,
    only the step that leads out of it is left.
    """
    alone = (F.col("line.words") >= LEAST_WORDS) & ~F.col("whole")
    paired = F.col("more") == 1
    return (chunks.select("*", F.posexplode("lines").alias("at", "line"))
            .where("at < size and (not whole or at = size - 1)")
            .select("doc_id", (F.col("from") + F.col("at")).alias("from"), "line.words", "line.hash",
                    F.get("lines", F.col("at") + 1).alias("following"),
                    F.explode(F.when(alone, F.array(F.lit(1), F.lit(0))).otherwise(F.array(F.lit(1)))).alias("more"))
            .select("doc_id", "from", "more", "words", "hash",
                    F.when(paired, F.col("following.words")).otherwise(0).alias("last_words"),
                    F.when(paired, F.col("following.hash")).otherwise(0).alias("next"))
            .where("hash is not null and next is not null"))


def _base(text: Column) -> Column:
    """Where a text's lines are numbered from: rows that share an id but not the text stay apart."""
    return F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit((1 << 30) - 1)), 32)


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove from ``text`` every repeated passage but its first occurrence.

    A passage is a run of whole lines of at least LEAST_WORDS words that also
    stands elsewhere, apart from this place; shorter ones are everyday phrases
    and stay, however often they occur. Returns all rows and columns of
    ``docs``. The first occurrence is the one in the smallest ``doc_id``, there
    the earliest; rows that repeat exactly keep it alike. A NULL text stays
    NULL, and one that is wholly repeated becomes empty. Rows without an id
    stay as they are.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    cut = (stored(
        texts.crossJoin(F.broadcast(_ambiguous(texts)))
        .select("doc_id", _base(F.col("text")).alias("base"),
                F.explode(_once(_hashed(F.col("text"), F.col("ambiguous")), _chunks)).alias("c"))
        .select("doc_id", (F.col("base") + F.col("c.first")).alias("from"), "c.size", "c.lines"), "lines")
        .withColumn("hashes", F.slice("lines.hash", F.lit(1), F.col("size"))).withColumn("hash", F.xxhash64("hashes")))
    common = (cut.where("size > 1").groupBy("hash", "hashes")
              .agg(F.count("*").alias("times"), F.min("doc_id").alias("first_id"))
              .where((F.col("times") > 1) & F.forall("hashes", lambda h: h.isNotNull())).drop("times"))
    whole = F.coalesce(F.col("doc_id") != F.col("first_id"), F.lit(False))
    chunks = stored(cut.join(common, ["hash", "hashes"], "left")
                    .select("doc_id", "from", "size", "lines", whole.alias("whole")), "chunks")

    steps = _steps(chunks)
    repeated = stored(steps.groupBy("hash", "next", "more")
                      .agg(F.count("*").alias("times"), F.min("doc_id").alias("first_id"))
                      .where("times > 1").drop("times"), "repeated")

    copies = steps.join(repeated, ["hash", "next", "more"]).repartition("doc_id")
    earliest = F.min("from").over(Window.partitionBy("doc_id", "hash", "next", "more"))
    extended = (copies.withColumn("earliest", earliest)
                .where("doc_id != first_id or from - earliest > more")
                .select("doc_id", "from", (F.col("from") + F.col("more")).alias("to"), "words", "last_words"))
    words = F.col("lines.words")
    but_last = F.slice(words, F.lit(1), F.col("size") - 1)
    later = extended.unionByName(chunks.where("whole").select(
        "doc_id", "from", (F.col("from") + F.col("size") - 1).alias("to"),
        F.aggregate(but_last, F.lit(0), lambda total, more: total + more).alias("words"),
        F.get(words, F.col("size") - 1).alias("last_words")))

    in_order = Window.partitionBy("doc_id").orderBy("from", "to")
    before = F.max("to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("from") > before + 1, F.lit(True)).cast("int")
    removed = stored(
        later.withColumn("apart", apart)
        .withColumn("run", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "run").agg(F.min("from").alias("from"), F.max("to").alias("to"),
                                      (F.sum("words") + F.max_by("last_words", "to")).alias("words"))
        .where(F.col("words") >= LEAST_WORDS)
        .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_list(F.struct("from", "to")).alias("_removed")),
        "removed")

    def rest(lines: Column) -> Column:
        base = _base(F.col("text"))
        here = F.filter("_removed", lambda r: r["from"].between(base, base + F.size(lines)))
        gone = F.flatten(F.transform(here, lambda r: F.sequence(r["from"] - base, r["to"] - base)))
        kept = F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), gone)
        return F.array_join(F.transform(kept, lambda at: F.get(lines, at.cast("int"))), "")

    return (docs.join(removed, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("text", F.when(F.col("_removed").isNull(), F.col("text"))
                        .otherwise(_once(_lines(F.col("text")), rest)))
            .select(*docs.columns))
