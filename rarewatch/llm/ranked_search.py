"""The best documents for each of a set of items, by weighted terms.

Documents are cut into blocks, and every block is searched for all items with
a hybrid of two orders. The short lists of an item, those of its rare terms,
are summed term by term into accumulators. The accumulators then act as one
more list, with its largest sum as bound, and all lists are read document by
document: what cannot lift a document among the best is only looked up where
another list has named a candidate (Turtle and Flood, 1995).

The lists hold the items' terms only, so they are small next to the texts. A
document counts in integers, and the result does not depend on how documents
are spread over blocks and tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored

#: A term: letters and digits of ASCII, and all characters beyond it.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same for bytes: capitals become small, everything between terms becomes a space.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

#: Characters of items searched at a time; their terms are sent to every task.
ITEM_CHARS = 1 << 24
#: Bytes of a text that are split at a time.
TEXT_BYTES = 1 << 24
#: Documents in one block, and in the stretch between two looks at the bounds.
BLOCK_DOCS, STRETCH_DOCS = 1 << 16, 1 << 12
#: Lists that name fewer than this share of a block's documents are short.
SHORT_SHARE = 1 / 64


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of the whole text in order, some at a time."""
    raw = text.encode("utf-8", "surrogatepass").translate(_FOLD)
    at = 0
    while len(raw) - at > TEXT_BYTES:
        cut = raw.rfind(b" ", at, at + TEXT_BYTES)
        cut = cut if cut >= 0 else raw.find(b" ", at)
        if cut < 0:
            break
        yield raw[at:cut].split()
        at = cut + 1
    yield raw[at:].split()


def _counted(vocabulary: dict[bytes, int]):
    """Documents with their number of terms and how often each searched term occurs."""
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())),
                        ("times", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column("text"):
                size, found = 0, Counter()
                for part in _terms(text.as_py() or ""):
                    size += len(part)
                    found.update(filter(vocabulary.__contains__, part))
                sizes.append(size)
                terms.append([vocabulary[t] for t in found])
                times.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip((sizes, terms, times), list(schema)[1:]))],
                schema=schema)

    return run


class _Best:
    """The best documents of one item so far: highest score first, then smallest id."""

    def __init__(self, count: int) -> None:
        self.count, self.scores, self.ids = count, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """A document with a lower score cannot be among the best."""
        return max(int(self.scores[-1]), 1) if len(self.scores) == self.count else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:self.count]
        self.scores, self.ids = scores[order], ids[order]


class _Block:
    """The lists of a block: places of documents and gains before the term's weight."""

    def __init__(self, batch: pa.Table, documents: int, length: int, vocabulary_size: int) -> None:
        self.ids = batch.column("doc_id").to_numpy()
        size = batch.column("n").to_numpy()
        terms = batch.column("terms").combine_chunks()
        per_doc = terms.value_lengths().to_numpy(zero_copy_only=False)
        term = terms.flatten().to_numpy(zero_copy_only=False)
        times = batch.column("times").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        place = np.repeat(np.arange(len(size)), per_doc)
        weight_of_length = 50 + (50 * size * documents) // length
        gain = (1_000_000_000 * times) // (1000 * times + 20 * weight_of_length[place])
        order = np.argsort(term, kind="stable")
        self.place, self.gain = place[order], gain[order]
        self.ends = np.searchsorted(term[order], np.arange(vocabulary_size + 1))

    def list_of(self, term: int, weight: int) -> tuple[np.ndarray, np.ndarray]:
        part = slice(self.ends[term], self.ends[term + 1])
        return self.place[part], weight * self.gain[part]

    def search(self, terms: list[tuple[int, int]], best: _Best) -> None:
        """Bring the block's documents into ``best``, for terms with their weights."""
        lists = [found for term, weight in terms if len((found := self.list_of(term, weight))[0])]
        short = [one for one in lists if len(one[0]) < SHORT_SHARE * len(self.ids)]
        lists = [one for one in lists if len(one[0]) >= SHORT_SHARE * len(self.ids)]
        if short:
            places, inverse = np.unique(np.concatenate([p for p, _ in short]), return_inverse=True)
            sums = np.zeros(len(places), np.int64)
            np.add.at(sums, inverse, np.concatenate([g for _, g in short]))
            lists.append((places, sums))
        lists.sort(key=lambda one: int(one[1].max()))
        bounds = np.cumsum([int(gains.max()) for _, gains in lists])
        for start in range(0, len(self.ids), STRETCH_DOCS):
            # Lists before this one cannot, all together, lift a document among the best.
            first = int(np.searchsorted(bounds, best.least))
            if first == len(lists):
                break
            self._stretch(lists, bounds, first, start, best)

    def _stretch(self, lists: list, bounds: np.ndarray, first: int, start: int, best: _Best) -> None:
        sums = np.zeros(min(STRETCH_DOCS, len(self.ids) - start), np.int64)
        for places, gains in lists[first:]:
            part = slice(*np.searchsorted(places, (start, start + len(sums))))
            sums[places[part] - start] += gains[part]
        found = np.flatnonzero(sums)
        for i in range(first - 1, -1, -1):
            found = found[sums[found] + bounds[i] >= best.least]
            places, gains = lists[i]
            at = np.minimum(np.searchsorted(places, found + start), len(places) - 1)
            sums[found] += np.where(places[at] == found + start, gains[at], 0)
        found = found[sums[found] >= best.least]
        if len(found):
            best.add(sums[found], self.ids[found + start])


def _searched(items: list[tuple[int, list[tuple[int, int]]]], documents: int, length: int, vocabulary_size: int,
              count: int):
    schema = pa.schema([("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting = [_Best(count) for _ in items], []

        def search() -> None:
            block = _Block(pa.Table.from_batches(waiting), documents, length, vocabulary_size)
            for (_, terms), one in zip(items, best):
                block.search(terms, one)
            waiting.clear()

        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= BLOCK_DOCS:
                search()
        if waiting:
            search()
        for (item_id, _), one in zip(items, best):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(one.ids), item_id)), pa.array(one.ids), pa.array(one.scores)], schema=schema)

    return run


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and its distinct terms; rows that repeat an id are one item with several texts."""
    term = F.explode(F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(TERM), F.lit(0)))
    return (items.where("item_id is not null").select(F.col("item_id").cast("long"), term.alias("term"))
            .groupBy("item_id").agg(F.collect_set("term").alias("terms")))


def _search_part(docs: DataFrame, items: list, count: int) -> DataFrame:
    """The best documents of every task for the given items, which fit in memory."""
    vocabulary = {t.encode(): i for i, t in enumerate(sorted({t for row in items for t in row["terms"]}))}
    counted = stored(docs.mapInArrow(_counted(vocabulary), "doc_id long, n long, terms array<int>, times array<int>"),
                     "term-counts").where("n > 0")
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, n in holding.items()}
    numbered = [(row["item_id"], [(i, weight[i]) for t in row["terms"] if (i := vocabulary[t.encode()]) in weight])
                for row in items]
    return counted.mapInArrow(_searched(numbered, documents, length, len(vocabulary), count),
                              "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, count: int = 50) -> DataFrame:
    """The ``count`` highest-scoring rows of ``docs`` for each of ``items``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Returns ``item_id``, ``rank`` from 1,
    ``doc_id`` and ``score``, which is above 0; equal scores come by ascending
    ``doc_id``. An item gets fewer rows if fewer documents hold one of its terms.

    A term gains by how often a document holds it, less in documents with many
    terms, and weighs more the fewer documents hold it. Capitals of ASCII count
    as small letters. NULL, empty and termless texts match nothing and count
    for no average. Rows without an id are ignored; documents that repeat an id
    are ranked each on its own. Whole texts are read, however long.

    Items are searched in parts of about ITEM_CHARS characters, so that their
    terms always fit in a task; each part reads the documents once.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    items = stored(_item_terms(items), "item-terms")
    chars = items.agg(F.sum(F.length(F.concat_ws(" ", "terms")))).first()[0] or 0
    parts = 1 + chars // ITEM_CHARS
    found = None
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        one = _search_part(docs, rows, count)
        found = one if found is None else found.unionByName(one)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("item_id", "rank", "doc_id", "score"))
