"""Packing token sequences: best fit, then a local search that empties bins.

Documents longer than a sequence are cut into full pieces and a rest; every
other document stays whole. Pieces are dealt at random into groups of a bounded
number of tokens, each packed by one task, so the work spreads evenly whatever
the order, source or repetition of the documents. A group loses at most its
last sequence against packing everything in one place.
"""

from __future__ import annotations

import heapq
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored

SEQUENCE_TOKENS = 2048
#: Token id that ends every document.
END_ID = 0
#: Tokens that one task packs: about 16,000 sequences.
GROUP_TOKENS = 1 << 25
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 200

PIECE_COLUMNS = ("piece int, start long, length long, ids_crc32 long")


class WordIds:
    """Token ids of words, as little-endian unsigned 32-bit numbers.

    Only for lower-casing tokenizers that never join words across white space
    and mark the last token of a word, so that a text's ids are those of its
    words in order. Each distinct word is encoded once, plain words many at a
    time; the store is emptied when it holds ``limit`` words.
    """

    def __init__(self, tokenizer_path: str, limit: int = 1 << 20) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_file(tokenizer_path), limit
        self.known: dict[bytes, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith("</w>")]] = True

    def _add(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        for w, encoded in zip(words, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[w] = np.array(encoded.ids, "<u4").tobytes()

    def _add_plain(self, words: list[bytes]) -> None:
        """Encode words of letters only, WORDS_AT_ONCE in one text, and cut the ids after each word."""
        groups = [words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE)]
        texts = [b" ".join(g).decode() for g in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            ids = np.array(encoded.ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) != len(group):
                self._add(group)
                continue
            raw = ids.tobytes()
            self.known.update(zip(group, map(raw.__getitem__, map(slice, [0, *ends], ends))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        known = self.known
        if len(known) > self.limit:
            known.clear()
        raws = [(t or "").encode("utf-8", "replace") for t in texts]
        words = [(r if b"<|" in r else r.lower()).split() for r in raws]
        cut, plain, other = [], set(), set()
        for word in set().union(*words).difference(known):
            core = word.rstrip(b".,!%$&#*")
            if core.isalpha() or core.decode().isalpha():
                plain.add(core)
                if len(core) < len(word):
                    other.add(word[len(core):])
                    cut.append((word, core))
            else:
                other.add(word)
        self._add_plain(sorted(plain.difference(known)))
        self._add(sorted(other.difference(known)))
        for word, core in cut:
            known[word] = known[core] + known[word[len(core):]]
        return [b"".join(map(known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def _word_ids(tokenizer_path: str) -> WordIds:
    """One store for all tasks that a Python worker runs."""
    return WordIds(tokenizer_path)


def _tokenized(tokenizer_path: str, capacity: int):
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64()), ("deal", pa.int64())])
    end = struct.pack("<I", END_ID)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, rng = _word_ids(tokenizer_path), np.random.default_rng(8)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part, rows = batch.slice(at, TEXTS_AT_ONCE), []
                encoded = word_ids.encode(part.column("text").to_pylist())
                for doc_id, raw in zip(part.column("doc_id").to_pylist(), encoded):
                    raw += end
                    for piece, start in enumerate(range(0, len(raw), 4 * capacity)):
                        ids = raw[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(ids) // 4, zlib.crc32(ids)))
                columns = [*zip(*rows), rng.integers(0, 1 << 40, len(rows))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return run


class _Bins:
    """Open bins by free space, found through one bit per size that has any."""

    def __init__(self, capacity: int) -> None:
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.present = 0

    def add(self, free: int, bin_id: int) -> None:
        self.by_free[free].append(bin_id)
        self.present |= 1 << free

    def take(self, size: int) -> tuple[int, int] | None:
        """The fullest bin with room for ``size``, removed: its free space and id."""
        fitting = self.present >> size
        if not fitting:
            return None
        free = size + (fitting & -fitting).bit_length() - 1
        bins = self.by_free[free]
        bin_id = bins.pop()
        if not bins:
            self.present &= ~(1 << free)
        return free, bin_id


def _best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of positions in ``sizes``: longest first, each into the fullest bin that has room."""
    open_bins, bins = _Bins(capacity), []
    for i in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        found = open_bins.take(sizes[i])
        if found is None:
            found = capacity, len(bins)
            bins.append([])
        free, bin_id = found
        bins[bin_id].append(i)
        if free > sizes[i]:
            open_bins.add(free - sizes[i], bin_id)
    return bins


class _Search:
    """Local search that empties bins by exchanging documents between underfull ones.

    ``places`` lists what a bin could take: a document of up to its free space,
    or a larger one if one of its own leaves in return. Places are found by that
    largest size; those of a bin that has changed since are skipped.
    """

    def __init__(self, bins: list[list[int]], sizes: list[int], capacity: int) -> None:
        self.bins, self.sizes, self.capacity = bins, sizes, capacity
        self.fill = [sum(sizes[i] for i in b) for b in bins]
        self.version = [0] * len(bins)
        self.places: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
        self.present = 0
        for bin_id in range(len(bins)):
            self._offer(bin_id)

    def _offer(self, bin_id: int) -> None:
        free = self.capacity - self.fill[bin_id]
        if free:
            for i in (-1, *self.bins[bin_id]):
                back = self.sizes[i] if i >= 0 else 0
                heapq.heappush(self.places[free + back], (back, bin_id, self.version[bin_id], i))
                self.present |= 1 << (free + back)

    def _tightest(self, size: int, slack: int) -> tuple[int, tuple[int, int, int, int]] | None:
        """The place that ``size`` fills best, if it leaves less than ``slack`` free, and what it leaves."""
        room = size
        while fitting := self.present >> room:
            room += (fitting & -fitting).bit_length() - 1
            if room - size >= slack:
                return None
            places = self.places[room]
            while places and self.version[places[0][1]] != places[0][2]:
                heapq.heappop(places)
            if not places:
                self.present &= ~(1 << room)
            elif places[0][0] < size:
                return room - size, places[0]
            room += 1
        return None

    def empty(self, donor: int) -> bool:
        """Hand on the donor's documents, one or two for at most one in return; True if none is left.

        Every exchange makes a fuller bin fuller at the donor's cost, so the
        sum of squared fills grows and the search must end.
        """
        sizes, fill = self.sizes, self.fill
        self.version[donor] += 1
        while members := self.bins[donor]:
            slack, chosen = self.capacity + 1, None
            for out in chain(combinations(members, 1), combinations(members, 2)):
                size = sum(sizes[i] for i in out)
                found = self._tightest(size, slack)
                if found and fill[found[1][1]] + size - found[1][0] > fill[donor]:
                    slack, chosen = found[0], (out, size, found[1])
            if chosen is None:
                self._offer(donor)
                return False
            out, size, (back_size, other, _, back) = chosen
            returned = [back] if back >= 0 else []
            self.bins[donor] = [i for i in members if i not in out] + returned
            self.bins[other] = [i for i in self.bins[other] if i != back] + list(out)
            fill[donor] -= size - back_size
            fill[other] += size - back_size
            self.version[other] += 1
            self._offer(other)
        return True


def pack(sizes: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Distribute ``sizes`` over few bins of ``capacity``; returns positions by bin.

    After best fit, every underfull bin in turn, emptiest first, tries to hand
    its documents to others. This goes on until a whole turn empties no bin, or
    no fewer bins could hold the sizes.
    """
    bins = _best_fit(sizes, capacity)
    least = -(-sum(sizes) // capacity)
    if len(bins) == least:
        return bins
    search, count, before = _Search(bins, sizes, capacity), len(bins), None
    while least < count != before:
        before = count
        underfull = [b for b, fill in enumerate(search.fill) if 0 < fill < capacity]
        for donor in sorted(underfull, key=search.fill.__getitem__):
            if count > least and search.empty(donor):
                count -= 1
    return [b for b in bins if b]


def _packed(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece", "deal"], ignore_index=True)
        lengths = pieces["length"].tolist()
        sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for number, members in enumerate(pack(lengths, capacity)):
            at = 0
            for i in members:
                sequence[i], offset[i] = number, at
                at += lengths[i]
        pieces["sequence_id"] = pieces["packed_by"] * (1 << 32) + sequence
        pieces["offset"] = offset
        return pieces.drop(columns=["deal", "packed_by"])

    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every document (``doc_id``, ``text``) in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of the token ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` in
    that sequence, without gaps.

    A NULL or empty text is one end token. Rows that repeat, or have no id, are
    placed one by one like any other. Other columns are ignored.
    """
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _tokenized(tokenizer_path, capacity), f"doc_id long, {PIECE_COLUMNS}, deal long"), "pieces")
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    groups = -(-tokens // GROUP_TOKENS) or 1
    return (pieces.withColumn("packed_by", F.col("deal") % groups).groupBy("packed_by")
            .applyInPandas(_packed(capacity),
                           f"doc_id long, {PIECE_COLUMNS}, sequence_id long, offset long"))
