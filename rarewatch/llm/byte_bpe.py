"""Byte-level BPE encoding and decoding as streams of bounded memory.

A merge list has a sufficient lookahead: a number of bytes so that a token
which ends that far before the end of what has been read can no longer change,
whatever follows (Berglund and van der Merwe, 2023). Encoding a run of letters
or marks therefore needs one window of the run at a time, however long it is:
tokens leave the window once they are stable. Decoding feeds the tokens' bytes
to a UTF-8 state machine that holds at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import struct
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging: the vocabulary's own pattern.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of a text that are split at a time.
BLOCK_CHARS = 1 << 20
#: Runs of more bytes are merged with a queue of pairs instead of by looking at every pair again.
SHORT_BYTES = 256
#: Rows whose results are held at a time.
ROWS_AT_ONCE = 256
#: Pieces of text whose ids a worker remembers.
KNOWN_PIECES = 1 << 19

_NO_MERGE = 1 << 62


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary file.

    Visible Latin-1 characters stand for themselves, other bytes for the
    characters from code point 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=1)
def _recent_characters() -> frozenset[str]:
    """Letters and numbers of later Unicode versions, which the vocabulary's rule takes for marks."""
    unassigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Cn")
    return frozenset(regex.findall(r"[\p{L}\p{N}]", unassigned))


_split = regex.compile(SPLIT)


@lru_cache(maxsize=1)
def _split_recent() -> regex.Pattern:
    """The split rule for texts that hold such characters."""
    recent = "[" + "".join(sorted(_recent_characters())) + "]"
    rule = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|{recent})")
    for kind in (r"\p{L}+", r"\p{N}+"):
        rule = rule.replace(f" ?{kind}", f" ?[{kind[:-1]}--{recent}]+")
    return regex.compile(rule, regex.V1)


def pieces(text: str, block: int = BLOCK_CHARS) -> Iterator[list[str]]:
    """The pieces of a text that merge on their own, some at a time.

    The last two pieces of a block may depend on what follows and are split
    again with the next block.
    """
    recent = not text.isascii() and not _recent_characters().isdisjoint(text)
    rule, at = _split_recent() if recent else _split, 0
    while len(text) - at > block:
        found = rule.findall(text, at, at + block)[:-2] or [rule.match(text, at).group()]
        at += sum(map(len, found))
        yield found
    yield rule.findall(text, at)


def sufficient_lookahead(merges: Iterable[tuple[bytes, bytes]]) -> int:
    """Bytes that must follow a token before it is certain, for a merge list in order of rank.

    Text behind a cut changes tokens before it only through a chain: a merge
    takes the token left of the changed part, and later in the list another
    merge reaches further left because its right half starts with that token.
    The longest such chain bounds how far a change travels.
    """
    reach: dict[bytes, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class ByteBPE:
    """Encoder and decoder for the vocabulary and merge list of a tokenizer file."""

    def __init__(self, tokenizer_path: str) -> None:
        with open(tokenizer_path, encoding="utf-8") as file:
            settings = json.load(file)
        model, byte_of = settings["model"], _byte_characters()
        added = settings["added_tokens"]
        if any(a["lstrip"] or a["rstrip"] or a["single_word"] for a in added):
            raise ValueError("added tokens that take in or depend on their surroundings are not supported")
        raw = {token: bytes(map(byte_of.__getitem__, token)) for token in model["vocab"]}
        self.ids = {raw[token]: i for token, i in model["vocab"].items()}
        merges = [(raw[a], raw[b]) for a, b in
                  (m.split(" ") if isinstance(m, str) else m for m in model["merges"])]
        self._check_order(merges)
        self.lookahead = sufficient_lookahead(merges)
        self.longest = max(map(len, self.ids))
        self.ranks = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.bytes_of = {i: token for token, i in self.ids.items()}
        self.bytes_of |= {a["id"]: a["content"].encode() for a in added}
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        self.added = {a["content"]: np.array([a["id"]], "<u4").tobytes() for a in added}
        self.added_rule = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))
                                        + ")") if added else None
        self.known = _KnownPieces(self)

    @staticmethod
    def _check_order(merges: list[tuple[bytes, bytes]]) -> None:
        made: set[bytes] = set()
        for a, b in merges:
            if any(len(part) > 1 and part not in made for part in (a, b)):
                raise ValueError("the merge list uses a token before the merge that makes it")
            made.add(a + b)

    def _merge_short(self, tokens: list[int]) -> list[int]:
        rank_of, merged = self.ranks.get, self.merged
        ranks = list(map(rank_of, zip(tokens, tokens[1:]), repeat(_NO_MERGE)))
        while ranks and (least := min(ranks)) != _NO_MERGE:
            at = ranks.index(least)
            tokens[at] = merged[least]
            del tokens[at + 1], ranks[at]
            if at < len(ranks):
                ranks[at] = rank_of((tokens[at], tokens[at + 1]), _NO_MERGE)
            if at:
                ranks[at - 1] = rank_of((tokens[at - 1], tokens[at]), _NO_MERGE)
        return tokens

    def _merge_long(self, tokens: list[int | None]) -> list[int]:
        rank_of, end = self.ranks.get, len(tokens)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = [(rank, at) for at, pair in enumerate(zip(tokens, tokens[1:])) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if right == end or rank_of((tokens[at], tokens[right])) != rank:
                continue
            tokens[at], tokens[right] = self.merged[rank], None
            after[at] = after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    new = rank_of((tokens[left], tokens[after[left]]))
                    if new is not None:
                        heappush(queue, (new, left))
        return [t for t in tokens if t is not None]

    def stable_tokens(self, piece: bytes) -> Iterator[list[int]]:
        """The token ids of one piece, emitted once no later byte can change them."""
        window, at = 4 * (self.lookahead + self.longest), 0
        while len(piece) - at > window:
            stable, end = [], 0
            for token in self._merge_long(list(map(self.byte_ids.__getitem__, piece[at:at + window]))):
                end += len(self.bytes_of[token])
                if end > window - self.lookahead:
                    break
                at += len(self.bytes_of[token])
                stable.append(token)
            yield stable
        tokens = list(map(self.byte_ids.__getitem__, piece[at:]))
        yield self._merge_short(tokens) if len(tokens) <= SHORT_BYTES else self._merge_long(tokens)

    def encode(self, text: str) -> Iterator[bytes]:
        """The ids of a text as little-endian unsigned 32-bit numbers, some at a time."""
        parts = self.added_rule.split(text) if self.added_rule and any(map(text.__contains__, self.added)) else [text]
        for i, part in enumerate(parts):
            if i % 2:
                yield self.added[part]
                continue
            for found in pieces(part):
                yield b"".join(map(self.known.__getitem__, found))
                if len(self.known) > KNOWN_PIECES:
                    self.known.clear()

    def decode(self, ids: bytes, block: int = 1 << 20) -> Iterator[str]:
        """The text of such ids, some at a time; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), block):
            tokens = np.frombuffer(ids[at:at + block], "<u4").tolist()
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, tokens)))
        yield state.decode(b"", final=True)


class _KnownPieces(dict):
    """Ids of pieces, worked out when first asked for; long pieces are not kept."""

    def __init__(self, bpe: ByteBPE) -> None:
        super().__init__()
        self.bpe = bpe

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode()
        ids = b"".join(struct.pack(f"<{len(tokens)}I", *tokens) for tokens in self.bpe.stable_tokens(raw))
        if len(raw) <= SHORT_BYTES:
            self[piece] = ids
        return ids


@lru_cache(maxsize=2)
def load_bpe(tokenizer_path: str) -> ByteBPE:
    """One encoder for all tasks that a Python worker runs."""
    return ByteBPE(tokenizer_path)


def _with_columns(df: DataFrame, source: str, types: dict[str, str], values: Callable) -> DataFrame:
    """Add columns that ``values`` works out from each row's ``source``, ROWS_AT_ONCE rows at a time."""
    kept = [c for c in df.columns if c not in types]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                new = zip(*map(values, part.column("_source").to_pylist()))
                columns = [pa.array(c, getattr(pa, types[name])()) for name, c in zip(types, new)]
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), *columns], [*kept, *types])

    schema = df.select(*kept).schema
    for name, kind in types.items():
        schema = schema.add(name, kind)
    return df.select(*kept, F.col(source).alias("_source")).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", out: str = "token_ids",
                 decoded: str | None = None) -> DataFrame:
    """Add the token ids of every whole text, as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizer file's own library without special
    tokens added; an added token's string in a text gives that token. NULL and
    empty texts have no ids. Texts of any length are encoded, window by window.
    With ``decoded``, a column of that name gets the text that the ids decode
    to, in the same pass. Columns of these names are replaced; all others and
    all rows stay.
    """
    def values(value: str | None) -> tuple:
        bpe = load_bpe(tokenizer_path)
        ids = b"".join(bpe.encode(value or ""))
        return (ids, "".join(bpe.decode(ids))) if decoded else (ids,)

    return _with_columns(docs, text, {out: "binary"} | ({decoded: "string"} if decoded else {}), values)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids; NULL ids give an empty text, an unknown id fails.

    A column named ``out`` is replaced; all others and all rows stay.
    """
    return _with_columns(encoded, ids, {out: "string"},
                         lambda raw: ("".join(load_bpe(tokenizer_path).decode(raw or b"")),))
