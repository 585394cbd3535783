"""Search for credentials: fixed patterns, and formats learned as probabilistic automata.

The patterns find assignments to secret-like names, access keys and long hex
strings. Their matches also serve as labelled credentials for grammar
inference: the strings of a kind form a prefix tree whose states are merged
while their counts are statistically compatible (Carrasco and Oncina's ALERGIA,
1994). Spark counts the tree over all credentials of all texts; only its states
reach the driver, where they are merged. The resulting automaton gives any
string a likelihood. Every token of every text that is as long as a labelled
value can be is scored against ordinary tokens, so keys of a known format are
found where no telltale name stands before them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.llm.storage import stored

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Characters in a value assigned to a secret-like name, at least.
LEAST_VALUE = 6
#: Tokens that the automata score: whatever can be an assigned value.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_VALUE)
_PART = re.compile(r"[^.]{%d,}" % LEAST_VALUE)
#: Tokens whose format a task remembers, as most words come again and again.
_REMEMBERED = 1 << 17

#: States of a prefix tree at most: the prefixes that most credentials share. All credentials are counted on them.
MOST_STATES = 20_000
#: Strictness of the test that keeps two states apart (Hoeffding bound).
MERGE_ALPHA = 0.05
#: Log-likelihood per character by which a format must beat ordinary text.
LEAST_GAIN = 0.5


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every match of the fixed patterns, sorted."""
    spans = []
    lowered = text.lower() if "=" in text or ":" in text else ""
    if any(k in lowered for k in ("passw", "secret", "token", "api")):
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 20]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(spans)


def _symbol(char: str) -> str:
    """Characters by class: digits, hex letters, other letters by case, marks as they are."""
    if char.isdigit():
        return "0"
    if "a" <= char <= "f":
        return "a"
    if "A" <= char <= "F":
        return "A"
    return "z" if char.islower() else "Z" if char.isupper() else char


_SYMBOLS = {ord(c): _symbol(c) for c in map(chr, range(33, 127))}
_CLASS_SIZE = Counter(_SYMBOLS.values())
END = ""
#: Symbols of key characters by number; 0 stands for whatever separates tokens.
_NUMBERED = [" ", *sorted({_SYMBOLS[c] for c in range(33, 127) if re.match(r"[A-Za-z0-9+/_.=-]", chr(c))})]
_NUMBERS = np.array([_NUMBERED.index(_SYMBOLS[c]) if _SYMBOLS.get(c) in _NUMBERED else 0 for c in range(128)], np.uint8)
#: Texts whose symbols are counted at a time.
_TOGETHER = 256


@dataclass(frozen=True)
class Automaton:
    """``moves[state][symbol]`` is the next state and the log chance of going there.

    A state's chance of ending is stored under the empty symbol.
    """

    moves: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, string: str) -> float:
        """Log chance of the string; minus infinity where the format forbids it."""
        state, total = 0, 0.0
        for symbol in string.translate(_SYMBOLS):
            if symbol not in self.moves[state]:
                return -math.inf
            state, chance = self.moves[state][symbol]
            total += chance - math.log(_CLASS_SIZE[symbol])
        return total + self.moves[state].get(END, (0, -math.inf))[1]


Tree = list[dict[str, int]]


def count_steps(tree: Tree, strings: Iterable[str]) -> Counter:
    """How often the strings leave each state of a prefix tree by each symbol, or end there.

    Where the tree has no state for a prefix, because hardly any string shares
    it, nothing tells that state from others: the rest of the string is read
    from the first state again.
    """
    steps: Counter = Counter()
    for string in strings:
        state = 0
        for symbol in string.translate(_SYMBOLS):
            steps[state, symbol] += 1
            state = tree[state].get(symbol, 0)
        steps[state, END] += 1
    return steps


def infer_automaton(strings: Iterable[str], alpha: float = MERGE_ALPHA) -> Automaton:
    """The automaton of strings that fit in memory, from the tree of all their prefixes."""
    strings, tree = list(strings), [{}]
    for string in strings:
        state = 0
        for symbol in string.translate(_SYMBOLS):
            if symbol not in tree[state]:
                tree[state][symbol] = len(tree)
                tree.append({})
            state = tree[state][symbol]
    return merge_states(tree, count_steps(tree, strings), alpha)


def merge_states(next_: Tree, steps: dict[tuple[int, str], int], alpha: float = MERGE_ALPHA) -> Automaton:
    """Merge the compatible states of a prefix tree, nearest to the root first."""
    taken: list[Counter] = [Counter() for _ in next_]
    count, ending = [0] * len(next_), [0] * len(next_)
    for (state, symbol), times in sorted(steps.items()):
        count[state] += times
        if symbol == END:
            ending[state] += times
        else:
            taken[state][symbol] += times
            next_[state].setdefault(symbol, 0)
    bound = math.sqrt(0.5 * math.log(2 / alpha))

    def differ(x: int, of_x: int, y: int, of_y: int) -> bool:
        return abs(x / of_x - y / of_y) > bound * (of_x ** -0.5 + of_y ** -0.5)

    def compatible(a: int, b: int) -> bool:
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            if not count[a] or not count[b]:
                continue
            if differ(ending[a], count[a], ending[b], count[b]) or any(
                    differ(taken[a][s], count[a], taken[b][s], count[b]) for s in {*taken[a], *taken[b]}):
                return False
            pairs += [(next_[a][s], next_[b][s]) for s in next_[a].keys() & next_[b].keys() if next_[b][s]]
        return True

    def fold(a: int, b: int) -> None:
        """Add the tree below ``b`` to ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            count[a] += count[b]
            ending[a] += ending[b]
            taken[a].update(taken[b])
            for symbol, child in next_[b].items():
                if symbol not in next_[a]:
                    next_[a][symbol] = child
                elif child:
                    pairs.append((next_[a][symbol], child))

    kept, waiting = [0], [(0, s) for s in sorted(next_[0])]
    while waiting:
        parent, symbol = waiting.pop(0)
        state = next_[parent][symbol]
        if state in kept:
            continue
        for other in kept:
            if compatible(other, state):
                next_[parent][symbol] = other
                fold(other, state)
                waiting += [(other, s) for s in sorted(next_[other])
                            if next_[other][s] not in kept and (other, s) not in waiting]
                break
        else:
            kept.append(state)
            waiting += [(state, s) for s in sorted(next_[state])]
    number = {state: i for i, state in enumerate(kept)}
    moves = []
    for state in kept:
        out = {s: (number[next_[state][s]], math.log(n / count[state])) for s, n in taken[state].items()}
        if ending[state]:
            out[END] = (0, math.log(ending[state] / count[state]))
        moves.append(out)
    return Automaton(moves)


@dataclass(frozen=True)
class SecretModel:
    """One automaton per kind that had examples, and one for ordinary tokens."""

    formats: dict[int, Automaton]
    ordinary: Counter

    def kind(self, token: str) -> int | None:
        """The likeliest format of a token, if it clearly beats ordinary text."""
        scores = [(a.log_likelihood(token), -k) for k, a in self.formats.items()]
        best, kind = max(scores, default=(-math.inf, 0))
        if best == -math.inf:
            return None
        symbols = token.translate(_SYMBOLS)
        total = sum(self.ordinary.values())
        plain = 0.0
        for pair in zip(" " + symbols, symbols):
            seen = self.ordinary[pair] + 0.5
            plain += math.log(seen / (self.ordinary[pair[0]] + 0.5 * len(_CLASS_SIZE)) / _CLASS_SIZE[pair[1]]) \
                if total else -math.log(94)
        return -kind if best - plain >= LEAST_GAIN * len(token) else None


def _value(text: str, kind: int, start: int, end: int) -> str:
    """The credential itself, without the name it is assigned to."""
    return _ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]


def _pairs(texts: list[str]) -> Counter:
    """How often each symbol follows another in the tokens of some texts; a token's first one follows a space."""
    numbers = _NUMBERS[np.frombuffer(_HEX.sub(" ", " ".join(["", *texts])).encode("ascii", "replace"), np.uint8)]
    size = len(_NUMBERED)
    times = np.bincount(numbers[:-1].astype(np.int16) * size + numbers[1:], minlength=size * size)
    return Counter({_NUMBERED[at // size] + _NUMBERED[at % size]: int(times[at])
                    for at in np.flatnonzero(times) if at % size})


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The credentials in texts by kind, and without a kind the pairs of symbols, each with its count."""
    for batch in batches:
        found: Counter = Counter()
        for at in range(0, len(batch), _TOGETHER):
            texts = batch["text"].iloc[at:at + _TOGETHER].tolist()
            found.update((k, _value(t, k, a, b)) for t in texts for a, k, b in base_spans(t))
            for pair, times in _pairs(texts).items():
                found[-1, pair] += times
        yield pd.DataFrame([(*key, times) for key, times in found.items()], columns=["kind", "value", "times"])


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every prefix of every value, named by a rolling hash, with its count."""
    for batch in batches:
        found: Counter = Counter()
        for value in batch["value"]:
            node = 1
            for depth, symbol in enumerate(value.translate(_SYMBOLS), start=1):
                parent, node = node, (node * 1_000_003 + ord(symbol)) % ((1 << 61) - 1)
                found[depth, parent, symbol, node] += 1
        yield pd.DataFrame([(*key, times) for key, times in found.items()],
                           columns=["depth", "parent", "symbol", "node", "times"])


def learn_format(values: DataFrame) -> Automaton:
    """The automaton of all strings in the column ``value``, however many there are."""
    shared = (values.mapInPandas(_prefixes, "depth int, parent long, symbol string, node long, times long")
              .groupBy("depth", "parent", "symbol", "node").agg(F.sum("times").alias("times")).where("times > 1")
              .orderBy(F.desc("times"), "depth", "node").limit(MOST_STATES).collect())
    number = {1: 0} | {row["node"]: state for state, row in enumerate(shared, start=1)}
    tree: Tree = [{} for _ in number]
    for row in shared:
        tree[number[row["parent"]]][row["symbol"]] = number[row["node"]]

    def steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(*key, times) for key, times in count_steps(tree, batch["value"]).items()],
                               columns=["state", "symbol", "times"])

    counted = (values.mapInPandas(steps, "state int, symbol string, times long")
               .groupBy("state", "symbol").agg(F.sum("times").alias("times")).collect())
    return merge_states(tree, {(row["state"], row["symbol"]): row["times"] for row in counted})


def fit_secrets(docs: DataFrame) -> SecretModel:
    """Learn the formats from all credentials that the patterns find, and what is ordinary from all texts.

    Equal texts, and equal credentials of a kind, count once.
    """
    examples = stored(docs.where("text is not null").select("text").distinct()
                      .mapInPandas(_examples, "kind int, value string, times long")
                      .groupBy("kind", "value").agg(F.sum("times").alias("times")), "examples")
    kinds = sorted(row["kind"] for row in examples.where("kind >= 0").select("kind").distinct().collect())
    formats = {k: learn_format(examples.where(F.col("kind") == k).select("value")) for k in kinds}
    ordinary: Counter = Counter()
    for row in examples.where("kind < 0").collect():
        before, symbol = row["value"]
        ordinary[before, symbol] += row["times"]
        ordinary[before] += row["times"]
    return SecretModel(formats, ordinary)


def _readings(token: str) -> list[tuple[int, int]]:
    """Where a key can stand in a token: without dots at its ends, the whole, or between dots."""
    if "." not in token:
        return [(0, len(token))]
    start = len(token) - len(token.lstrip("."))
    inner = (start, max(start, len(token.rstrip("."))))
    places = [inner, (0, len(token)), *(m.span() for m in _PART.finditer(token))]
    return [(a, b) for a, b in dict.fromkeys(places) if b - a >= LEAST_VALUE]


def learned_spans(text: str, base: list[tuple[int, int, int]], kind: Callable[[str], int | None],
                  ) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every token, or part of one, that has a kind and overlaps no span of ``base``."""
    taken = list(base)
    for m in _CANDIDATE.finditer(text):
        token, at = m[0], m.start()
        for a, b in _readings(token):
            found = kind(token[a:b])
            if found is not None and not any(s < at + b and at + a < e for s, _, e in taken):
                taken.append((at + a, found, at + b))
    return taken[len(base):]


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Add ``base_secrets`` and ``secrets`` to every row: arrays of kind, start and end.

    Offsets count code points; ends are exclusive. ``base_secrets`` are the
    matches of the fixed patterns, sorted by start, then kind. ``secrets`` adds
    tokens that an automaton recognises and no pattern overlaps. NULL texts
    have none. Existing columns of those names are replaced.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"base {span}, every {span}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        kind, rows = lru_cache(_REMEMBERED)(shared.value.kind), []
        for text in texts:
            text = text or ""
            base = base_spans(text)
            added = learned_spans(text, base, kind)
            rows.append([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans]
                         for spans in (base, sorted(base + added))])
        return pd.DataFrame(rows, columns=["base", "every"])

    return (docs.withColumn("_found", scan("text")).withColumn("base_secrets", F.col("_found.base"))
            .withColumn("secrets", F.col("_found.every")).drop("_found"))
