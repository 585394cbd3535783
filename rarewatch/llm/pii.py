"""Personal data in text: fixed patterns, and a bidirectional LSTM with a CRF on top.

The patterns find e-mail and IP addresses, card and phone numbers. A tagger
that reads characters learns from such labelled spans and finds further ones
that the patterns miss, such as phone numbers without a plus sign or card
numbers with dots between their groups. It reads overlapping windows; each character
takes its tag from the window in which it stands nearest to the middle, and
spans are put together over the whole text.

A span holds a digit or an at-sign by definition, so windows without either
are not read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]+")

WINDOW, STRIDE = 64, 32
HIDDEN = 16
TAGS = len(KINDS) + 1
#: Texts with a digit or at-sign that a fit reads at most, chosen by hash.
FIT_TEXTS = 3000
#: Windows that a fit uses at most.
FIT_WINDOWS = 6000
_STEPS, _BATCH, _RATE = 300, 128, 0.02
_WINDOWS_AT_ONCE = 4096

#: Characters the tagger tells apart; all others count as one class each for letters and the rest.
_MARKS = "@.-+()_% \n:,/"
_CLASSES = np.full(0x110001, len(_MARKS) + 4, np.int8)
_CLASSES[[*range(ord("a"), ord("z") + 1), *range(0xC0, 0x250)]] = len(_MARKS)
_CLASSES[ord("A"):ord("Z") + 1] = len(_MARKS) + 1
_CLASSES[ord("0"):ord("9") + 1] = len(_MARKS) + 2
_CLASSES[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS))
_PAD = len(_MARKS) + 3


def _passes_luhn(number: str) -> bool:
    digits = [int(c) for c in reversed(number)]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Matches of the address pattern, found from their at-signs outwards."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, free))
        else:
            free = max(free, at + 1)
        at = text.find("@", free)
    return found


def _is_card(found: str) -> bool:
    digits = re.sub("[^0-9]", "", found) if len(found) >= 13 else ""
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every match of the fixed patterns, by kind and start."""
    spans = [(0, *m) for m in _emails(text)]
    if not re.search("[0-9]", text):
        return spans
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(
        len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0])]
    spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return spans


def _codes(text: str) -> np.ndarray:
    return _CLASSES[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]


def _windows(text: str) -> list[int]:
    """Starts of the windows, STRIDE apart, that hold a digit or at-sign."""
    starts: set[int] = set()
    for m in _TRIGGER.finditer(text):
        starts.update(range(max(0, (m.start() - WINDOW) // STRIDE + 1), (m.end() - 1) // STRIDE + 1))
    return sorted(s * STRIDE for s in starts)


def _window_codes(text: str, starts: list[int]) -> np.ndarray:
    padded = np.concatenate([_codes(text), np.full(WINDOW, _PAD, np.int8)])
    return padded[np.array(starts)[:, None] + np.arange(WINDOW)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _read(codes: np.ndarray, inputs: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, list]:
    """One LSTM over ``codes`` (window, place): its outputs by place, and what its gradient needs."""
    h = c = np.zeros((len(codes), HIDDEN), np.float32)
    out, kept = np.empty((codes.shape[1], len(codes), HIDDEN), np.float32), []
    for t in range(codes.shape[1]):
        gates = inputs[codes[:, t]] + h @ recurrent
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, old = h, c
        c = f * c + i * g
        squashed = np.tanh(c)
        h = out[t] = o * squashed
        kept.append((before, old, i, f, o, g, squashed))
    return out, kept


def _unread(codes: np.ndarray, recurrent: np.ndarray, kept: list, by_out: np.ndarray,
            inputs_shape: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of an LSTM's input and recurrent weights from those of its outputs."""
    by_inputs, by_recurrent = np.zeros(inputs_shape, np.float32), np.zeros_like(recurrent)
    by_h = by_c = np.zeros_like(by_out[0])
    for t in reversed(range(codes.shape[1])):
        before, old, i, f, o, g, squashed = kept[t]
        by_h = by_h + by_out[t]
        by_c = by_c + by_h * o * (1 - squashed ** 2)
        gates = np.hstack([by_c * g * i * (1 - i), by_c * old * f * (1 - f),
                           by_h * squashed * o * (1 - o), by_c * i * (1 - g ** 2)])
        by_recurrent += before.T @ gates
        by_inputs += (np.arange(inputs_shape[0])[:, None] == codes[:, t]).astype(np.float32) @ gates
        by_h, by_c = gates @ recurrent.T, by_c * f
    return by_inputs, by_recurrent


@dataclass(frozen=True)
class Tagger:
    """Weights of the two LSTMs, of the tags' scores and of the transitions between tags."""

    weights: list[np.ndarray]

    @classmethod
    def untrained(cls, seed: int = 2) -> Tagger:
        rng = np.random.default_rng(seed)
        shapes = [(len(_MARKS) + 5, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN + 1, TAGS), (TAGS, TAGS)]
        return cls([rng.normal(0, 0.2, s).astype(np.float32) for s in shapes])

    def _scores(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, kept = _read(codes, *self.weights[:2])
        back, kept_back = _read(codes[:, ::-1], *self.weights[2:4])
        both = np.concatenate([ahead, back[::-1], np.ones((*ahead.shape[:2], 1), np.float32)], axis=2)
        return both @ self.weights[4], both, kept, kept_back

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean negative log-likelihood of the tag sequences."""
        scores, both, kept, kept_back = self._scores(codes)
        moves, length = self.weights[5], codes.shape[1]
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
            behind[-t - 1] = _log_sum(moves + (scores[-t] + behind[-t])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        by_scores = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1][..., None] + moves + (scores + behind)[1:, :, None, :]
                       - total[:, None, None]).sum(axis=(0, 1))
        gold = np.eye(TAGS, dtype=np.float32)[tags.T]
        by_scores -= gold
        pairs -= np.einsum("tbi,tbj->ij", gold[:-1], gold[1:])
        by_both = by_scores @ self.weights[4].T
        one = _unread(codes, self.weights[1], kept, by_both[..., :HIDDEN], self.weights[0].shape)
        two = _unread(codes[:, ::-1], self.weights[3], kept_back, by_both[::-1, :, HIDDEN:2 * HIDDEN],
                      self.weights[2].shape)
        by_output = np.einsum("tbh,tbk->hk", both, by_scores)
        return [g / len(codes) for g in (*one, *two, by_output, pairs)]

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest tag sequence of each window."""
        scores, moves = self._scores(codes)[0], self.weights[5]
        best, choice = scores[0], np.empty(scores.shape, np.int8)
        for t in range(1, len(scores)):
            ways = best[:, :, None] + moves
            choice[t] = ways.argmax(axis=1)
            best = scores[t] + ways.max(axis=1)
        tags = np.empty(codes.shape, np.int8)
        tags[:, -1] = best.argmax(axis=1)
        rows = np.arange(len(codes))
        for t in range(len(scores) - 1, 0, -1):
            tags[:, t - 1] = choice[t][rows, tags[:, t]]
        return tags


def fit_tagger(codes: np.ndarray, tags: np.ndarray, steps: int = _STEPS, seed: int = 2) -> Tagger:
    """Train on windows of character classes and their tags by Adam."""
    tagger, rng = Tagger.untrained(seed), np.random.default_rng(seed)
    if not len(codes):
        return tagger
    mean, square = ([np.zeros_like(w) for w in tagger.weights] for _ in range(2))
    for step in range(1, steps + 1):
        pick = rng.integers(0, len(codes), _BATCH)
        rate = _RATE * (1 - step / (steps + 1))
        for k, g in enumerate(tagger.gradients(codes[pick], tags[pick])):
            g = np.clip(g, -5, 5)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g ** 2
            tagger.weights[k] -= rate * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
    return tagger


def _labelled(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Windows of a text with their tags.

    Every other match is shown in a spelling that the patterns miss: phone
    numbers without their plus sign, card numbers with dots between the groups.
    """
    spans, shown = base_spans(text), list(text)
    tags = np.zeros(len(text) + WINDOW, np.int8)
    for kind, start, end in spans:
        tags[start:end] = kind + 1
    cuts = [start for kind, start, _ in spans[::2] if KINDS[kind] == "phone"]
    for kind, start, end in spans[::2]:
        if KINDS[kind] == "card":
            shown[start:end] = re.sub("[ -]", ".", text[start:end])
    for start in cuts:
        shown[start] = ""
    text, tags = "".join(shown), np.delete(tags, cuts)
    starts = _windows(text)
    if not starts:
        return np.zeros((0, WINDOW), np.int8), np.zeros((0, WINDOW), np.int8)
    return _window_codes(text, starts), np.pad(tags, (0, WINDOW))[np.array(starts)[:, None] + np.arange(WINDOW)]


def fit_personal_data(docs: DataFrame, fit_texts: int = FIT_TEXTS) -> Tagger:
    """Train a tagger on the pattern matches in at most ``fit_texts`` texts that may hold some."""
    rows = (docs.where(F.col("text").rlike("[0-9]{2}|@")).select("text").distinct()
            .orderBy(F.xxhash64("text"), "text").limit(fit_texts))

    @F.pandas_udf("array<struct<codes:binary,tags:binary>>")
    def windows(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"codes": c.tobytes(), "tags": g.tobytes()} for c, g in zip(*_labelled(t))])

    found = (rows.select(F.explode(windows("text")).alias("w")).select("w.*").distinct()
             .orderBy(F.xxhash64("codes", "tags"), "codes").limit(FIT_WINDOWS).collect())
    join = lambda c: np.frombuffer(b"".join(r[c] for r in found), np.int8).reshape(-1, WINDOW)
    return fit_tagger(join("codes"), join("tags"))


def _tagged_spans(text: str, starts: list[int], tags: np.ndarray) -> list[tuple[int, int, int]]:
    """Spans of equal tags over the whole text, each character tagged by its most central window."""
    size = starts[-1] + WINDOW
    merged, distance = np.zeros(size + 1, np.int8), np.full(size + 1, WINDOW)
    from_middle = np.abs(np.arange(WINDOW) - (WINDOW - 1) / 2).astype(int)
    for start, row in zip(starts, tags):
        part = slice(start, start + WINDOW)
        nearer = from_middle < distance[part]
        merged[part][nearer] = row[nearer]
        distance[part][nearer] = from_middle[nearer]
    merged[len(text):] = 0
    edges = np.flatnonzero(np.diff(merged, prepend=0))
    spans = []
    for start, end in zip(edges, edges[1:]):
        if merged[start]:
            part = text[start:end]
            start, end = start + len(part) - len(part.lstrip()), end - len(part) + len(part.rstrip())
            spans.append((int(merged[start]) - 1, int(start), int(end)))
    return spans


def _plausible(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a tagged span can be what its tag says; a card number must be whole and pass its check digit."""
    found = text[start:end]
    if KINDS[kind] == "card":
        return _is_card(found) and not re.search("[0-9]", text[max(start - 1, 0):start] + text[end:end + 1])
    digits = sum(c.isdigit() for c in found)
    return "@" in found[1:-1] if kind == 0 else digits >= (4 if kind == 1 else 7)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``base_personal`` and ``personal`` to every row: arrays of kind, start and end.

    Offsets count code points; ends are exclusive; both are sorted by kind as in
    KINDS, then start. ``base_personal`` are the matches of the fixed patterns;
    ``personal`` adds what the tagger finds apart from them. NULL texts have
    none. Existing columns of those names are replaced.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    @F.pandas_udf(f"base {span}, every {span}")
    def scan(texts: pd.Series) -> pd.DataFrame:
        texts = texts.fillna("").tolist()
        starts = [_windows(t) for t in texts]
        read = [i for i, s in enumerate(starts) if s]
        tags = {}
        group: list[int] = []
        for i in read:
            group.append(i)
            if i == read[-1] or sum(len(starts[g]) for g in group) >= _WINDOWS_AT_ONCE:
                codes = np.concatenate([_window_codes(texts[g], starts[g]) for g in group])
                decoded = np.concatenate([shared.value.decode(codes[a:a + _WINDOWS_AT_ONCE])
                                          for a in range(0, len(codes), _WINDOWS_AT_ONCE)])
                tags.update(zip(group, np.split(decoded, np.cumsum([len(starts[g]) for g in group])[:-1])))
                group = []
        rows = []
        for i, text in enumerate(texts):
            base = base_spans(text)
            more = [(k, a, b) for k, a, b in (_tagged_spans(text, starts[i], tags[i]) if starts[i] else [])
                    if _plausible(k, text, a, b) and not any(s < b and a < e for _, s, e in base)]
            rows.append([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
                         for spans in (base, sorted(base + more))])
        return pd.DataFrame(rows, columns=["base", "every"])

    return (docs.withColumn("_found", scan("text")).withColumn("base_personal", F.col("_found.base"))
            .withColumn("personal", F.col("_found.every")).drop("_found"))
