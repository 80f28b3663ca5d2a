"""Personal data in texts: exact patterns, and a conditional random field for other spellings.

The patterns find e-mail addresses, IPv4 addresses, payment cards and international phone
numbers. A linear-chain conditional random field reads the words around digits and signs by their
shape and adds what the patterns miss: access keys, passwords and tokens, national phone numbers,
IPv6 addresses. It learns from a small table of labelled sentences. Plain words are never
personal data here, so the chain falls apart at them into short runs, which are decoded together.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone", "secret")
_OUTSIDE = 0
#: Words, with padding, whose labels are decoded at once; a longer run is decoded by itself.
BATCH_WORDS = 1 << 16

# Patterns read every character a bounded number of times, however long a word or a number is.
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_MARKS = re.compile(r"[0-9@=]+")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """E-mail addresses, leftmost first: a domain after ``@`` and all that may stand before it."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def _is_byte(number: str) -> bool:
    digits = number.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def pattern_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) by kind, then start; ends are exclusive, places count characters."""
    found: list[Span] = []
    if "@" in text:
        found += _emails(text)
    if _DIGITS.search(text):
        if "." in text:
            found += [("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = re.sub(r"[ -]", "", m[0]) if m.end() - m.start() >= 13 else ""
            if 13 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGITS.findall(m[0])) <= 15]
    return found


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring words that hold a digit, ``@`` or ``=``; a run ends at any other word."""
    runs: list[list[tuple[int, int]]] = []
    end = -1
    for mark in _MARKS.finditer(text):
        if mark.start() < end:
            continue
        start = mark.start()
        while start and not text[start - 1].isspace():
            start -= 1
        last, end = end, mark.end()
        while end < len(text) and not text[end].isspace():
            end += 1
        if runs and text[last:start].isspace() and "\n" not in text[last:start]:
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return runs


def _shape(word: str) -> str:
    return re.sub(r"[a-z]+", "x", re.sub(r"[A-Z]+", "X", re.sub(r"[0-9]+", "9", word)))


def word_features(text: str, start: int, end: int) -> list[str]:
    """Features of one word: its shape and digits, and the word before it."""
    word = text[start:end]
    core = word.strip(".,;:!?\"'()")
    digits = "".join(_DIGITS.findall(core))
    before = text[max(0, start - 24):start].split()
    mixed = len(core) >= 16 and core.isalnum() and not core.isdigit() and not core.isalpha()
    return [
        "bias", "shape " + _shape(core)[:12], f"digits {min(len(digits), 20)}",
        "only digits" if core.isdigit() else "other signs", f"long mix {mixed}", f"upper {core.isupper()}",
        "starts " + re.sub(r"[0-9]", "9", core[:4]), f"valid card {len(digits) >= 13 and luhn(digits)}",
        f"signs {''.join(sorted(set(re.sub(r'[A-Za-z0-9]', '', core))))[:4]}",
        "before " + re.sub(r"[0-9]+", "9", (before[-1] if before else "").lower().strip(".,;:\"'")),
    ]


def labelled_sentences(n: int = 600, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """The small labelled table: made-up sentences with made-up personal data, and look-alikes."""
    rng = random.Random(seed)
    digit = lambda k: "".join(rng.choices("0123456789", k=k))
    name = lambda k: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=k))
    hexa = lambda k: "".join(rng.choices("0123456789abcdef", k=k))
    upper = lambda k: "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=k))

    def card(valid: bool) -> str:
        while luhn(number := rng.choice("3456") + digit(15)) != valid:
            pass
        return number

    makers = [
        ("secret", lambda: "AKIA" + upper(16)), ("secret", lambda: "password=" + hexa(rng.randint(8, 24))),
        ("secret", lambda: f'"{hexa(rng.choice([32, 40, 64]))}"'), ("secret", lambda: f"api_key={hexa(32)}"),
        ("phone", lambda: f"({digit(3)}) {digit(3)}-{digit(4)}"), ("phone", lambda: f"{digit(3)}-{digit(3)}-{digit(4)}"),
        ("phone", lambda: f"+{rng.randint(1, 9)} ({digit(3)}) {digit(3)}-{digit(4)}"),
        ("email", lambda: f"{name(6)}.{digit(2)}@{name(5)}.example.com"), ("card", lambda: card(True)),
        ("ip", lambda: ".".join(str(rng.randint(1, 254)) for _ in range(4))), ("ip", lambda: ":".join(hexa(4) for _ in range(8))),
        *[("", maker) for maker in (
            lambda: card(False), lambda: digit(rng.randint(1, 8)), lambda: f"{digit(1)}.{digit(1)}", lambda: f"{digit(2)}.{digit(2)}",
            lambda: f"20{digit(2)}-{digit(2)}-{digit(2)}", lambda: f"{digit(2)}:{digit(2)}", lambda: f"{digit(2)}%",
            lambda: f"x={digit(1)}", lambda: f"{name(4)}{digit(1)}", lambda: "@" + name(7), lambda: f"{digit(1)},{digit(3)}")],
    ]
    table = []
    for _ in range(n):
        text, spans = "", []
        for _ in range(rng.randint(1, 3)):
            text += " ".join(name(rng.randint(2, 8)) for _ in range(rng.randint(1, 4))) + " "
            kind, maker = rng.choice(makers)
            value = maker()
            if value[0] == '"':
                text += "token = "
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rng.choice(["", "", ".", ","]) + " "
        table.append((text + name(5), spans))
    return table


@dataclass(frozen=True)
class ChainModel:
    """Weights of a linear-chain conditional random field: per feature and label, and per label pair."""

    index: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, features: list[str]) -> np.ndarray:
        """What a word's features say for each label."""
        return self.emission[[self.index[f] for f in features if f in self.index]].sum(axis=0)

    def decode(self, runs: list[np.ndarray]) -> list[np.ndarray]:
        """Most likely labels of each run of words, given by their scores; all runs step by step."""
        n, longest = len(runs), max(map(len, runs))
        scores = np.zeros((n, longest, self.emission.shape[1]))
        mask = np.zeros((n, longest), dtype=bool)
        for i, run in enumerate(runs):
            scores[i, :len(run)], mask[i, :len(run)] = run, True
        best, back = scores[:, 0], np.zeros(scores.shape, np.int64)
        for t in range(1, longest):
            through = best[:, :, None] + self.transition
            back[:, t] = np.where(mask[:, t, None], through.argmax(axis=1), np.arange(len(self.transition)))
            best = np.where(mask[:, t, None], through.max(axis=1) + scores[:, t], best)
        labels = np.zeros((n, longest), np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(longest - 1, 0, -1):
            labels[:, t - 1] = back[np.arange(n), t, labels[:, t]]
        return [row[:len(run)] for row, run in zip(labels, runs)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def train_chain(table: list[tuple[str, list[Span]]], steps: int = 150, rate: float = 0.3, ridge: float = 0.01) -> ChainModel:
    """Fit by gradient ascent on the likelihood of the table's label sequences (text, spans)."""
    runs, labels = [], []
    for text, spans in table:
        for run in marked_runs(text):
            runs.append([word_features(text, a, b) for a, b in run])
            labels.append([next((1 + KINDS.index(k) for k, s, e in spans if s < b and a < e), _OUTSIDE) for a, b in run])
    index = {f: i for i, f in enumerate(sorted({f for run in runs for word in run for f in word}))}
    k, longest, n = 1 + len(KINDS), max(map(len, runs)), len(runs)
    place = np.array([(i, t, index[f]) for i, run in enumerate(runs) for t, word in enumerate(run) for f in word]).T
    gold = np.zeros((n, longest, k))
    mask = np.zeros((n, longest), dtype=bool)
    for i, own in enumerate(labels):
        gold[i, np.arange(len(own)), own] = 1
        mask[i, :len(own)] = True
    gold_pairs = np.einsum("ntj,ntk->jk", gold[:, :-1], gold[:, 1:])
    emission, transition = np.zeros((len(index), k)), np.zeros((k, k))
    speed = [np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)]
    for _ in range(steps):
        scores = np.zeros((n, longest, k))
        np.add.at(scores, (place[0], place[1]), emission[place[2]])
        ahead, behind = [scores[:, 0]], [np.zeros((n, k))]
        for t in range(1, longest):
            new = _log_sum(ahead[-1][:, :, None] + transition, 1) + scores[:, t]
            ahead.append(np.where(mask[:, t, None], new, ahead[-1]))
        for t in range(longest - 1, 0, -1):
            new = _log_sum(transition + (scores[:, t] + behind[0])[:, None, :], 2)
            behind.insert(0, np.where(mask[:, t, None], new, behind[0]))
        total = _log_sum(ahead[-1], 1)
        chance = np.exp(np.stack(ahead, 1) + np.stack(behind, 1) - total[:, None, None]) * mask[:, :, None]
        pairs = np.zeros((k, k))
        for t in range(1, longest):
            joint = ahead[t - 1][:, :, None] + transition + (scores[:, t] + behind[t])[:, None, :] - total[:, None, None]
            pairs += np.exp(joint[mask[:, t]]).sum(axis=0)
        slope = np.zeros_like(emission)
        np.add.at(slope, place[2], (gold - chance)[place[0], place[1]])
        for weights, change, seen in ((emission, slope - ridge * emission, speed[0]), (transition, gold_pairs - pairs - ridge * transition, speed[1])):
            seen += change ** 2
            weights += rate * change / np.sqrt(seen)
    return ChainModel(index, emission, transition)


def _batches(places: list[tuple[int, list[tuple[int, int]]]]) -> Iterator[list[tuple[int, list[tuple[int, int]]]]]:
    """Runs of similar length together, so that padding them to the longest takes bounded room."""
    part: list[tuple[int, list[tuple[int, int]]]] = []
    for place in sorted(places, key=lambda x: len(x[1])):
        if part and (len(part) + 1) * len(place[1]) > BATCH_WORDS:
            yield part
            part = []
        part.append(place)
    if part:
        yield part


def added_spans(texts: list[str], known: list[list[Span]], model: ChainModel) -> list[list[Span]]:
    """Spans that the model finds in each text beside the known ones, without touching those."""
    places = [(i, run) for i, text in enumerate(texts) for run in marked_runs(text)]
    found: list[list[Span]] = [[] for _ in texts]
    taken = []
    for spans in known:  # starts in order, and how far the spans up to each reach
        ordered = sorted((s, e) for _, s, e in spans)
        taken.append(([s for s, _ in ordered], list(accumulate((e for _, e in ordered), max))))
    for part in _batches(places):
        decoded = model.decode([np.array([model.scores(word_features(texts[i], a, b)) for a, b in run]) for i, run in part])
        for (i, run), labels in zip(part, decoded):
            last = _OUTSIDE
            starts, reach = taken[i]
            for (a, b), label in zip(run, labels.tolist()):
                while b > a and texts[i][b - 1] in ".,;:!?\"'":
                    b -= 1
                while a < b and texts[i][a] in "\"'":
                    a += 1
                before = bisect_left(starts, b)
                if label == _OUTSIDE or a == b or before and reach[before - 1] > a:
                    last = _OUTSIDE
                elif label == last:
                    found[i][-1] = (found[i][-1][0], found[i][-1][1], b)
                else:
                    found[i].append((KINDS[label - 1], a, b))
                    last = label
    return found


def in_order(spans: list[Span]) -> str:
    """``kind:start:end`` by kind and start, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1], x[2])))


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def find_personal_data(documents: DataFrame, model: ChainModel, *columns: str, redacted: bool = False) -> DataFrame:
    """``columns`` of ``documents`` with counts per pattern, ``base_sha256`` and all ``spans``.

    The counts and the hash cover the patterns' spans, ``spans`` also the model's. With
    ``redacted`` a column ``redacted`` holds the text without personal data, null for null. A null
    text counts as empty elsewhere. Repeated rows are each returned, an empty table gives an empty
    result, and other columns may have any names but those of the result.
    """
    given = documents.select(*columns, "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch = whole.slice(first, 256)
                raw = batch.column(len(columns)).to_pylist()
                texts = [x or "" for x in raw]
                base = [pattern_spans(x) for x in texts]
                every = [a + b for a, b in zip(base, added_spans(texts, base, model))]
                new = {f"n_{kind}": pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in KINDS[:4]}
                new["base_sha256"] = pa.array([hashlib.sha256(in_order(x).encode()).hexdigest() for x in base])
                new["spans"] = pa.array(map(in_order, every))
                if redacted:
                    new["redacted"] = pa.array([None if x is None else redact(x, s) for x, s in zip(raw, every)], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:len(columns)], *new.values()], names=[*columns, *new])

    kept = "".join(f"`{n}` {t}, " for n, t in given.dtypes[:-1])
    return given.mapInArrow(run, kept + "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
                            + (", redacted string" if redacted else ""))
