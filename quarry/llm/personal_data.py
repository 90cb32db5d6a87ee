"""Personal data in texts: exact patterns, and what a semi-Markov random field adds.

The patterns find e-mail addresses, network addresses, card and phone numbers
that are well formed. The random field scores whole candidate spans by what they
look like (their length, signs, groups of digits and surroundings), and dynamic
programming picks the best boundaries and kinds together. It learns from the
patterns' own finds, without their exact rules, and so also takes spans that look
like them closely enough. Spans that a pattern has found always stay.

Every kind holds a digit or an at sign. So only runs of neighbouring words with
one of those can hold a span, and the field is solved run by run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# A match can only start where its first run of characters does, which the
# look-behinds say; so long runs without a match take linear time.
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
ATOM = re.compile(r"[0-9]+|[^\W\d_]+|\s|.", re.S)
# Most atoms in a span, and most distinct runs that the field learns from.
LONGEST = 16
EXAMPLES = 400

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, kind number, end) of all well-formed finds, in that order."""
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        host = HOST.match(text, at) if start < at else None
        if host:
            out.append((start, 0, host.end()))
        done = host.end() if host else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def signal_runs(text: str) -> Iterator[tuple[int, int]]:
    """Runs of words, one blank apart, that each hold a digit or an at sign."""
    done, hit = 0, SIGNAL.search(text)
    start = end = -1
    while hit:
        first, last = hit.start(), hit.end()
        while first > done and not text[first - 1].isspace():
            first -= 1
        while last < len(text) and not text[last].isspace():
            last += 1
        if start >= 0 and first == end + 1:
            end = last
        else:
            if start >= 0:
                yield start, end
            start, end = first, last
        done, hit = last, SIGNAL.search(text, last)
    if start >= 0:
        yield start, end


def shape(text: str) -> str:
    """The text with every digit as 9 and every letter as a: all that features see."""
    return re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", text))


@lru_cache(100_000)
def span_features(before: str, span: str, after: str) -> tuple[str, ...]:
    """What the whole span looks like, with the characters beside it."""
    digits = span.count("9")
    groups = [len(g) for g in re.findall("9+", span)]
    signs = sorted({c for c in span if c not in "9a"})
    return ("any", f"digits {min(digits, 20)}", *(f"sign {c}" for c in signs), f"last {span[-1]}",
            f"groups {min(len(groups), 6)}", f"longest group {min(max(groups, default=0), 20)}",
            f"letters {'a' in span}", f"dots {min(span.count('.'), 4)}", f"ats {min(span.count('@'), 2)}",
            f"before {before if not before.isspace() else ''}", f"after {after if not after.isspace() else ''}")


@dataclass
class SpanField:
    """Weights per kind and feature; what no span covers scores zero."""

    weights: dict[tuple[int, str], float]

    def spans(self, run: str) -> tuple[list[int], list[list[tuple[int, int, tuple[str, ...]]]]]:
        """Atom bounds of a run's shape, and per end atom its candidates (first atom, end, features)."""
        bounds = [0, *(m.end() for m in ATOM.finditer(run))]
        ends = []
        for j in range(1, len(bounds)):
            ends.append([(i, j, span_features(run[bounds[i] - 1:bounds[i]] if i else "", run[bounds[i]:bounds[j]],
                                              run[bounds[j]:bounds[j] + 1]))
                         for i in range(max(0, j - LONGEST), j)
                         if not run[bounds[i]].isspace() and not run[bounds[j] - 1].isspace()])
        return bounds, ends

    def score(self, kind: int, features: tuple[str, ...]) -> float:
        get = self.weights.get
        return sum(get((kind, f), 0.0) for f in features)

    def best(self, run: str) -> list[Span]:
        """The spans of the best segmentation of a run, given as its shape."""
        bounds, ends = self.spans(run)
        value, back = [0.0], [None]
        for j, candidates in enumerate(ends, 1):
            top, choice = value[j - 1], None
            for i, _, features in candidates:
                for kind in range(len(KINDS)):
                    total = value[i] + self.score(kind, features)
                    if total > top:
                        top, choice = total, (i, kind)
            value.append(top)
            back.append(choice)
        out, j = [], len(ends)
        while j:
            if back[j] is None:
                j -= 1
            else:
                i, kind = back[j]
                out.append((bounds[i], kind, bounds[j]))
                j = i
        return out[::-1]

    def learn(self, run: str, found: list[Span], rate: float) -> None:
        """One gradient step of the log likelihood of ``found`` being the run's segmentation."""
        bounds, ends = self.spans(run)
        n = len(ends)
        scores = {(i, j, k): self.score(k, f) for c in ends for i, j, f in c for k in range(len(KINDS))}
        by_end, by_start = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
        for (i, j, k), s in scores.items():
            by_end[j].append((i, s))
            by_start[i].append((j, s))
        forward, backward = np.zeros(n + 1), np.zeros(n + 1)
        for j in range(1, n + 1):
            forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[i] + s for i, s in by_end[j])])
        for i in range(n - 1, -1, -1):
            backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[j] + s for j, s in by_start[i])])
        true = set(found)
        for c in ends:
            for i, j, features in c:
                for k in range(len(KINDS)):
                    p = np.exp(forward[i] + scores[i, j, k] + backward[j] - forward[n])
                    step = rate * (((bounds[i], k, bounds[j]) in true) - float(p))
                    if abs(step) > 1e-4:
                        for f in features:
                            self.weights[k, f] = self.weights.get((k, f), 0.0) + step


def run_examples(text: str, spans: list[Span]) -> Iterator[tuple[str, str]]:
    """Each run's shape, and the pattern spans in it as start:kind:end."""
    for a, b in signal_runs(text):
        inside = [(s - a, k, e - a) for s, k, e in spans if a <= s and e <= b]
        yield shape(text[a:b]), ",".join(":".join(map(str, s)) for s in inside)


def train_field(docs: DataFrame, text: str = "text", examples: int = EXAMPLES, passes: int = 6) -> SpanField:
    """Learn from the ``examples`` commonest shapes of runs in all texts, weighed by their logarithm."""
    def shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x for t in batch.column(0) if (s := t.as_py()) for x in run_examples(s, pattern_spans(s)) if len(x[0]) <= 80]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["run", "spans"])

    common = (docs.select(text).mapInArrow(shapes, "run string, spans string").groupBy("run", "spans").count()
                  .orderBy(F.desc("count"), "run", "spans").limit(examples).collect())
    field = SpanField({})
    for step in range(passes):
        for row in common:
            spans = [tuple(map(int, s.split(":"))) for s in row["spans"].split(",") if s]
            field.learn(row["run"], spans, 0.1 * float(np.log1p(row["count"])) / (1 + step))
    return field


def find_spans(text: str, best) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and those with the field's other spans that touch none of them."""
    base = pattern_spans(text)
    more = []
    for a, b in signal_runs(text):
        more += [(a + s, k, a + e) for s, k, e in best(shape(text[a:b]))]
    taken = sorted((s, e) for s, _, e in base)
    free, i, reach = [], 0, 0
    for s, k, e in more:
        while i < len(taken) and taken[i][0] < e:
            reach, i = max(reach, taken[i][1]), i + 1
        if reach <= s:
            free.append((s, k, e))
    return base, sorted(base + free)


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in spans)


def personal_data(docs: DataFrame, field: SpanField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the well-formed finds by kind, and all spans.

    Columns: ``doc_id``, n_email, n_ip, n_card, n_phone (pattern finds), base_sha256
    (of those, written as below) and spans: kind:start:end in code points, end
    exclusive, by start and kind. A null text counts as empty; other columns are
    ignored; repeated rows come out as often as they went in.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = lru_cache(50_000)(field.best)
        for batch in batches:
            counts, sums, spans = [], [], []
            for value in batch.column(1):
                base, every = find_spans(value.as_py() or "", best)
                counts.append(np.bincount([k for _, k, _ in base], minlength=len(KINDS)) if base else np.zeros(len(KINDS), int))
                sums.append(hashlib.sha256(_written(base).encode()).hexdigest())
                spans.append(_written(every))
            table = np.array(counts, np.int64).reshape(-1, len(KINDS))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(table[:, k]) for k in range(len(KINDS))), pa.array(sums, pa.string()), pa.array(spans, pa.string())],
                ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        find, f"id {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string"
    ).withColumnRenamed("id", doc_id)
