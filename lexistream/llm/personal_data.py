"""Find personal data with fixed patterns and a semi-Markov conditional random field.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  The field adds what they miss, such as numbers written another way
and access keys.  It looks at stretches around digits and @ signs, and scores
whole candidate spans of up to ``MAX_TOKENS`` tokens: their shape, their
length, checks such as a card number's check digit, and the words before them.
Dynamic programming then picks the best way to cut a stretch into spans and
plain words, boundaries and kinds together.

The field learns from stretches of the corpus itself, in which the patterns'
matches and quoted keys stand as labels.  It sees each of them once more in
another spelling, such as a phone number without its country code.

Spans are (kind, start, end) in code points, ends exclusive.  A span of the
field that touches a pattern's match gives way.  A null text counts as empty.
Texts of any length take time in proportion to it.
Without anything to learn from, the patterns work alone.
"""

from __future__ import annotations

import re
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexistream.llm.batches import map_texts
from lexistream.llm.tables import load

KINDS = ["email", "ip", "card", "phone", "key"]
#: Documents with digits or @ signs that the field learns from at most, in the order of a hash of their ids.
TRAINING_DOCUMENTS = 600
#: Tokens in a span at most, and plain tokens kept on either side of a stretch.
MAX_TOKENS, CONTEXT = 12, 3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: Starts at a number's first digit and never gives digits back, so long numbers are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_KEY = re.compile(r"(?:token|key|secret|password)\s*[=:]\s*[\"']?([0-9A-Za-z_-]{16,})", re.IGNORECASE)
_HINT = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_BITS = 14

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> list[Span]:
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    return found


def pattern_spans(text: str) -> list[Span]:
    """Well-formed matches, leftmost and non-overlapping for each kind, by start."""
    found = emails(text)
    if _HINT.search(text):
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and luhn(digits(m))]
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


class Stretch(NamedTuple):
    """Tokens around digits and @ signs, and every candidate span of them with its features."""

    tokens: list[tuple[int, int]]
    candidates: list[tuple[int, int]]
    features: np.ndarray


def stretches(text: str) -> list[Stretch]:
    """Cut the parts of a text that may hold personal data into tokens and candidates."""
    out, last = [], -1
    places: list[tuple[int, int]] = []
    for hint in _HINT.finditer(text):
        if hint.start() < last:
            continue
        # Some characters around a hint, widened to whole words; near hints share a stretch.
        start = text.rfind(" ", max(hint.start() - 81, 0), max(hint.start() - 24, 0)) + 1 if hint.start() > 24 else 0
        start = max(start, hint.start() - 80)
        end = min(hint.start() + 64, len(text))
        if places and start <= places[-1][1] and end - places[-1][0] < 400:
            places[-1] = places[-1][0], end
        else:
            places.append((max(start, places[-1][1]) if places else start, end))
        last = hint.start() + 32
    for start, end in places:
        tokens = [m.span() for m in _TOKEN.finditer(text, start, end)]
        hinted = [bool(_HINT.search(text, a, b)) for a, b in tokens]
        if any(hinted):
            first, final = hinted.index(True), len(hinted) - hinted[::-1].index(True)
            tokens = tokens[max(first - CONTEXT, 0) : final + CONTEXT]
            out.append(candidates(text, tokens))
    return out


def candidates(text: str, tokens: list[tuple[int, int]]) -> Stretch:
    spans, features = [], []
    lower = [text[a:b].lower() for a, b in tokens]
    for i in range(len(tokens)):
        before = lower[i - 1] if i else "", " ".join(lower[max(i - 3, 0) : i])
        for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1):
            span = text[tokens[i][0] : tokens[j - 1][1]]
            hinted = _HINT.search(span)
            if j > i + 1 and (not hinted or "\n" in span):
                continue
            spans.append((i, j))
            shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]", "9", span))
            digits = re.sub("[^0-9]", "", span)
            # One feature of each sort: exact shape, shape without lengths, size, checks, context, first and last token.
            names = (
                "s" + shape,
                "r" + re.sub("9+", "9", shape),
                f"n{j - i},{min(len(digits), 20)},{min(len(span) // 8, 8)}",
                f"c{'@' in span}{12 <= len(digits) <= 19 and luhn(digits)}{span.count('.')}",
                "b" + before[0] + ("+" if hinted else "-"),
                "d" + before[1] + ("+" if hinted else "-"),
                f"e{shape[0]}{shape[-1]}{text[tokens[j - 1][1] : tokens[j - 1][1] + 1]}",
            )
            features.append([crc32(name.encode()) >> (32 - _BITS) for name in names])
    return Stretch(tokens, spans, np.array(features, np.int32).reshape(-1, 7))


class SpanField:
    """Weights of span features per kind, and of a kind following another; the last kind is plain words."""

    def __init__(self) -> None:
        self.weights = np.zeros((1 << _BITS, len(KINDS) + 1))
        self.follow = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    def scores(self, stretch: Stretch) -> np.ndarray:
        scores = self.weights[stretch.features].sum(1)
        scores[[j > i + 1 for i, j in stretch.candidates], -1] = -np.inf  # plain words stand alone
        return scores

    def best(self, text: str, stretch: Stretch) -> list[Span]:
        """The best cut of a stretch, without its plain words."""
        size, plain = len(stretch.tokens), len(KINDS)
        value = np.full((size + 1, plain + 1), -np.inf)
        value[0, plain] = 0
        back: dict[tuple[int, int], tuple[int, int]] = {}
        scores = self.scores(stretch)
        for (i, j), score in zip(stretch.candidates, scores, strict=True):
            reached = value[i][:, None] + self.follow
            source = reached.argmax(0)
            total = reached[source, np.arange(plain + 1)] + score
            for kind in np.flatnonzero(total > value[j]).tolist():
                value[j, kind] = total[kind]
                back[j, kind] = i, int(source[kind])
        out, at, kind = [], size, int(value[size].argmax())
        while at:
            start, source = back[at, kind]
            if kind != plain:
                out.append((KINDS[kind], stretch.tokens[start][0], stretch.tokens[at - 1][1]))
            at, kind = start, source
        return out

    def learn(self, stretch: Stretch, truth: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the log-likelihood of a labelled stretch, by forward-backward over its candidates."""
        size, plain = len(stretch.tokens), len(KINDS)
        scores = self.scores(stretch)
        ahead, behind = np.full((2, size + 1, plain + 1), -np.inf)
        ahead[0, plain], behind[size] = 0, 0
        entered = np.empty_like(scores)
        for k, (i, j) in enumerate(stretch.candidates):
            entered[k] = np.logaddexp.reduce(ahead[i][:, None] + self.follow, 0)
            ahead[j] = np.logaddexp(ahead[j], entered[k] + scores[k])
        for k in range(len(scores) - 1, -1, -1):
            i, j = stretch.candidates[k]
            behind[i] = np.logaddexp(behind[i], np.logaddexp.reduce(self.follow + (scores[k] + behind[j])[None], 1))
        total = np.logaddexp.reduce(ahead[size])
        moves = np.zeros_like(self.follow)
        error = -np.exp(entered + scores + behind[[j for _, j in stretch.candidates]] - total)
        for k, (i, j) in enumerate(stretch.candidates):
            moves -= np.exp(ahead[i][:, None] + self.follow + (scores[k] + behind[j])[None] - total)
        kind = plain
        for k, span in enumerate(stretch.candidates):
            if span in truth:
                error[k, truth[span]] += 1
        for span in sorted(truth):
            moves[kind, truth[span]] += 1
            kind = truth[span]
        np.add.at(self.weights, stretch.features, rate * error[:, None])
        self.follow += rate * moves


def labelled(stretch: Stretch, known: list[Span]) -> dict[tuple[int, int], int] | None:
    """The true cut of a stretch: known spans, and plain words between them; None if a span doesn't fit its tokens."""
    starts, ends = ({t[side]: i for i, t in enumerate(stretch.tokens)} for side in (0, 1))
    truth, covered, possible = {}, set(), set(stretch.candidates)
    first, last = stretch.tokens[0][0], stretch.tokens[-1][1]
    for kind, a, b in sorted(known, key=lambda s: s[1] - s[2]):
        if a >= last or b <= first:
            continue
        span = starts.get(a), ends.get(b, -2) + 1
        if span not in possible:
            return None
        if covered.isdisjoint(range(*span)):
            covered.update(range(*span))
            truth[span] = KINDS.index(kind)
    return truth | {(i, i + 1): len(KINDS) for i in range(len(stretch.tokens)) if i not in covered}


def known_spans(text: str) -> list[Span]:
    """What the patterns match, and quoted keys; of overlapping ones the longest."""
    found = sorted([*pattern_spans(text), *(("key", *m.span(1)) for m in _KEY.finditer(text))], key=lambda s: s[1] - s[2])
    kept: list[Span] = []
    for span in found:
        if all(span[2] <= a or b <= span[1] for _, a, b in kept):
            kept.append(span)
    return in_order(kept)


def respelled(text: str, spans: list[Span], rng: np.random.Generator) -> tuple[str, list[Span]]:
    """The text with its personal data written in ways that the patterns don't know, and where it stands now."""
    out, moved, at = [], [], 0
    for kind, start, end in spans:
        old = text[start:end]
        digits = re.sub("[^0-9]", "", old)
        if kind == "phone":
            area, office, line = digits[-10:-7], digits[-7:-4], digits[-4:]
            new = [f"{area}-{office}-{line}", f"{area}.{office}.{line}", f"{area} {office} {line}", f"00{digits}", f"({area}) {office}-{line}"]
        elif kind == "card":
            groups = [digits[i : i + 4] for i in range(0, len(digits), 4)]
            new = [".".join(groups), "/".join(groups), "_".join(groups)]
        elif kind == "ip":
            new = [old.replace(".", " . "), old.replace(".", "-"), old.replace(".", "[.]")]
        elif kind == "email":
            new = [old.replace("@", " @ "), old.replace("@", "[@]")]
        else:
            new = [old[:8] + "-" + old[8:16], old.upper(), old[::-1]]
        out += [text[at:start], new[rng.integers(len(new))]]
        first = sum(map(len, out[:-1]))
        moved.append((kind, first, first + len(out[-1])))
        at = end
    return "".join([*out, text[at:]]), moved


def train(texts: list[str], epochs: int = 4, rate: float = 0.2, seed: int = 7) -> SpanField:
    """Learn from texts as they are, and once more with their personal data spelled in other ways."""
    field, rng = SpanField(), np.random.default_rng(seed)
    written = [(text, known_spans(text)) for text in texts]
    written += [respelled(text, spans, rng) for text, spans in written if spans]
    examples = [(s, truth) for text, spans in written for s in stretches(text) if (truth := labelled(s, spans))]
    for epoch in range(epochs):
        for i in rng.permutation(len(examples)):
            field.learn(*examples[i], rate / (1 + epoch))
    return field


def all_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """Matches of the patterns, and those together with what the field adds."""
    base = pattern_spans(text)
    added = []
    if field.weights.any():
        taken = sorted(base, key=lambda s: s[1])
        for span in (s for stretch in stretches(text) for s in field.best(text, stretch)):
            if all(span[2] <= a or b <= span[1] for _, a, b in taken):
                added.append(span)
    return base, in_order([*base, *added])


def find_personal_data(docs: DataFrame, field: SpanField, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans``, arrays of (kind, start, end)."""
    span = "array<struct<kind:string,start:long,end:long>>"

    def compute(texts: pa.Array) -> list:
        found = [all_spans(t or "", field) for t in texts.to_pylist()]
        rows = lambda spans: [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]
        return [[rows(base) for base, _ in found], [rows(spans) for _, spans in found]]

    return map_texts(docs, text, f"pattern_spans {span}, spans {span}", lambda: compute, keep)


def fit(docs: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SpanField:
    """Learn from at most ``limit`` documents that hold a digit or an @ sign."""
    keyed = docs.select(F.xxhash64("doc_id").alias("key"), "text").where(F.col("text").rlike("[0-9@]"))
    # Chosen by key alone, so that only the chosen texts travel.
    chosen = keyed.select("key").distinct().orderBy("key").limit(limit)
    rows = keyed.join(F.broadcast(chosen), "key").orderBy("key", "text").limit(limit).collect()
    return train([r.text for r in rows])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the well-formed matches, and all spans."""
    docs = load(spark, data_dir, "documents")
    found = find_personal_data(docs, fit(docs), keep=["doc_id"])
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(joined("pattern_spans"), 256).alias("base_sha256"), joined("spans").alias("spans"))
