"""Personal data in texts: exact formats, plus candidates that boosted trees take for private.

Broad generators propose overlapping spans.  Trees boosted on the spans' format and
context, trained with the exact formats as examples, score what those formats missed, and
a threshold calibrated on held-back candidates decides which of them count.
"""

from __future__ import annotations

import hashlib
import random
import re
from bisect import bisect_right
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.secret_scan import listed, redact
from vitrine.llm.texts import map_texts, unit_hash

# Kinds of spans in the order in which equal starts are listed.
KINDS = ("email", "ip", "card", "phone")
MAILBOX = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Generators of further candidates: spelled-out addresses, and runs of 8 digits or more in any usual grouping.
SPELLED_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]+(\x20?([\[(]dot[\])]|\.)\x20?[A-Za-z0-9-]+)+", re.I)
NUMBERS = re.compile(r"[0-9](?:[().\x20/-]*+[0-9]){7,}+")
GROUP = re.compile(r"[0-9]+")
# Words that announce private numbers, and words that announce harmless ones.
PRIVATE_CUES = re.compile(r"phone|tel|call|mobile|cell|fax|contact|card|visa|account|whatsapp", re.I)
HARMLESS_CUES = re.compile(r"isbn|version|date|page|order|ticket|serial|invoice|total|score|year", re.I)
CONTEXT = 30


def luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int, str]]:
    """Spans of a mailbox name, an at sign and a dotted host, in time linear in the text."""
    found, begin = [], 0
    while (sign := text.find("@", begin)) >= 0:
        start = begin + len(text[begin:sign].rstrip(MAILBOX))
        host = MAIL_HOST.match(text, sign + 1) if start < sign else None
        if host:
            found.append((start, host.end(), "email"))
        begin = host.end() if host else sign + 1
    return found


def is_card(span: str) -> bool:
    """Whether digits parted by spaces or hyphens have a card's length and check digit."""
    digits = span.replace(" ", "").replace("-", "")
    return 14 <= len(digits) <= 19 and digits.isdigit() and luhn(digits)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the exact formats, in code points."""
    found = emails(text)
    if DIGIT.search(text):
        found += [(*m.span(), "ip") for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        found += [(*m.span(), "card") for m in CARD.finditer(text) if is_card(m[0])]
        if "+" in text:
            found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format and context of a run of digits, without what the exact formats test for."""
    body, before = text[start:end].lstrip("+"), text[max(0, start - CONTEXT):start]
    groups = re.split(r"[^0-9]+", body.strip("()"))
    sizes = [len(g) for g in groups if g]
    after = text[end:end + 1]
    return [sum(sizes), len(sizes), max(sizes), min(sizes), sizes[0], sizes[-1], body.count("-"), body.count(" "),
            body.count("."), body.count("/"), body.count("("), float(bool(PRIVATE_CUES.search(before))),
            float(bool(HARMLESS_CUES.search(before))), float(before[-1:].isalnum() or after.isalnum()),
            float(before[-1:] in ("$", "€", "#")), float(sizes[0] == 4 and groups[0][:2] in ("19", "20"))]


def candidates(text: str) -> list[tuple[int, int]]:
    """Every span of 8 to 19 digits that starts and ends with a whole group of digits, overlapping ones included."""
    found = []
    for run in NUMBERS.finditer(text):
        groups = [m.span() for m in GROUP.finditer(text, *run.span())]
        for i, (start, _) in enumerate(groups):
            digits, begin = 0, start - (text[start - 1:start] == "(")
            for j in range(i, len(groups)):
                digits += groups[j][1] - groups[j][0]
                if digits > 19:
                    break
                if digits >= 8:
                    found.append((begin, groups[j][1]))
    return found


def is_known(text: str, start: int, end: int, phones: list[tuple[int, int]]) -> bool:
    """Whether a candidate is a card, or one of ``phones`` with or without its country code."""
    return is_card(text[start:end].lstrip("(")) or any(
        end == d and c < start and len(GROUP.findall(text[c:start])) <= 1 for c, d in phones)


@dataclass
class BoostedTrees:
    """Trees that ask the same question at all nodes of a level, boosted on the log loss."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]] = field(default_factory=list)
    start: float = 0.0
    accept: float = float("inf")

    @staticmethod
    def leaves(x: np.ndarray, questions: list[tuple[int, float]]) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        for column, cut in questions:
            at = 2 * at + (x[:, column] > cut)
        return at

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.start)
        for questions, values in self.trees:
            total += values[self.leaves(x, questions)]
        return total

    def fit(self, x: np.ndarray, y: np.ndarray, rounds: int = 40, depth: int = 3, rate: float = 0.3) -> None:
        share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        self.start = float(np.log(share / (1 - share)))
        cuts = [(c, v) for c in range(x.shape[1]) for v in np.unique(np.quantile(x[:, c], np.linspace(0, 1, 12)))[:-1]]
        total = self.score(x)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-total))
            slope, curve, questions = y - p, p * (1 - p), []

            def gain(question):
                at = self.leaves(x, [*questions, question])
                return (np.bincount(at, slope) ** 2 / (np.bincount(at, curve) + 1)).sum()

            for _ in range(depth if cuts else 0):
                questions.append(max(cuts, key=gain))
            at = self.leaves(x, questions)
            values = rate * np.bincount(at, slope, 2**len(questions)) / (np.bincount(at, curve, 2**len(questions)) + 1)
            self.trees.append((questions, values))
            total += values[at]

    def calibrate(self, x: np.ndarray, y: np.ndarray, precision: float) -> None:
        """Accepts from the lowest score above which the share of true examples stays at ``precision``."""
        scores = self.score(x)
        order = np.argsort(-scores)
        good = np.cumsum(y[order]) / np.arange(1, len(y) + 1) >= precision
        if good.any():
            self.accept = float(max(scores[order][np.flatnonzero(good)[-1]], 0.0))


def fit_private_numbers(docs: DataFrame, id_col: str, text: str, sample_rows: int = 20_000, per_document: int = 10,
                        precision: float = 0.95) -> BoostedTrees:
    """Learns from about ``sample_rows`` documents drawn by hash, up to ``per_document`` candidates of each.

    Candidates that are exact phone or card formats are the true examples; parts of them
    and spans that reach beyond them are not.  With none of the true ones, or nothing else, the model accepts nothing.
    """
    drawn = docs.where(unit_hash(id_col, text, seed=7) < min(1.0, sample_rows / max(1, docs.count())))

    def examples(texts):
        rows = []
        for t in texts:
            phones = [(a, b) for a, b, k in base_spans(t or "") if k == "phone"]
            spans = candidates(t or "")
            spans = random.Random(len(spans)).sample(spans, min(per_document, len(spans)))
            rows.append([[*features(t, a, b), float(is_known(t, a, b, phones))] for a, b in spans])
        return {"rows": rows}

    found = map_texts(drawn, [id_col], text, "rows array<array<double>>", examples).select(
        F.explode("rows").alias("row")).collect()
    model = BoostedTrees()
    data = np.array([r.row for r in found] or [[0.0]])
    if 0 < data[:, -1].sum() < len(data):
        held = np.arange(len(data)) % 4 == 3
        model.fit(data[~held, :-1], data[~held, -1])
        model.calibrate(data[held, :-1], data[held, -1], precision)
    return model


def best_apart(spans: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str]]:
    """The spans with the greatest total weight among those that don't overlap each other."""
    spans = sorted(spans, key=lambda s: s[1])
    ends, totals = [s[1] for s in spans], [0.0]
    for i, (start, _, _, weight) in enumerate(spans):
        totals.append(max(totals[i], weight + totals[bisect_right(ends, start, 0, i)]))
    kept, i = [], len(spans)
    while i:
        if totals[i] > totals[i - 1]:
            kept.append(spans[i - 1][:3])
            i = bisect_right(ends, spans[i - 1][0], 0, i - 1)
        else:
            i -= 1
    return kept[::-1]


def more_spans(text: str, taken: list[tuple[int, int, str]], model: BoostedTrees) -> list[tuple[int, int, str]]:
    """Accepted candidates that overlap nothing in ``taken``; of those that overlap each other, the best.

    Numbers weigh by their score; a card's check digit, then length, decides between equal ones.
    """
    found = [(*m.span(), "email") for m in SPELLED_EMAIL.finditer(text)] if "at" in text and ("(" in text or "[" in text) else []
    spans = candidates(text) if model.accept < float("inf") else []
    if not found and not spans:
        return []
    covered = bytearray(len(text))

    def free(a: int, b: int) -> bool:
        return covered.find(1, a, b) < 0

    for a, b, _ in taken:
        covered[a:b] = bytes([1]) * (b - a)
    found = [s for s in found if free(*s[:2])]
    for a, b, _ in found:
        covered[a:b] = bytes([1]) * (b - a)
    spans = [s for s in spans if free(*s)]
    if spans:
        scores = model.score(np.array([features(text, a, b) for a, b in spans]))
        numbers = []
        for (a, b), score in zip(spans, scores):
            if score >= model.accept:
                digits = len(DIGIT.findall(text[a:b]))
                weight = float(score) + 1e-3 * is_card(text[a:b].lstrip("(")) + 1e-6 * digits
                numbers.append((a, b, "card" if digits > 13 else "phone", weight))
        found += best_apart(numbers)
    return sorted(found)


def find_personal_data(docs: DataFrame, keep: list[str], text: str, model: BoostedTrees,
                       replacement: str = "[PRIVATE]") -> DataFrame:
    """The ``keep`` columns with what was found in each whole text.

    Columns: n_email, n_ip, n_card, n_phone, counts of the exact formats; base_sha256, the
    digest of their list; spans, the list with the model's additions; redacted, the text
    with every span replaced (null stays null).  Null and empty texts have no spans; rows
    are handled one by one, so null ids and repeated rows are returned as they are.
    """
    def compute(texts):
        out = {c: [] for c in (*(f"n_{k}" for k in KINDS), "base_sha256", "spans", "redacted")}
        for text in texts:
            base = base_spans(text or "")
            spans = base + more_spans(text or "", base, model)
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(k == kind for _, _, k in base))
            out["base_sha256"].append(hashlib.sha256(listed(base, KINDS).encode()).hexdigest())
            out["spans"].append(listed(spans, KINDS))
            out["redacted"].append(redact(text, spans, replacement))
        return out

    return map_texts(docs, keep, text, "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
                     "base_sha256 string, spans string, redacted string", compute)
