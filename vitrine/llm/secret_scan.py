"""Secrets in texts: credential patterns, plus random strings that a tokenizer packs badly.

A byte-pair vocabulary packs words and identifiers into few tokens but breaks random
strings into many, so few characters per token give away keys that no pattern names.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from bisect import bisect_left
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame

from vitrine.llm.texts import map_texts

# Kinds of spans in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")

# A name for a credential, an assignment sign and its value (group 2, 8 characters or more).
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ASSIGN_NAMES = (b"passw", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

# Unbroken strings that may be random, and the length from which chance hardly makes a word look so.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{8,}")
LONG = 20
# Strings whose ratio a worker remembers, as words recur.
REMEMBERED = 100_000
# Identifiers and digests that look random but give nothing away: UUIDs, plain numbers and
# dates, hexadecimal digests of the usual lengths, and digests named by their algorithm.
HARMLESS = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9_/+=-]+"
    r"|(sha[0-9]+-|md5-)?([0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128})|sha(256|384|512)-[A-Za-z0-9+/]+=*")

# Short strings of the same sort: dates with a time, and pieces of up to three characters joined by signs.
HARMLESS_SHORT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]*Z?|([A-Za-z0-9]{0,3}[+/_=-])+[A-Za-z0-9]{0,4}")

# The tokenizer's rule for splitting text before merging bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def read_vocabulary(path: str | None = None) -> bytes:
    """A .tiktoken rank file; by default byte_bpe_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the credential patterns' matches, in code points."""
    found = []
    plain = text.encode("utf-8", "surrogatepass").lower()
    if any(name in plain for name in ASSIGN_NAMES):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


class RandomStrings:
    """Finds strings with few characters per token; loads the vocabulary at first need."""

    def __init__(self, vocabulary: bytes, max_ratio: float):
        self.vocabulary, self.max_ratio, self.encoding, self.known = vocabulary, max_ratio, None, {}

    def ratio(self, string: str) -> float:
        if self.encoding is None:
            ranks = {base64.b64decode(a): int(b) for a, b in
                     (line.split() for line in self.vocabulary.splitlines() if line)}
            self.encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN,
                                              mergeable_ranks=ranks, special_tokens={})
        return len(string) / len(self.encoding.encode_ordinary(string))

    def limit(self, length: int) -> float:
        """The most characters per token of a random string; stricter for short ones, where words vary more."""
        return self.max_ratio if length >= LONG else self.max_ratio - 0.3 - (LONG - length) / 50

    def is_random(self, string: str) -> bool:
        if string not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[string] = (self.ratio(string) <= self.limit(len(string)) and not HARMLESS.fullmatch(string)
                                  and not (len(string) < LONG and HARMLESS_SHORT.fullmatch(string)))
        return self.known[string]

    def spans(self, text: str, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """Random strings that no span in ``taken`` covers in part or whole."""
        taken = sorted(taken)
        starts, reach = [a for a, _, _ in taken], [0, *accumulate((b for _, b, _ in taken), max)]
        return [(*m.span(), "random") for m in CANDIDATE.finditer(text)
                if self.is_random(m[0]) and reach[bisect_left(starts, m.end())] <= m.start()]


def listed(spans: list[tuple[int, int, str]], kinds: tuple[str, ...] = KINDS) -> str:
    """``kind:start:end`` by start, then kind, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], kinds.index(s[2]), s[1])))


def scan_secrets(docs: DataFrame, keep: list[str], text: str, vocabulary_path: str | None = None,
                 max_ratio: float = 2.1, replacement: str = "[SECRET]") -> DataFrame:
    """The ``keep`` columns with what was found in each whole text.

    Columns: n_assign, n_access, n_hex, n_random; base_sha256, the digest of the pattern
    spans' list; spans, the list of all spans; redacted, the text with every span
    replaced (null stays null).  Null and empty texts have no spans; rows are handled one
    by one, so null ids and repeated rows are returned as they are.
    """
    random_strings = RandomStrings(read_vocabulary(vocabulary_path), max_ratio)

    def compute(texts):
        out = {c: [] for c in ("n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans", "redacted")}
        for text in texts:
            base = base_spans(text or "")
            spans = base + random_strings.spans(text or "", base)
            for kind in KINDS:
                out[f"n_{kind}"].append(sum(k == kind for _, _, k in spans))
            out["base_sha256"].append(hashlib.sha256(listed(base).encode()).hexdigest())
            out["spans"].append(listed(spans))
            out["redacted"].append(redact(text, spans, replacement))
        return out

    return map_texts(docs, keep, text, "n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, "
                     "base_sha256 string, spans string, redacted string", compute)


def redact(text: str | None, spans: list[tuple[int, int, str]], replacement: str) -> str | None:
    """The text with each run of overlapping spans replaced once."""
    if not spans:
        return text
    pieces, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            pieces += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*pieces, text[at:]])
