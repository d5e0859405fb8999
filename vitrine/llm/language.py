"""Language identification: averaged hashed subword embeddings with a linear softmax.

The model is trained by stochastic gradient descent in numpy on a bounded sample of
labelled documents and applied to every whole text inside Spark tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import map_texts, unit_hash

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS
DIM = 16
# Lengths of the passages that teach how sure short texts can be.
PASSAGES = (120, 15)
UNKNOWN = "und"
WORD_CHARACTER = re.compile(r"[^\W\d_]")
# ASCII characters that are no letters become spaces before subwords are cut.
FOLD = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
# Odd multipliers that mix the bytes of a subword into its bucket.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], dtype=np.uint32)


def has_letter(text: str | None) -> bool:
    """Whether some character is a letter; signs such as a raised two or a half are none."""
    return any(m[0].isalpha() for m in WORD_CHARACTER.finditer(text or ""))


def subwords(text: str) -> np.ndarray:
    """Buckets of all runs of 3 and of 4 bytes of the lower-cased text."""
    folded = np.frombuffer(b" " + text.lower().encode("utf-8", "surrogatepass").translate(FOLD) + b" ", np.uint8)
    codes = folded.astype(np.uint32) + np.uint32(1)
    n, out = len(codes), []
    mixed = codes[:n - 2] * MIX[0] + codes[1:n - 1] * MIX[1] + codes[2:] * MIX[2]
    out.append(mixed)
    if n > 3:
        out.append((mixed[:-1] ^ (mixed[:-1] >> np.uint32(15))) * MIX[1] + codes[3:] * MIX[3])
    hashes = np.concatenate(out)
    return (hashes ^ (hashes >> np.uint32(16))) * MIX[0] >> np.uint32(32 - BUCKET_BITS)


def bag(text: str) -> np.ndarray:
    """Share of each bucket among the text's subwords."""
    found = subwords(text)
    return np.bincount(found, minlength=BUCKETS).astype(np.float32) / max(1, len(found))


def pack(text: str) -> bytes:
    """The buckets that occur and their shares, as bytes; its size has a fixed bound."""
    shares = bag(text)
    used = np.flatnonzero(shares).astype(np.int32)
    return used.tobytes() + shares[used].tobytes()


def unpack(packed: bytes) -> np.ndarray:
    half = len(packed) // 2
    shares = np.zeros(BUCKETS, np.float32)
    shares[np.frombuffer(packed[:half], np.int32)] = np.frombuffer(packed[half:], np.float32)
    return shares


def softmax(logits: np.ndarray) -> np.ndarray:
    exps = np.exp(logits - logits.max(1, keepdims=True))
    return exps / exps.sum(1, keepdims=True)


@dataclass
class LanguageModel:
    labels: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.5

    def probabilities(self, bags: np.ndarray) -> np.ndarray:
        return softmax((bags @ self.embeddings @ self.weights + self.bias) / self.temperature)


def train(bags: np.ndarray, targets: np.ndarray, labels: list[str], epochs: int = 10, rate: float = 0.1,
          batch: int = 32, seed: int = 1) -> LanguageModel:
    """Fits embeddings and softmax by mini-batch gradient descent with a step size per parameter.

    Every fifth document only calibrates: the temperature that makes its probabilities
    most likely, and the confidence under which a text is rejected.
    """
    rng = np.random.default_rng(seed)
    tune = np.arange(len(bags)) // (1 + len(PASSAGES)) % 5 == 4 if len(bags) >= 60 else np.ones(len(bags), bool)
    fit = np.flatnonzero(~tune) if len(bags) >= 60 else np.arange(len(bags))
    model = LanguageModel(labels, rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32),
                          rng.normal(0, 0.1, (DIM, len(labels))).astype(np.float32),
                          np.zeros(len(labels), np.float32))
    truth = np.eye(len(labels), dtype=np.float32)
    parameters = (model.embeddings, model.weights, model.bias)
    seen = [np.full_like(p, 1e-8) for p in parameters]
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(fit), -(-len(fit) // batch)):
            hidden = bags[part] @ model.embeddings
            wrong = (softmax(hidden @ model.weights + model.bias) - truth[targets[part]]) / len(part)
            slopes = (bags[part].T @ (wrong @ model.weights.T), hidden.T @ wrong, wrong.sum(0))
            for parameter, slope, total in zip(parameters, slopes, seen):
                total += slope**2
                parameter -= rate * slope / np.sqrt(total)
    calibrate(model, bags[tune], targets[tune], np.arange(len(bags))[tune] % (1 + len(PASSAGES)) == 0)
    return model


def calibrate(model: LanguageModel, bags: np.ndarray, targets: np.ndarray, whole: np.ndarray,
              max_loss: float = 0.001) -> None:
    """Sets the temperature and the confidence under which a text is rejected.

    The latter is a half, or less if that would reject more than ``max_loss`` of the whole
    texts that are named rightly.
    """
    def loss(temperature: float) -> float:
        model.temperature = float(temperature)
        return float(-np.log(model.probabilities(bags)[np.arange(len(bags)), targets] + 1e-9).mean())

    model.temperature = float(min(np.geomspace(0.05, 20, 40), key=loss))
    scores = model.probabilities(bags)
    right = scores.max(1)[whole & (scores.argmax(1) == targets)]
    model.reject_below = min(0.5, float(np.quantile(right, max_loss))) if len(right) else 0.5


def fit_languages(docs: DataFrame, id_col: str, text: str, lang: str, per_language: int = 300) -> LanguageModel | None:
    """Learns from about ``per_language`` documents of each label, drawn by hash.

    Each gives its whole text and short passages of it as examples, so that confidences
    are calibrated for short texts too.  Null texts or labels and texts
    without letters teach nothing; None if nothing is left.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in known.groupBy(F.col(lang).cast("string")).count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sorted(counts.items()) for x in (name, min(1.0, per_language / n))])
    drawn = known.where(unit_hash(id_col, text, seed=5) < share[F.col(lang).cast("string")])
    labels = sorted(counts)

    rows = map_texts(drawn.withColumn("_label", F.col(lang).cast("string")), ["_label"], text, "bags array<binary>", lambda texts: {
        "bags": [[pack(t), *(pack(t[len(t) * 2 // 3:][:size]) for size in PASSAGES)] for t in texts]}).collect()
    bags = np.stack([unpack(b) for r in rows for b in r.bags]) if rows else None
    targets = np.array([labels.index(r[0]) for r in rows for _ in r.bags], dtype=np.int64)
    return train(bags, targets, labels) if rows else None


def identify(docs: DataFrame, keep: list[str], text: str, model: LanguageModel | None) -> DataFrame:
    """The ``keep`` columns with lang_pred, score (0 to 1) and rejected for every whole text.

    A null text or one without letters is ``und`` with score 0 and is rejected; so is
    every text if there was nothing to learn from.
    """
    def compute(texts):
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for at in range(0, len(texts), 64):
            spots = [i for i in range(at, min(at + 64, len(texts))) if has_letter(texts[i])]
            if model and spots:
                found = model.probabilities(np.stack([bag(texts[i]) for i in spots]))
                for i, best, p in zip(spots, found.argmax(1), found.max(1)):
                    names[i], scores[i] = model.labels[best], p
        return {"lang_pred": names, "score": scores,
                "rejected": [n == UNKNOWN or bool(s < model.reject_below) for n, s in zip(names, scores)]}

    return map_texts(docs, keep, text, "lang_pred string, score double, rejected boolean", compute)
