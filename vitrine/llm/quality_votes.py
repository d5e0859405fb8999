"""Document quality by votes of the nearest labelled documents in a latent-semantic space.

A text becomes a vector of hashed terms (words, character-class runs and how much it
repeats itself).  A truncated singular value decomposition of a bounded labelled sample
gives the latent space; the sample's vectors are sent to all tasks, which compute exact
cosines against every one of them, block by block, for every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import map_texts, unit_hash

WORD_BUCKETS = 2048
CACHED_WORDS = 200_000
BLOCK = 128


def _character_classes() -> np.ndarray:
    """Class of each byte: lower case, upper case, digit, blank, line break, or punctuation by use."""
    classes = np.zeros(256, np.int64)
    for n, members in enumerate(("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?",
                                 "#*$%&|<>=_~^@\\/", "\"'()[]{}`+-"), start=1):
        classes[[ord(c) for c in members]] = n
    return classes


CLASSES = _character_classes()
KINDS = int(CLASSES.max()) + 1
LEVELS = 11
TERMS = WORD_BUCKETS + KINDS**3 + 2 * LEVELS + 8


class WordBuckets(dict):
    """Bucket of a word's bytes, remembered; starts afresh when full, so its size is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = bucket = xxhash.xxh32_intdigest(word) % WORD_BUCKETS
        return bucket


def terms(text: str | None, buckets: WordBuckets) -> np.ndarray:
    """Square-rooted shares of the text's terms, each family with the same total weight."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.lower().split()
    out = np.zeros(TERMS, np.float32)
    if words:
        found = np.fromiter(map(buckets.__getitem__, words), np.int64, len(words))
        out[:WORD_BUCKETS] = np.bincount(found, minlength=WORD_BUCKETS) / len(words)
    at = WORD_BUCKETS
    if len(data) > 2:
        kinds = CLASSES[np.frombuffer(data, np.uint8)]
        runs = kinds[:-2] * KINDS * KINDS + kinds[1:-1] * KINDS + kinds[2:]
        out[at:at + KINDS**3] = np.bincount(runs, minlength=KINDS**3) / len(runs)
    at += KINDS**3
    lines = data.split(b"\n")
    pairs = list(zip(words, words[1:]))
    out[at + round(10 * len(set(pairs)) / max(1, len(pairs)))] = 0.5
    out[at + LEVELS + round(10 * len(set(lines)) / len(lines))] = 0.5
    out[at + 2 * LEVELS + min(7, len(words).bit_length() // 2)] = 0.1
    return np.sqrt(out)


@dataclass
class Votes:
    """The latent space and the labelled vectors that vote in it."""

    centre: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, rows: np.ndarray) -> np.ndarray:
        latent = ((rows - self.centre) @ self.space).astype(np.float32)
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest labelled documents."""
        cosines = self.embed(rows) @ self.vectors.T
        k = min(self.neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        close = np.maximum(np.take_along_axis(cosines, nearest, 1), 0) ** 4 + 1e-6
        return (close * self.labels[nearest]).sum(1) / close.sum(1)


def fit_votes(docs: DataFrame, labels: DataFrame, id_col: str, text: str, label: str,
              sample_rows: int = 6000, dims: int = 48, neighbours: int = 15) -> Votes | None:
    """Learns from about ``sample_rows`` labelled documents, drawn by hash; None without any.

    The labelled ids drawn are few by construction, so the planner can send them to all
    tasks instead of shuffling texts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    total = known.count()
    drawn = known.where(unit_hash(id_col, seed=3) < min(1.0, sample_rows / max(1, total))).select(
        F.col(id_col).alias("_labelled"), F.col(label).cast("double").alias("_label"))
    joined = docs.join(F.broadcast(drawn), F.col(id_col) == F.col("_labelled"))
    buckets = WordBuckets()
    rows = map_texts(joined, ["_label"], text, "terms binary", lambda texts: {
        "terms": [terms(t, buckets).astype(np.float16).tobytes() for t in texts]}).collect()
    if not rows:
        return None
    bags = np.stack([np.frombuffer(r.terms, np.float16) for r in rows]).astype(np.float32)
    marks = np.array([r[0] for r in rows], np.float32)
    centre = bags.mean(0)
    space = latent_space(bags - centre, min(dims, len(bags)))
    votes = Votes(centre, space, np.zeros((0, 0), np.float32), marks, neighbours)
    votes.vectors = votes.embed(bags)
    return votes


def latent_space(bags: np.ndarray, dims: int, passes: int = 4, seed: int = 2) -> np.ndarray:
    """Leading right singular vectors by randomised subspace iteration."""
    basis = np.random.default_rng(seed).normal(size=(bags.shape[1], dims + 8)).astype(np.float32)
    for _ in range(passes):
        basis, _ = np.linalg.qr(bags.T @ (bags @ basis))
    _, _, turn = np.linalg.svd(bags @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :dims].astype(np.float32)


def score_quality(docs: DataFrame, keep: list[str], text: str, votes: Votes | None) -> DataFrame:
    """The ``keep`` columns and score (0 to 1, higher: label 1 likelier) of every whole text.

    Null texts count as empty ones and are scored like them; without labelled documents
    every score is 0.5.  Rows are scored one by one, so repeated rows get equal scores.
    """
    buckets = WordBuckets()

    def compute(texts):
        if votes is None:
            return {"score": [0.5] * len(texts)}
        blocks = [votes.score(np.stack([terms(t, buckets) for t in texts[at:at + BLOCK]]))
                  for at in range(0, len(texts), BLOCK)]
        return {"score": np.clip(np.concatenate(blocks), 0, 1).astype(np.float64)}

    return map_texts(docs, keep, text, "score double", compute)
