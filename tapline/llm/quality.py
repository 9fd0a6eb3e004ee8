"""Document quality by the votes of the nearest labelled documents.

A document's terms are pairs of neighbouring character kinds, which tell prose from
tables, shouting and noise in any language, and how often words and lines repeat.
Their counts are weighted by rarity and projected on the main directions of a
sample of labelled documents (latent semantic analysis).  The sample's vectors are
broadcast; every document is multiplied with all of them, block by block, and its
nearest ones vote with their labels, weighted by their cosine.
"""

from __future__ import annotations

from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

from tapline.llm.common import utf8
from tapline.llm.labelled import sample

KINDS = 32
TERMS = KINDS * KINDS + 2
REPEATED_WORDS = 4  # weight of that one term, which hundreds of others would drown
ROWS = 512  # documents multiplied at a time


def _kind(byte: int) -> int:
    """Letters in twelve groups; the rest by what they are used for."""
    char = chr(byte)
    if byte >= 128:
        return 25 + byte % 2
    if char.islower():
        return 1 + (byte - ord("a")) % 12
    fixed = {" ": 15, "\n": 16, ".": 17, ",": 17}
    return 13 if char.isupper() else 14 if char.isdigit() else fixed.get(char, 18 + byte % 7)


KIND = np.array([_kind(b) for b in range(256)], np.int32)


def terms(text: bytes) -> np.ndarray:
    """How often each term occurs, as logarithms."""
    kinds = KIND[np.frombuffer(text, np.uint8)]
    counts = np.zeros(TERMS, np.float32)
    if len(kinds) > 1:
        counts[: KINDS * KINDS] = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=KINDS * KINDS)
    words, lines = text.split(), text.split(b"\n")
    counts[-2] = sum(map(eq, words, words[1:]))
    counts[-1] = len(lines) - len(set(lines))
    return np.log1p(counts)


@F.arrow_udf(ArrayType(FloatType()))
def term_vectors(texts: pa.Array) -> pa.Array:
    return pa.array([terms(t) for t in utf8(texts)], pa.list_(pa.float32()))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


class Voters(NamedTuple):
    """Labelled documents in the latent space."""

    weight: np.ndarray  # by rarity, per term
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(counts * self.weight) @ self.directions)

    def scores(self, counts: np.ndarray, neighbours: int) -> np.ndarray:
        """The share of label 1 among the nearest, by cosine; 0.5 where nothing is alike."""
        cosines = self.latent(counts) @ self.vectors.T
        k = min(neighbours, cosines.shape[1])
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        votes = np.take_along_axis(cosines, nearest, axis=1).clip(0).astype(np.float64)
        total = votes.sum(axis=1)
        return np.where(total > 0, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-12), 0.5)


def fitted(counts: np.ndarray, labels: np.ndarray, dimensions: int) -> Voters:
    """The latent space of the sample, by subspace iteration, and the sample in it."""
    weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    weight[-2] *= REPEATED_WORDS
    rows = unit(counts * weight)
    start = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions)).astype(np.float32)
    directions = np.linalg.qr(start)[0]
    for _ in range(8):
        directions = np.linalg.qr(rows.T @ (rows @ directions))[0]
    return Voters(weight, directions, unit(rows @ directions), labels)


def scored(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
           per_label: int = 1500, dimensions: int = 64, neighbours: int = 7):
    """A column: the score of each text of ``documents``, from 0 to 1, higher where label 1 is likelier.

    ``labels`` has ``id`` and ``label`` (0 or 1); at most ``per_label`` documents of
    each label vote, a bound on what is fitted and broadcast.  NULL and empty texts
    are alike nothing and score 0.5, as do all texts when there are no labels.
    """
    known = (sample(documents, labels, id_col, text_col, {0: per_label, 1: per_label})
             .orderBy("id", "text").select("label", term_vectors("text")).toArrow())
    if not known.num_rows:
        return F.lit(0.5)
    counts = np.array(known.column(1).combine_chunks().flatten(), np.float32).reshape(-1, TERMS)
    voters = documents.sparkSession.sparkContext.broadcast(fitted(counts, known.column(0).to_numpy(), dimensions))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        rows, out = utf8(texts), []
        for at in range(0, len(rows), ROWS):
            out.append(voters.value.scores(np.array([terms(t) for t in rows[at : at + ROWS]]), neighbours))
        return pa.array(np.concatenate(out) if out else np.zeros(0), pa.float64())

    return score(F.col(f"`{text_col}`"))
