"""Toxicity of texts whose insults may be disguised.

Writers hide words by swapping letters for look-alikes, by spacing them out and by
repeating letters.  Each suspicious stretch of text becomes a lattice of what its
characters may stand for, and the Viterbi algorithm finds the reading that a
character model of ordinary words finds most likely.  The restored text is then
scored by which telling words and word beginnings it has; both they and their
weights are learned from all labelled documents, the character model from all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType

from tapline.llm.common import saved, small_batches

# What a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "£": "l"}
SWAPPED, DROPPED, KEPT = -1.0, -1.5, -9.0  # log weights: read as a letter, as noise, as it is
WORD = re.compile(r"[^\W\d_]+")
SYMBOLS = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]+")
BEGINNINGS = range(4, 8)  # lengths of word beginnings that may tell
EDGE = " "
BEYOND = re.compile("[\u3000-\U0010ffff]")  # scripts of thousands of letters, which no look-alike stands for
MOST_SENT = 2**24  # labels
TALLIED = 2**24  # bytes of text counted before the counts are handed on

LETTER = np.array([chr(c).isalpha() for c in range(0x3000)] + [True])  # the last stands for all beyond


def suspicious(text: str) -> list[tuple[int, int]]:
    """Stretches that may hide a word, as disjoint spans between white space, in order.

    They have a look-alike inside or beside letters, a letter three times in a row,
    or three or more single letters with one character between them.
    """
    found = []
    for m in SYMBOLS.finditer(text):
        before, after = text[m.start() - 1 : m.start()].isalpha(), text[m.end() : m.end() + 1].isalpha()
        if after or (before and m[0].strip("!|+")):
            found.append((m.start(), m.end()))
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = np.pad(LETTER[np.minimum(codes, 0x3000)], 3)
    same = codes[1:] == codes[:-1]
    triple = np.flatnonzero(same[1:] & same[:-1] & letter[3:-5]) if len(codes) > 2 else ()
    found += [(int(i), int(i) + 3) for i in triple]
    single = letter[1:-1] & ~letter[:-2] & ~letter[2:]  # at i + 2 for the character i
    spaced = np.flatnonzero(single[:-4] & single[2:-2] & single[4:]) - 2
    found += [(int(i), int(i) + 5) for i in spaced]
    spans: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if spans and start < spans[-1][1]:
            if end <= spans[-1][1]:
                continue
            start = spans.pop()[0]
        while start and not text[start - 1].isspace():
            start -= 1
        while end < len(text) and not text[end].isspace():
            end += 1
        spans.append((start, end))
    return spans


class Speller:
    """Log probabilities of a letter after the two before it, from ordinary words."""

    def __init__(self, triples: dict[str, int]):
        self.triples, self.pairs = triples, Counter()
        for triple, n in triples.items():
            self.pairs[triple[:2]] += n
        self.cost = lru_cache(200_000)(self._cost)
        self.restored = lru_cache(200_000)(self._restored)

    def __reduce__(self):
        return Speller, (self.triples,)

    def _cost(self, before: str, char: str) -> float:
        triple = BEYOND.sub("\u3000", before + char)
        return math.log((self.triples.get(triple, 0) + 0.05) / (self.pairs[triple[:2]] + 2.0))

    def _restored(self, stretch: str) -> str:
        """The likeliest reading; a state is the last two letters, a blank at the edge of a word."""
        best = {EDGE * 2: (0.0, "")}
        for at, char in enumerate(stretch):
            again = at > 0 and char == stretch[at - 1]
            if char.isalpha():
                options = [(char, 0.0)] + ([("", DROPPED)] if again else [])
            else:
                options = [(c, SWAPPED) for c in LOOKALIKES.get(char, "")] + [("", DROPPED), (EDGE, SWAPPED)]
                options += [(char, KEPT)] if char.isdigit() else []
            reached: dict[str, tuple[float, str]] = {}
            for state, (score, out) in best.items():
                for letter, weight in options:
                    if not letter or (letter == EDGE and state[1] == EDGE):
                        after, total = state, score + weight
                    else:
                        after = EDGE * 2 if letter == EDGE else state[1] + letter
                        total = score + weight + (self.cost(state, letter) if not letter.isdigit() else 0.0)
                    if after not in reached or total > reached[after][0]:
                        reached[after] = total, out + letter
            best = reached
        return max((score + (self.cost(state, EDGE) if state[1] != EDGE else 0.0), out) for state, (score, out) in best.items())[1]

    def restore(self, text: str) -> str:
        """``text`` in lower case, with each suspicious stretch read anew."""
        text = text.lower()
        out, at = [], 0
        for start, end in suspicious(text):
            out += text[at:start], self.restored(text[start:end])
            at = end
        return "".join(out) + text[at:]


def letter_triples(words: dict[str, int] | set[str]) -> Counter:
    """How often three letters follow each other in ``words``, each taken once or as often as its count says."""
    counts: Counter = Counter()
    for word in words:
        padded, n = BEYOND.sub("\u3000", f"{EDGE}{EDGE}{word}{EDGE}"), words[word] if isinstance(words, dict) else 1
        for i in range(len(padded) - 2):
            counts[padded[i : i + 3]] += n
    return counts


def tally(texts: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    """``(part, n)``: in how many rows of the one column of ``texts`` each part occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        size = 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counts.update(parts(text or ""))
            size += batch.nbytes
            if size > TALLIED:
                yield table(counts)
                counts, size = Counter(), 0
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["part", "n"])

    return texts.mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))


def speller(texts: DataFrame) -> Speller:
    """A character model of the words of all ``texts``, a single column; its size is that of their alphabets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts.update(letter_triples(dict(zip(*(c.to_pylist() for c in batch.columns)))))
        yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["triple", "n"])

    words = tally(texts, lambda text: set(WORD.findall(text.lower())))
    counts = words.mapInArrow(count, "triple string, n long").groupBy("triple").agg(F.sum("n"))
    return Speller(dict(map(tuple, counts.collect())))


def signs(text: str) -> set[str]:
    """The words of a text, marked by a ``$``, and their beginnings."""
    words = set(WORD.findall(text))
    return {w + "$" for w in words} | {w[:n] for w in words for n in BEGINNINGS if len(w) >= n}


class Judge:
    """Telling signs with their weights; the last weight is the constant."""

    def __init__(self, telling: list[str], weights: np.ndarray):
        self.telling, self.weights = telling, weights
        self.place = {s: k for k, s in enumerate(telling)}
        self.heads = {s.rstrip("$")[: BEGINNINGS[0]] for s in telling}

    def present(self, text: str) -> list[int]:
        likely = " ".join(w for w in set(WORD.findall(text)) if w[: BEGINNINGS[0]] in self.heads)
        return [self.place[s] for s in signs(likely) if s in self.place] if likely else []

    def score(self, text: str) -> float:
        total = self.weights[-1] + self.weights[self.present(text)].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def weights(patterns: DataFrame, telling: int, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method.

    ``patterns`` has ``label``, ``present`` (the places of the signs of a document, of
    ``telling``) and ``n``, the number of such documents.  Each round sums slope and
    curvature over all of them.
    """
    size = telling + 1
    found = np.zeros(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size))
        for batch in batches:
            label, n = (batch.column(k).to_numpy().astype(float) for k in (0, 2))
            present = batch.column(1)
            rows = np.zeros((len(label), size))
            rows[:, -1] = 1
            rows[np.repeat(np.arange(len(label)), present.value_lengths().to_numpy()), present.flatten().to_numpy()] = 1
            p = 1 / (1 + np.exp(-np.clip(rows @ found, -50, 50)))
            total[0] += rows.T @ (n * (label - p))
            total[1:] += (rows * (n * (p * (1 - p) + 1e-6))[:, None]).T @ rows
        yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "part"])

    for _ in range(25):
        sums = patterns.mapInArrow(partial, "place long, part double").groupBy("place").agg(F.sum("part").alias("part")).toArrow()
        total = np.zeros((size + 1) * size)
        total[sums["place"].to_numpy()] = sums["part"].to_numpy()
        slope, bend = total[:size] - ridge * found, total[size:].reshape(size, size) + ridge * np.eye(size)
        step = np.linalg.solve(bend, slope)
        found = found + step
        if np.abs(step).max() < 1e-7:
            break
    return found.round(9)  # the order of sums shows in later digits


def scored(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, telling: int = 256):
    """A column: the toxicity of each text of ``documents``, from 0 to 1.

    ``labels`` has ``id`` and ``label`` (1 is toxic); all documents with a label are
    learned from, and the ``telling`` signs that set the two kinds apart most are kept.
    NULL and empty texts have no signs and score lowest.  Without labels of both kinds
    every text scores 0.
    """
    small_batches(documents)
    labels = saved(labels.where("id IS NOT NULL AND label IN (0, 1)").select("id", "label").distinct(), "labels")
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    if labels.select("label").distinct().count() < 2:
        return F.lit(0.0)
    if labels.count() <= MOST_SENT:  # a label is a few bytes: sent to the texts, it saves shuffling these
        labels = F.broadcast(labels)
    spelled = speller(rows.select("text"))

    @F.arrow_udf(StringType())
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([" ".join(sorted(set(WORD.findall(spelled.restore(t))))) for t in texts.to_pylist()], pa.string())

    known = saved(rows.join(labels, "id").select("label", words("text").alias("words")), "labelled-words")
    sizes = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return F.lit(0.0)
    toxic, clean = (tally(known.where(F.col("label") == k).select("words"), signs).withColumnRenamed("n", f"n{k}") for k in (1, 0))
    share = [(F.coalesce(f"n{k}", F.lit(0)) + 0.5) / (sizes[k] + 1) for k in (0, 1)]
    top = toxic.where("n1 >= 3").join(clean, "part", "left").orderBy((F.log(share[1] / share[0]) * F.sqrt("n1")).desc(), "part")
    judge = Judge([r.part for r in top.limit(telling).collect()], np.zeros(1))

    @F.arrow_udf(ArrayType(IntegerType()))
    def present_in(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(judge.present(t)) for t in texts.to_pylist()], pa.list_(pa.int32()))

    patterns = known.select("label", present_in("words").alias("present")).groupBy("label", "present").agg(F.count(F.lit(1)).alias("n"))
    judge = Judge(judge.telling, weights(saved(patterns, "sign-patterns"), len(judge.telling)))

    @F.arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([judge.score(spelled.restore(t or "")) for t in texts.to_pylist()], pa.float64())

    return score(F.col(f"`{text_col}`"))
