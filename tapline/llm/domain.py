"""How close documents are to a target text, as a difference of cross-entropies.

Two character models with one vocabulary and one way of smoothing are counted, one
from the target and one from the whole corpus.  What each character costs under the
two, averaged over a document, shows whether it reads more like the target than
the corpus does.  The vocabulary is every character that occurs.  The models are
tables that grow with the texts.  Documents are scored in blocks: the n-grams of a
block, each once, are joined with the models, so that little is moved and no
process holds a whole model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.llm.common import saved, small_batches

ORDER = 4  # characters of an n-gram
SMOOTHING = 8.0  # weight of the next shorter n-gram, in characters seen
BITS = 21  # of a character: its code point plus one; 0 precedes the text
SLAB = 2**16 - ORDER  # characters looked at together, so that they have fewer than 2**16 kinds
BLOCK = 2**22  # characters of the documents that are scored together, if there is more than one


class Grams:
    """Counts the n-grams of a few texts at a time, exactly.

    Characters are numbered as they are met, so that an n-gram is one 64-bit number
    while it is counted.
    """

    def __init__(self):
        self.number, self.chars = np.zeros(2**BITS, np.uint64), np.zeros(2**16, np.int64)
        self.met = 0

    def counted(self, padded: np.ndarray, ends: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(head, last, n)``: the characters before the last one, that one, and how often they occur.

        ``ends`` tells which places n-grams start at, all by default.
        """
        numbers = self.number[padded]
        if not numbers.all():
            new = np.unique(padded[numbers == 0])
            if self.met + len(new) >= 2**16:
                self.__init__()
                new = np.unique(padded)
            self.number[new] = np.arange(self.met + 1, self.met + 1 + len(new))
            self.chars[self.met + 1 : self.met + 1 + len(new)] = new
            self.met += len(new)
            numbers = self.number[padded]
        size = len(padded) - ORDER + 1
        gram = numbers[:size]
        for k in range(1, ORDER):
            gram = gram << np.uint64(16) | numbers[k : size + k]
        gram, n = np.unique(gram if ends is None else gram[ends], return_counts=True)
        parts = [self.chars[(gram >> np.uint64(16 * k)) & np.uint64(0xFFFF)] for k in range(ORDER - 1, -1, -1)]
        return parts[0] << 2 * BITS | parts[1] << BITS | parts[2], parts[3], n


def slabs(text: str) -> Iterator[np.ndarray]:
    """The characters of a text in parts that overlap, so that each n-gram is in one of them."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    padded = np.concatenate([np.zeros(ORDER - 1, np.int64), codes.astype(np.int64) + 1])
    for at in range(0, len(codes), SLAB):
        yield padded[at : at + SLAB + ORDER - 1]


def blocks(rows: DataFrame) -> DataFrame:
    """``(block, ids, texts)``: the ``id`` and ``text`` of neighbouring rows together."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            kinds = [pa.list_(batch.schema.field(n).type) for n in ("id", "text")]
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and size + len(row[2] or "") > BLOCK:
                    yield together(waiting, kinds)
                    waiting, size = [], 0
                waiting.append(row)
                size += len(row[2] or "")
        if waiting:
            yield together(waiting, kinds)

    def together(waiting: list, kinds: list[pa.DataType]) -> pa.RecordBatch:
        first, ids, texts = zip(*waiting)
        return pa.record_batch([pa.array(first[:1]), pa.array([ids], kinds[0]), pa.array([texts], kinds[1])], ["block", "ids", "texts"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select(F.monotonically_increasing_id().alias("row"), "id", "text").mapInArrow(
        pack, f"block long, ids array<{kind}>, texts array<string>")


def block_counts(packed: DataFrame) -> DataFrame:
    """``(block, head, last, n)``: how often each n-gram occurs in a block."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in batches:
            for block, texts in zip(*(c.to_pylist() for c in batch.columns)):
                total: Counter = Counter()
                for parts in joined(part for text in texts for part in slabs(text or "")):
                    together = np.concatenate(parts)
                    starts = np.ones(len(together) - ORDER + 1, bool)
                    for end in np.cumsum([len(part) for part in parts])[:-1]:
                        starts[end - ORDER + 1 : end] = False  # these would run into the next text
                    head, last, n = (c.tolist() for c in grams.counted(together, starts))
                    for gram, k in zip(zip(head, last), n):
                        total[gram] += k
                heads, lasts = zip(*total) if total else ((), ())
                yield pa.record_batch([pa.array([block] * len(total), pa.int64()), pa.array(heads, pa.int64()), pa.array(lasts, pa.int32()),
                                       pa.array(total.values(), pa.int64())], ["block", "head", "last", "n"])

    def joined(parts: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
        waiting, size = [], 0
        for part in parts:
            if waiting and size + len(part) >= 2**16:
                yield waiting
                waiting, size = [], 0
            waiting.append(part)
            size += len(part)
        if waiting:
            yield waiting

    return packed.select("block", "texts").mapInArrow(count, "block long, head long, last int, n long")


def costs(target: DataFrame, corpus: DataFrame) -> DataFrame:
    """``(head, last, target, corpus)``: what the last character of each n-gram costs in both models, in nats.

    Each length of context is smoothed with the next shorter one, down to equal shares.
    """
    names = ("target", "corpus")
    both = [counts.select("head", "last", *((F.col("n") if n == name else F.lit(0)).cast("long").alias(n) for n in names))
            for name, counts in zip(names, (target, corpus))]
    grams = saved(both[0].unionByName(both[1]).groupBy("head", "last").agg(*(F.sum(n).alias(n) for n in names)), "n-grams")
    characters = max(1, grams.select("last").distinct().count())
    chance = None
    for length in range(ORDER):
        context = F.col("head").bitwiseAND(F.lit(2 ** (BITS * length) - 1))
        seen = grams.groupBy(context.alias("head"), "last").agg(*(F.sum(n).alias(n) for n in names))
        all_seen = seen.groupBy("head").agg(*(F.sum(n).alias(f"all_{n}") for n in names))
        rows = seen.join(all_seen, "head")
        if chance is None:
            rows = rows.withColumns({f"less_{n}": F.lit(1 / characters) for n in names})
        else:
            shorter = F.col("head").bitwiseAND(F.lit(2 ** (BITS * (length - 1)) - 1))
            rows = rows.withColumn("shorter", shorter).join(
                chance.select(F.col("head").alias("shorter"), "last", *(F.col(n).alias(f"less_{n}") for n in names)), ["shorter", "last"])
        chance = rows.select("head", "last", *(
            ((F.col(n) + SMOOTHING * F.col(f"less_{n}")) / (F.col(f"all_{n}") + SMOOTHING)).alias(n) for n in names))
    return saved(chance.select("head", "last", *((-F.log(n)).cast("float").alias(n) for n in names)), "n-gram-costs")


def scored(documents: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """Per row of ``documents``: its id under its own name, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    Losses are nats per character.  The score is the background's loss less the
    target's: positive for texts that are more like the target than like the corpus.
    All texts of both tables are counted.  NULL and empty texts have no tokens, and
    their losses and score are 0.  Rows that repeat an id are scored one by one.
    """
    small_batches(documents)
    packed = saved(blocks(documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))), "text-blocks")
    met = saved(block_counts(packed), "block-n-grams")
    model = costs(block_counts(blocks(target.select(F.lit(0).alias("id"), F.col(f"`{target_col}`").alias("text")))), met)
    priced = met.join(model, ["head", "last"]).groupBy("block").agg(F.collect_list(F.struct("head", "last", "target", "corpus")).alias("costs"))
    names = ["id", "n_tokens", "target_loss", "background_loss", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams()
        for batch in batches:
            for ids, texts, known in zip(*batch.columns):
                out = np.zeros((len(texts), 4))
                if known.is_valid:
                    head, last, *losses = (known.values.field(k).to_numpy(zero_copy_only=False) for k in range(4))
                    heads, place = np.unique(head, return_inverse=True)
                    spots = place << BITS | last
                    order = np.argsort(spots)
                    spots, losses = spots[order], np.stack(losses)[:, order].astype(np.float64)
                    for row, text in zip(out, texts.as_py()):
                        for part in slabs(text or ""):
                            head, last, n = grams.counted(part)
                            at = np.searchsorted(spots, np.searchsorted(heads, head) << BITS | last)
                            row[:3] += n.sum(), *(losses[:, at] @ n)
                out[:, 1:3] /= np.maximum(out[:, :1], 1)
                out[:, 3] = out[:, 2] - out[:, 1]
                yield pa.record_batch([ids.values, pa.array(out[:, 0].astype(np.int64)), *map(pa.array, out.T[1:])], names)

    kind = documents.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    found = packed.join(priced, "block", "left").select("ids", "texts", "costs").mapInArrow(
        score, f"id {kind}, n_tokens long, target_loss double, background_loss double, score double")
    return found.withColumnRenamed("id", id_col)
