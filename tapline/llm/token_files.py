"""Token id files: tokenized documents as compressed streams of ids, in the order of their ids.

A file holds whole documents: a directory of their ids and lengths, then all token
ids as :mod:`tapline.llm.id_coding` packs them.  Tasks write files side by side on
shared storage; the returned list says which files count and where each starts
among all tokens, so that a reader finds any document without the others.
"""

from __future__ import annotations

import json
import os
import re
import string
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tapline.llm.common import saved, small_batches
from tapline.llm.id_coding import packed, unpacked
from tapline.sources.storage import fresh_folder

FILE_TOKENS = 2**22  # a file ends with the document that reaches this many, or takes in a small rest
BATCH_TOKENS = 2**20  # about what one batch of documents read back holds
DOCUMENTS = "doc_id long, start long, ids binary"
FILES = "part int, file int, path string, documents long, tokens long"
TEXT_BYTES = 2**24  # about how much text is encoded at a time
JOINED = 1000  # words encoded as one text
MOST_BYTES = 2**24  # of words, remembered before starting over
OTHER, LETTER, DIGIT, SPACE, BREAK, QUOTE, SIGN = range(7)  # kinds of bytes; OTHER can belong to any character


def byte_kinds() -> np.ndarray:
    kinds = np.full(256, OTHER, np.uint8)
    kinds[33:127] = SIGN
    for kind, some in ((LETTER, string.ascii_letters), (DIGIT, string.digits), (SPACE, " "), (BREAK, "\t\n\v\f\r"), (QUOTE, "'")):
        kinds[list(some.encode())] = kind
    return kinds


KINDS = byte_kinds()
BLACK = np.isin(KINDS, (LETTER, DIGIT, QUOTE, SIGN))  # surely no white space
FIRST_BLACK = BLACK | (np.arange(256) > 0xC2) & ~np.isin(np.arange(256), (0xE1, 0xE2, 0xE3))  # nor the first byte of any
# Between which kinds byte-level tokenizers always start a new word; a quote can belong to the letters after it.
APART = np.zeros((7, 7), bool)
APART[LETTER, [DIGIT, SPACE, BREAK, QUOTE, SIGN]] = True
APART[DIGIT, [LETTER, SPACE, BREAK, QUOTE, SIGN]] = True
APART[SIGN, [LETTER, DIGIT, SPACE, BREAK]] = True
APART[QUOTE, [DIGIT, SPACE, BREAK]] = True


def bounds(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each string or binary of an array starts and the last one ends, and their bytes."""
    _, ends, data = words.buffers()
    ends = np.frombuffer(ends, np.int32)[words.offset : words.offset + len(words) + 1]
    return ends - ends[0], np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]


def pieces(kind: pa.DataType, ends: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def word_starts(ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Which bytes of the texts between ``ends`` start a word that is encoded alike without the rest; one more for the end."""
    starts = np.zeros(len(data) + 1, bool)
    kinds, black = KINDS[data], BLACK[data]
    starts[1:-1] = APART.ravel()[kinds[:-1] * np.uint8(7) + kinds[1:]]
    # The last space before a word belongs to it, whatever stands before that space.
    after = FIRST_BLACK[data[1:]]
    after[ends[(ends > 0) & (ends < len(data))] - 1] = False
    starts[:-2] |= (kinds[:-1] == SPACE) & after
    # A single line break is a word.
    starts[2:-1] |= black[:-2] & (kinds[1:-1] == BREAK) & black[2:]
    starts[ends] = True
    return starts


class Words:
    """A tokenizer that takes each word once.

    Texts are cut where byte-level tokenizers always start a new word, and the words not
    met before are encoded, most of them as one text.  Texts that hold an added token,
    and those of other tokenizers, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_file(path)
        kind = json.loads(self.tokenizer.to_str())
        before = kind["pre_tokenizer"] or {}
        self.cuts = (before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]
                     and not kind["normalizer"] and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in kind["added_tokens"]))
        self.added = "|".join(re.escape(t["content"]) for t in kind["added_tokens"])
        # Byte-level tokens are written with a character for each byte, added ones as they are.
        lengths = {i: len(t) for t, i in self.tokenizer.get_vocab().items()}
        lengths |= {t["id"]: len(t["content"].encode()) for t in kind["added_tokens"]}
        self.lengths = np.zeros(max(lengths) + 1, np.int64)
        self.lengths[list(lengths)] = list(lengths.values())
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.binary())
        self.found = pa.array([], pa.list_(pa.uint32()))

    def encoded(self, texts: list[str]) -> pa.ListArray:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(chain.from_iterable(found), pa.uint32()))

    def learn(self, words: pa.BinaryArray) -> np.ndarray:
        """Encode words and remember them; returns their places."""
        ends, data = bounds(words)
        # Words that begin with a space and end with no white space are encoded alike in a row.
        before = data[ends[1:] - 2]  # the first byte of a last character of two
        plain = (data[ends[:-1]] == ord(" ")) & (BLACK[data[ends[1:] - 1]] | (before > 0xC2) & (before < 0xE0))
        row, rest = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
        ends, data = bounds(row)
        ids = self.encoded(pieces(pa.string(), np.append(ends[:-1:JOINED], ends[-1]), data).to_pylist()).flatten()
        starts = np.searchsorted(np.cumsum(self.lengths[ids.to_numpy()]), ends, "right")
        places = len(self.known) + np.where(plain, np.cumsum(plain) - 1, len(row) + np.cumsum(~plain) - 1)
        self.known = pa.concat_arrays([self.known, row, rest])
        self.found = pa.concat_arrays([self.found, pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids),
                                       self.encoded(rest.cast(pa.string()).to_pylist())])
        return places

    def ids(self, texts: pa.Array) -> pa.ListArray:
        """The token ids of each text; NULL counts as empty."""
        texts = pc.fill_null(texts, "")
        if not self.cuts:
            return self.encoded(texts.to_pylist())
        ends, data = bounds(texts.cast(pa.binary()))
        if not len(data):
            return self.encoded(texts.to_pylist())
        starts = word_starts(ends, data)
        if self.added:
            for k in np.flatnonzero(pc.match_substring_regex(texts, self.added)):
                starts[ends[k] + 1 : ends[k + 1]] = False
        at = np.flatnonzero(starts)
        met = pieces(pa.binary(), at, data).dictionary_encode()
        if self.known.nbytes > MOST_BYTES:
            self.forget()
        places = pc.fill_null(pc.index_in(met.dictionary, self.known), -1).to_numpy().copy()
        new = places < 0
        if new.any():
            places[new] = self.learn(met.dictionary.filter(pa.array(new)))
        found = self.found.take(pa.array(places[met.indices.to_numpy()]))
        return pa.ListArray.from_arrays(found.offsets.take(pa.array(np.searchsorted(at, ends))), found.flatten())


@lru_cache(2)
def loaded(path: str) -> Words:
    return Words(path)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Larger batches, as each costs a search through all remembered words."""
    some, size = [], 0
    for batch in batches:
        some.append(batch)
        size += batch.nbytes
        if size >= TEXT_BYTES:
            yield pa.concat_batches(some)
            some, size = [], 0
    if some:
        yield pa.concat_batches(some)


def file_bytes(documents: list[tuple[int | None, np.ndarray]]) -> bytes:
    """A file of ``(doc_id, ids)``: the directory's length, the directory as an Arrow stream, the packed ids."""
    table = pa.record_batch([pa.array([d for d, _ in documents], pa.int64()), pa.array([len(i) for _, i in documents], pa.int64())],
                            ["doc_id", "tokens"])
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(table)
    directory = out.getvalue().to_pybytes()
    return len(directory).to_bytes(8, "little") + directory + packed(np.concatenate([i for _, i in documents]))


def file_documents(data: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """The ``(doc_id, ids)`` of a file in order; raises ValueError where it is damaged."""
    end = 8 + int.from_bytes(data[:8], "little")
    with pa.ipc.open_stream(data[8:end]) as stream:
        table = stream.read_all()
    ids, lengths = unpacked(data[end:]), table["tokens"].to_numpy()
    return zip(table["doc_id"].to_pylist(), np.split(ids, np.cumsum(lengths)[:-1]))


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text",
                      folder: str | None = None) -> DataFrame:
    """Tokenize ``documents`` and write their ids, each followed by ``end_id``, in ascending order of their own.

    ``tokenizer`` is the path of a tokenizer's file, which every executor can read.
    Returns the list of files with ``part`` and ``file``, their order, and ``start``,
    the tokens before each.  Documents without an id come first; those that repeat
    one are ordered by a hash of their text.  A NULL text counts as empty and is
    written as ``end_id`` alone.  A document is never split, however long.
    """
    small_batches(documents)
    root = folder or fresh_folder(documents.sparkSession, "tokens")
    rows = documents.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # given, so that few bytes still keep all cores busy
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        where, base = fs.FileSystem.from_uri(root)
        where.create_dir(base, recursive=True)
        part, numbers = TaskContext.get().partitionId(), count()

        def closed(some: list, tokens: int) -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.ids"  # a task that runs again writes others
            with where.open_output_stream(f"{base}/{name}") as out:
                out.write(file_bytes(some))
            return pa.RecordBatch.from_pylist([{"part": part, "file": next(numbers), "path": f"{root}/{name}", "documents": len(some), "tokens": tokens}],
                                              pa.schema([("part", pa.int32()), ("file", pa.int32()), ("path", pa.string()),
                                                         ("documents", pa.int64()), ("tokens", pa.int64())]))

        full, some, tokens = None, [], 0
        for batch in gathered(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), loaded(tokenizer).ids(batch.column(1))):
                some.append((doc_id, np.append(ids.values.to_numpy(), np.uint32(end_id))))
                tokens += len(some[-1][1])
                if tokens >= FILE_TOKENS:
                    if full:
                        yield closed(*full)
                    full, some, tokens = (some, tokens), [], 0
        if full and full[1] + tokens < FILE_TOKENS * 3 // 2:  # a small file takes nearly as long to code as a large one
            full, some, tokens = None, full[0] + some, full[1] + tokens
        if full:
            yield closed(*full)
        if some:
            yield closed(some, tokens)

    files = saved(rows.mapInArrow(write, FILES), "token-files")
    # Tokens before a file: those of earlier parts, a row each, and of earlier files of its own part.
    sums = files.groupBy("part").agg(F.sum("tokens").alias("all"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("part", F.coalesce(F.sum("all").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return files.join(before, "part").withColumn("start", F.col("before") + F.coalesce(F.sum("tokens").over(within), F.lit(0))).drop("before")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id``, the tokens before it, and its ids as little-endian unsigned 32-bit integers."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                where, name = fs.FileSystem.from_uri(file["path"])
                with where.open_input_file(name) as source:
                    data = source.read()
                start, tokens, some = file["start"], 0, []
                for doc_id, ids in file_documents(data):
                    some.append({"doc_id": doc_id, "start": start, "ids": ids.astype("<u4").tobytes()})
                    start, tokens = start + len(ids), tokens + len(ids)
                    if tokens >= BATCH_TOKENS:
                        yield pa.RecordBatch.from_pylist(some, kinds)
                        tokens, some = 0, []
                yield pa.RecordBatch.from_pylist(some, kinds)

    kinds = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    # A file is a row of a few bytes and a task's worth of reading.
    return files.select("path", "start").repartition(max(1, files.count()), "path").mapInArrow(read, DOCUMENTS)
