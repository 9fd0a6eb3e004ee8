import random
import re

import numpy as np
import xxhash

from tapline.llm import simhash
from tapline.sources.tables import read_table
from tests.compare import data_dir


def bits(text, n=3):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    runs = [words[i : i + n] for i in range(len(words) - n + 1)] or [words]
    hashes = [xxhash.xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(prints, most):
    """Smallest id reachable, by looking at all pairs."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= most and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def check(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(df, **options).collect()}
    prints = {i: bits(t) for i, t in rows}
    groups = components(prints, options.get("max_bits", 2))
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}


def test_small_texts(spark):
    rng = random.Random(3)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    rows = [(100, None), (101, ""), (102, " \t\n"), (103, "one"), (104, "ONE"), (105, "Été ÉTÉ"), (106, "a b c d " * 5000)]
    for i in range(60):  # copies with a few changed words, which chain
        base[rng.randrange(400)] = "changed"
        rows.append((i, " ".join(base)))
    check(spark, rows)


def test_links_chain_inside_a_bucket():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 8, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64)
    prints = np.unique(seeds[rng.integers(0, 8, 400)] ^ np.bitwise_xor.reduce(flips, axis=1))
    got = simhash.linked(prints, 2)
    label = components(dict(enumerate(map(int, prints))), 2)
    pairs = set(zip(got.tolist(), label.values()))
    assert len(pairs) == len(set(got.tolist())) == len(set(label.values()))


def test_every_close_pair_shares_a_bucket():
    masks = simhash.bucket_masks(2, 6)
    for a in range(64):
        for b in range(64):
            assert any(not (m & (1 << a | 1 << b)) for m in (m % 2**64 for m in masks))


def test_repeated_rows_null_ids_and_no_rows(spark):
    df = spark.createDataFrame([(2, "a b c", 1), (2, "a b c", 1), (None, "a b c", 1), (None, "d e f", 1)],
                               "doc_id long, text string, component_id int")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.near_duplicates(df).collect())
    assert got == [(0, 0), (0, 2), (2, 2), (2, 2)]
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_table(spark):
    rows = [tuple(r) for r in read_table(spark, data_dir("odd"), "documents").select("doc_id", "text").collect()]
    check(spark, rows)
