import random

from tapline.llm import line_dedup
from tapline.sources.tables import read_table
from tests.compare import data_dir


def close(a, b):
    """One edit apart at most."""
    if abs(len(a) - len(b)) > 1 or len(a) > len(b):
        return len(a) == len(b) + 1 and close(b, a)
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def expected(rows, shortest):
    before, seen, out = [], set(), {}
    for doc, text in sorted(rows):
        kept = []
        for line in (text or "").split("\n"):
            if not (line.strip() and line in seen) and (len(line) < shortest or not any(close(line, b) for b in before)):
                kept.append(line)
            seen.add(line)
            if len(line) >= shortest:
                before.append(line)
        out[doc] = None if text is None else "\n".join(kept)
    return out


def check(spark, rows, shortest):
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = line_dedup.without_repeats(df, shortest=shortest).collect()
    want = expected(rows, shortest)
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(rows)
    for r in got:
        if r.text is not None:
            assert r.n_lines - r.n_removed == (len(r.text.split("\n")) if r.text or r.n_lines > r.n_removed else 0)


def test_random_lines_over_few_letters(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join("".join(rng.choice("abé") for _ in range(rng.randrange(3, 9))) for _ in range(5))) for i in range(60)]
    check(spark, rows + [(70, None), (71, ""), (72, "\n\n"), (73, "x" * 100_000), (74, "x" * 99_999 + "y")], 5)


def test_variants_of_close_lines_meet():
    a, b, c = (line_dedup.variants(x).tolist() for x in ("abcd", "abxd", "abd"))
    assert a[3] == b[3] == c[0] and len(set(a)) == 5
    assert len(set(line_dedup.variants("aab").tolist())) == 3


def test_repeated_rows_null_ids_and_no_rows(spark):
    line = "a line that is long enough"
    df = spark.createDataFrame([(1, line, 0), (1, line, 0), (None, line, 0), (2, line + "!\nshort", 0)], "doc_id long, text string, n_lines int")
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in line_dedup.without_repeats(df).collect())
    assert got == [(0, line, 0), (1, line, 0), (1, line, 0), (2, "short", 1)]
    assert line_dedup.without_repeats(df.limit(0)).count() == 0


def test_table_exact_repeats(spark):
    rows = [tuple(r) for r in read_table(spark, data_dir("odd"), "documents").select("doc_id", "text").collect()]
    got = {r.doc_id: r.text for r in line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    seen = set()
    for doc, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            assert got[doc] is None
            continue
        left = set(got[doc].split("\n"))
        for line in text.split("\n"):
            assert line.strip() or len(line) >= 20 or line in left
            assert line not in seen or line not in left
        seen |= {x for x in text.split("\n") if x.strip() or len(x) >= 20}


def test_short_lines_go_if_they_are_equal(spark):
    check(spark, [(1, "Menu\n\nHome\nfirst"), (2, "Menu\n\nHome\nsecond\n  "), (3, "Menus\n  \nHome")], 20)
