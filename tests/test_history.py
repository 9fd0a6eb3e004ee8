"""History tables: day-by-day merges equal the one-pass build; re-merges change nothing."""

import pytest
from pyspark.sql import functions as F

from tapline.operators import changes, history
from tapline.operators.dedup import snapshot_gold_rows
from tapline.sources import tables
from tests.compare import data_dir


def _rows(df):
    return sorted(map(lambda r: tuple(r), df.collect()), key=repr)


def _inputs(spark, scale="odd"):
    snaps = tables.snapshots(spark, data_dir(scale))
    gold = snapshot_gold_rows(snaps).cache()
    dates = changes.snapshot_dates(snaps).cache()
    return gold, dates, [r.source_date for r in dates.orderBy("source_date").collect()]


def test_current_directory_merges_equal_bulk(spark):
    gold, _, days = _inputs(spark)
    bulk = history.current_directory(gold)
    cur = history.current_directory(gold.where(F.col("source_date") == days[0]))
    for d in days[1:6]:
        cur = history.merge_current(cur, gold, d).checkpoint(eager=True)
    partial = history.current_directory(gold.where(F.col("source_date") <= days[5]))
    assert _rows(cur) == _rows(partial)
    again = history.merge_current(cur, gold, days[5])
    assert _rows(again) == _rows(cur)
    assert bulk.count() == gold.where(F.col("id").isNotNull()).select("id").distinct().count()


def test_history_merges_equal_bulk_and_remerge_is_noop(spark):
    gold, dates, days = _inputs(spark)
    upto = days[5]
    first = changes.annotated(gold.where(F.col("source_date") == days[0]), dates)
    hist = history.history_from(first, F.lit(days[0]))
    for prev, d in zip(days[0:5], days[1:6], strict=True):
        hist = history.merge_history(hist, gold, d, prev).checkpoint(eager=True)
    bulk = history.history_from(changes.annotated(gold.where(F.col("source_date") <= upto), dates), F.lit(upto))
    assert _rows(hist) == _rows(bulk)
    again = history.merge_history(hist, gold, days[5], days[4])
    assert _rows(again) == _rows(hist)
    for k in range(1, 6):
        after = days[k + 1] if k < 5 else None
        assert _rows(history.merge_history(hist, gold, days[k], days[k - 1], after)) == _rows(hist)
    with pytest.raises(ValueError, match="follows"):
        history.merge_history(hist, gold, days[2], days[1])


@pytest.mark.parametrize("order", [(4, 0, 2, 1, 3), (1, 2, 4, 3, 0)])
def test_history_does_not_depend_on_the_order_of_dates(spark, order):
    gold, dates, days = _inputs(spark)
    hist, merged = None, []
    for k in order:
        if hist is None:
            hist = history.history_from(changes.annotated(gold.where(F.col("source_date") == days[k]), dates), F.lit(days[k]))
        else:
            before, after = max((d for d in merged if d < days[k]), default=None), min((d for d in merged if d > days[k]), default=None)
            hist = history.merge_history(hist, gold, days[k], before, after)
        merged.append(days[k])
        hist = hist.checkpoint(eager=True)
        some = gold.where(F.col("source_date").isin(merged))
        assert _rows(hist) == _rows(history.history_from(changes.annotated(some, changes.snapshot_dates(some)), F.lit(max(merged))))
