"""Pages of replaced runs leave their day, and only that day is loaded again."""

import json

from tapline.plans import cleanup
from tests.compare import assert_same, data_dir
from tests.rows import  run


def content(*ids):
    return json.dumps([{"id": i, "name": f"brewery {i}"} for i in ids])


def test_matches_its_sql(spark):
    for scale in "sf0.001", "odd":
        root = data_dir(scale)
        assert_same(cleanup.stale_page_cleanup(spark, root), root, cleanup.STALE_PAGE_CLEANUP_SQL)
