"""A fetch task that dies and is retried still reports each page once."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = textwrap.dedent(
    """
    import json, os, sys
    sys.path.insert(0, sys.argv[1])
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from tapline.plans import extract
    from tapline.sources import landed
    from tests.rows import run, runs_df

    scratch = sys.argv[2]
    spark = (SparkSession.builder.master("local[2,3]")
             .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
             .config("spark.tapline.store", scratch).getOrCreate())
    spark.sparkContext.setLogLevel("ERROR")

    class DiesOnce:
        # Made up for the test: the first attempt of every task is killed
        # outright (not a page error), as if its executor were lost.
        def __call__(self, run_date, page, per_page):
            if TaskContext.get().attemptNumber() == 0:
                raise SystemExit("executor lost")
            return 200, json.dumps([{"id": f"p{page}-{i}"} for i in range(3)])

    runs = runs_df(spark, [run("2026-03-31", 1000, 5, "2026-03-31T09:00:00")])
    out = extract.fetch_planned_pages(spark, runs, DiesOnce(), scratch + "/landed", scratch + "/status",
                                      parallelism=2)
    rows = sorted((r.page_number, r.status) for r in out.collect())
    recs = landed.page_records(landed.read_page_files(spark, scratch + "/landed")).count()
    print(json.dumps({"rows": rows, "records": recs}))
    """
)


def test_retried_fetch_tasks_report_each_page_once():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    res = subprocess.run(
        [sys.executable, "-c", SCRIPT, REPO, scratch],
        cwd=REPO,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert res.returncode == 0, res.stderr[-2000:]
    line = [x for x in res.stdout.splitlines() if x.startswith("{")][-1]
    import json

    got = json.loads(line)
    assert got["rows"] == [[p, "completed"] for p in range(1, 6)]
    assert got["records"] == 15
