"""Two streams feeding one table of measures, on the sample tables and on made-up runs."""

import os
import random
import shutil
import tempfile

from builders import AS_OF, run
from riskframe import catalog
from riskframe.operators import curate, kpis, workload
from riskframe.sources import raw
from riskframe.streaming import controls


def rounded(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows), key=repr)


def test_streams_equal_batch_across_restarts_in_any_order(spark, data_dir, scratch):
    source = f"{data_dir}/odd"
    incoming, root = (tempfile.mkdtemp(prefix="stream-", dir=scratch) for _ in range(2))
    files = []
    for name in ("compliance_checks", "pipeline_runs"):
        written = tempfile.mkdtemp(prefix="batch-", dir=scratch) + "/part"
        raw.read_source(spark, source, name).repartition(3).write.parquet(written)
        files += [(f"{written}/{f}", f"{incoming}/{name}-{f}") for f in os.listdir(written)
                  if f.endswith(".parquet")]
    random.Random(4).shuffle(files)
    for at in range(0, len(files), 2):
        for old, new in files[at:at + 2]:
            shutil.move(old, new)
        streamed = controls.refresh_control_measures(spark, incoming, root, AS_OF, max_files_per_trigger=1)
    again = controls.refresh_control_measures(spark, incoming, root, AS_OF)
    batch = controls.finish_measures(controls.monthly_totals(
        catalog.curated_compliance_checks(spark, source), catalog.curated_pipeline_runs(spark, source)))
    assert rounded(streamed.collect()) == rounded(again.collect()) == rounded(batch.collect())
    assert batch.count() > 5


def test_failure_causes(raw_runs):
    rows = [run("1", status="Failed", error="Timeout: after 3 s", records=5), run("2", status="Failed", error=" Timeout"),
            run("3", status="Skipped", error=" : x", records=None), run("4", error="Warning: slow"),
            run("5", status="Failed", name=None, date=None)]
    runs = curate.curate_pipeline_runs(raw_runs(rows), AS_OF)
    out = workload.run_failure_causes(runs).collect()
    assert sorted(((r[0], r[1], r[2], r[3], r[6]) for r in out), key=repr) == [
        ("incidents_etl", "Timeout", 2, 66.67, 105), ("incidents_etl", None, 1, 33.33, None),
        (None, None, 1, 100.0, 100)]
    assert sum(r.failed_runs for r in out) == kpis.run_success(runs).first()["failed_runs"]
