"""Jobs that stop and start again end where an uninterrupted run ends."""

import numpy as np

from orrery.plans.clustering import resume_run
from orrery.plans.kmeans import persist_points
from orrery.plans.vectors import RUN_PREFIX, current_valid_points
from orrery.sources.tables import load_table
from orrery.streaming import upsert


def test_resumed_run_continues_from_its_own_files(spark, sf0001, tmp_path):
    points = persist_points(current_valid_points(spark, sf0001))
    saved = load_table(spark, sf0001, "model_files")
    whole, _, steps = resume_run(spark, saved, RUN_PREFIX, str(tmp_path / "whole"), points)
    part = str(tmp_path / "part")
    _, _, stopped = resume_run(spark, saved, RUN_PREFIX, part, points, max_step=4)
    assert stopped == 4 < steps
    for _ in range(2):  # the second restart finds the run finished
        model, _, last = resume_run(spark, saved, RUN_PREFIX, part, points)
        assert last == steps
        np.testing.assert_allclose(model, whole, rtol=1e-9)
    assert len(list((tmp_path / "part").iterdir())) == steps - 3


def test_keyed_stream_tables_read_the_same_after_merges_and_repeated_batches(spark, tmp_path):
    path, current = str(tmp_path / "table"), {}
    rng = np.random.default_rng(2)
    for batch in range(7):
        rows = {int(key): batch * 100 + int(key) for key in rng.integers(0, 12, 5)}
        current |= rows
        df = spark.createDataFrame([(k, v, batch) for k, v in rows.items()], "key int, value int, version int")
        for _ in range(2 if batch in (2, 5) else 1):  # a merging batch may run again
            upsert.write_batch(df, batch, path, ["key"], ["version"], merge_every=3)
        table = upsert.read_latest(spark, path, ["key"], ["version"], ["key", "value"]).collect()
        assert {r["key"]: r["value"] for r in table} == current
    assert spark.read.parquet(f"{path}/merged").select("upto").distinct().count() == 2
