import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from orrery.plans import changed_words
from orrery.plans.changed_words import apply_changes, start_totals, take_new_changes
from orrery.session import scratch_path
from tests.helpers import assert_same_bag, duck_connection, duck_rows, spark_rows

CHANGES = "change_id long, line_id long, value string, changed_at timestamp, arrived_at timestamp"


def recount(lines, changes):
    texts = dict(lines) | {line: text for _, line, text, _, _ in sorted(changes, key=lambda c: (c[3], c[0]))}
    return Counter(word for text in texts.values() for word in (text or "").split(" ") if word)


def test_totals_equal_a_recount_after_every_delivery(spark):
    rng, start = random.Random(5), datetime(2026, 1, 1)
    text = lambda: rng.choice([None, "", *[" ".join(rng.choices("abcdef", k=4)) for _ in range(8)]])
    lines = [(i, text()) for i in range(60)]
    changes = [(i, rng.choice([1, 1, 1, *range(70)]), text(), start + timedelta(hours=rng.randrange(40)), start + timedelta(hours=i)) for i in range(120)]
    path, table = scratch_path(spark, "totals"), spark.createDataFrame(lines, "line_id long, value string")
    start_totals(spark, path, table)
    for end in (30, 30, 80, 120):  # a delivery comes twice; changes are not in the order in which they were made
        found = take_new_changes(spark, path, table, spark.createDataFrame(changes[:end] + changes[:3], CHANGES))
        assert dict(spark_rows(found, ["word", "count"])) == recount(lines, changes[:end])
    found = apply_changes(spark, path, table, spark.createDataFrame(rng.sample(changes, 50), CHANGES))
    assert dict(spark_rows(found, ["word", "count"])) == recount(lines, changes)


def test_a_failed_update_changes_nothing(spark, monkeypatch):
    path, table = scratch_path(spark, "totals"), spark.createDataFrame([(1, "a b")], "line_id long, value string")
    start_totals(spark, path, table)
    changes = spark.createDataFrame([(1, 1, "b c", datetime(2026, 1, 1), datetime(2026, 1, 1))], CHANGES)
    with monkeypatch.context() as broken:
        write = changed_words._write_state
        broken.setattr(changed_words, "_write_state", lambda folder, totals, latest: (write(folder, totals, latest), 1 / 0))
        with pytest.raises(ZeroDivisionError):
            take_new_changes(spark, path, table, changes)
    assert dict(spark_rows(take_new_changes(spark, path, table, changes), ["word", "count"])) == {"b": 1, "c": 1}


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_job_equals_reference_sql(spark, tables, request):
    folder, columns = request.getfixturevalue(tables), ["word", "count"]
    expected = duck_rows(duck_connection(folder), changed_words.WORD_COUNT_CHANGES_SQL, columns)
    assert_same_bag(spark_rows(changed_words.word_count_changes_job(spark, folder), columns), expected)
