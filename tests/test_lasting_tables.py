import random
import re
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from orrery.operators.phrases import frequent_phrases
from orrery.operators.sampling import weighted_sample
from orrery.plans import label_codes, vocabulary
from orrery.session import scratch_path
from tests.helpers import assert_same_bag, duck_connection, duck_rows, spark_rows

WORD = re.compile("[^ \t\n\r\f]+")


def brute_phrases(lines, least, share):
    texts = [WORD.findall(value or "") for value in lines]
    needed, length, found = max(least, share * sum(map(bool, texts))), 1, []
    while length < 2 or last:
        length += 1
        runs = [[" ".join(words[i:i + length]) for i in range(len(words) - length + 1)] for words in texts]
        count, last = Counter(p for line in runs for p in line), Counter(p for line in runs for p in set(line))
        last = {p: n for p, n in last.items() if n >= needed}
        found += [(p, length, n, count[p]) for p, n in last.items()]
    return found


def test_phrases_of_any_length(spark):
    rng = random.Random(1)
    lines = ["a a a  b\tc", "a a a", None, "", " "] * 3 + [" ".join(rng.choices("abcdefgh", k=12)) for _ in range(80)] + ["one two three four five six seven eight nine"] * 3
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    for least, share in ((3, 0.0), (2, 0.1)):
        assert_same_bag(spark_rows(frequent_phrases(table, least, share), ["phrase", "length", "lines", "count"]), brute_phrases(lines, least, share))
    assert frequent_phrases(table.limit(0)).collect() == []


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_phrases_of_the_delivered_lines(spark, tables, request):
    folder = request.getfixturevalue(tables)
    lines = [r[0] for r in duck_connection(folder).sql("SELECT any_value(value) FROM text_lines GROUP BY line_id").fetchall()]
    assert_same_bag(spark_rows(vocabulary.frequent_phrases_job(spark, folder), ["phrase", "length", "lines", "count"]), brute_phrases(lines, 10, 0.0001))


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
def test_vocabulary_of_any_window(spark, tables, request):
    folder, words = request.getfixturevalue(tables), {}
    sql = "SELECT any_value(value), any_value(written_at)::DATE FROM text_lines WHERE value IS NOT NULL AND written_at IS NOT NULL GROUP BY line_id"
    for value, day in duck_connection(folder).sql(sql).fetchall():
        words.setdefault(day, set()).update(WORD.findall(value))
    found = vocabulary.distinct_words_by_window(spark, folder).collect()
    assert {r["day"] for r in found} == set(words)
    for r in found:
        for n in (7, 28):
            exact = len(set().union(*(words.get(r["day"] - timedelta(days=i), ()) for i in range(n))))
            assert abs(r[f"words_{n}d"] - exact) <= max(1, 0.02 * exact)


def test_sketches_take_late_and_repeated_lines(spark):
    path, day = scratch_path(spark, "sketches"), date(2026, 1, 5)
    for rows in ([(day, "a b"), (day + timedelta(days=9), "")], [(day, "b c"), (day - timedelta(days=1), "d")], [(day, "b c")]):
        folder = vocabulary.store_word_sketches(spark, path, spark.createDataFrame(rows, "day date, value string"))
    found = {r["day"]: (r["words_1d"], r["words_2d"]) for r in vocabulary.words_in_windows(spark.read.parquet(folder), (1, 2)).collect()}
    assert found == {day: (3, 4), day - timedelta(days=1): (1, 1), day + timedelta(days=9): (0, 0)}


def test_codes_never_change(spark):
    days, together, apart = [date(2026, 1, d) for d in (1, 2, 3)] + [None], scratch_path(spark, "codes"), scratch_path(spark, "codes")
    rows = [(label, day) for day, labels in zip(days, ["ba", "cab_", "A b", "aZ"]) for label in [*labels, None, ""]]
    table = lambda some: spark.createDataFrame(some, "label string, day date")
    before = {}
    for day in [days[0], *days]:  # the first delivery comes twice
        now = {r["label"]: (r["label_code"], r["first_day"]) for r in label_codes.add_labels(spark, apart, table([r for r in rows if r[1] == day])).collect()}
        assert before.items() <= now.items() and sorted(code for code, _ in now.values()) == list(range(len(now)))
        before = now
    assert {r["label"]: (r["label_code"], r["first_day"]) for r in label_codes.add_labels(spark, together, table(rows)).collect()} == now
    assert [label for label, _ in sorted(now.items(), key=lambda item: item[1][0])] == ["", "a", "b", "_", "c", " ", "A", "Z"]


@pytest.mark.parametrize("tables", ["sf001", "odd_dir"])
@pytest.mark.parametrize("job, sql, columns", [
    (label_codes.stable_label_codes, label_codes.STABLE_LABEL_CODES_SQL, ["label", "label_code", "first_day"]),
    (label_codes.weighted_specimen_sample, label_codes.WEIGHTED_SPECIMEN_SAMPLE_SQL, ["site", "rank", "specimen_id", "weight_g"])])
def test_jobs_equal_reference_sql(spark, tables, job, sql, columns, request):
    folder = request.getfixturevalue(tables)
    assert_same_bag(spark_rows(job(spark, folder), columns), duck_rows(duck_connection(folder), sql, columns))


def test_heavier_rows_are_drawn_more_often(spark):
    rows = [(g, g * 4 + i, float(i + 1)) for g in range(4000) for i in range(4)]
    drawn = Counter(r["id"] % 4 for r in weighted_sample(spark.createDataFrame(rows, "g long, id long, w double"), "g", "id", "w", 1).collect())
    assert np.allclose([drawn[i] / 4000 for i in range(4)], [0.1, 0.2, 0.3, 0.4], atol=0.03)
    odd = [(1, 1, 0.0), (1, 2, -1.0), (1, 3, float("nan")), (1, 4, float("inf")), (1, 5, None), (1, 6, 2.0)]
    assert [r["id"] for r in weighted_sample(spark.createDataFrame(odd, "g long, id long, w double"), "g", "id", "w", 3).collect()] == [6]
