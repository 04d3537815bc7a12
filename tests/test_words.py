import pytest

from orrery.operators import phrases
from orrery.operators import words as W
from orrery.plans import words as P
from tests.helpers import assert_same_bag, duck_rows, spark_rows

CASES = [
    (P.word_count_job, P.WORD_COUNT_SQL, ["word", "count"]),
    (P.word_count_space_job, P.SPACE_WORD_COUNT_SQL, ["word", "count"]),
    (P.top_ten_words_job, P.TOP_TEN_WORDS_SQL, ["rank", "word", "count"]),
    (P.document_word_count, P.DOCUMENT_WORD_COUNT_SQL, ["word", "count"]),
    (P.token_totals, P.TOKEN_TOTALS_SQL, ["lines", "null_lines", "ws_tokens", "ws_distinct", "sp_tokens",
                                          "sp_distinct", "sp_empty"]),
    (P.word_count_per_document, P.WORD_COUNT_PER_DOCUMENT_SQL, ["doc_path", "word", "count"]),
    (P.top_words_per_document, P.TOP_WORDS_PER_DOCUMENT_SQL, ["doc_path", "rank", "word", "count"]),
    (P.distinctive_words_job, P.DISTINCTIVE_WORDS_SQL, ["doc_path", "rank", "word", "count", "files", "score"]),
    (P.word_document_frequency, P.WORD_DOCUMENT_FREQUENCY_SQL, ["word", "documents", "count"]),
    (P.write_word_counts_tsv, P.WRITE_WORD_COUNTS_TSV_SQL, ["line"]),
    (P.write_word_counts_tuple, P.WRITE_WORD_COUNTS_TUPLE_SQL, ["line"]),
    (P.read_word_counts, P.READ_WORD_COUNTS_SQL, ["word", "count"]),
    (P.word_count_merge, P.WORD_COUNT_MERGE_SQL, ["word", "count"]),
    (P.word_pairs_job, P.WORD_PAIRS_SQL, ["word", "next_word", "count", "share"]),
    (P.split_document_lines, P.SPLIT_DOCUMENT_LINES_SQL, ["doc_id", "line_no", "value"]),
]


@pytest.mark.parametrize("query,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_word_query_matches_sql(spark, request, which, query, sql, cols):
    tables = request.getfixturevalue(which)
    con = request.getfixturevalue("duck_sf001" if which == "sf001" else "duck_odd")
    assert_same_bag(spark_rows(query(spark, tables), cols), duck_rows(con, sql, cols))


def test_distinctive_words_are_the_same_whether_joined_or_sent_to_tasks(spark, sf001, duck_sf001, monkeypatch):
    monkeypatch.setattr(W, "COMMON_ROWS", 50)
    cols = ["doc_path", "rank", "word", "count", "files", "score"]
    assert_same_bag(spark_rows(P.distinctive_words_job(spark, sf001), cols), duck_rows(duck_sf001, P.DISTINCTIVE_WORDS_SQL, cols))


def test_distinctive_words_of_no_files(spark):
    assert W.distinctive_words(spark.createDataFrame([], "doc_path string, word string, count long"), "doc_path").count() == 0


def test_approx_distinct_words_within_two_percent(spark, sf001, duck_sf001):
    row = P.approx_distinct_words(spark, sf001).collect()[0]
    exact = duck_rows(duck_sf001, f"SELECT count(*) AS d, sum(count) AS t FROM ({P.WORD_COUNT_SQL})", ["d", "t"])[0]
    assert abs(row["distinct_words"] - exact[0]) <= 0.02 * exact[0]
    assert row["tokens"] == exact[1]


def test_approx_top_words_bounds(spark, sf001, duck_sf001):
    got = P.approx_top_words(spark, sf001).collect()
    exact = dict(duck_rows(duck_sf001, P.WORD_COUNT_SQL, ["word", "count"]))
    n_tokens = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    cut = ranked[99] if len(ranked) >= 100 else 0
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    assert len(got) == min(100, len(exact))
    returned = {r["word"] for r in got}
    for r in got:
        assert abs(r["estimate"] - exact[r["word"]]) <= 0.001 * n_tokens
        assert exact[r["word"]] >= cut - 0.002 * n_tokens
    for w, c in exact.items():
        if c > cut + 0.002 * n_tokens:
            assert w in returned


def test_tasks_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(W, "TASK_LINES", 100, raising=False)
    lines = spark.range(1000).selectExpr("id AS line_id", "concat('w', id) AS value")
    once = W.distinct_lines(lines.union(lines.limit(50)))
    assert once.rdd.getNumPartitions() == 11
    assert once.count() == 1000


def test_phrases_are_the_same_whether_sent_to_tasks_or_joined(spark, monkeypatch):
    lines = spark.range(40).selectExpr("id AS line_id", "concat('a b c a b x', id % 20) AS value")
    monkeypatch.setattr(phrases, "SENT_PHRASES", 0)
    joined = sorted(phrases.frequent_phrases(lines).collect())
    monkeypatch.setattr(phrases, "SENT_PHRASES", 100)
    assert sorted(phrases.frequent_phrases(lines).collect()) == joined
    assert ("a b", 2, 40, 80) in joined and ("a b c a b", 5, 40, 40) in joined
