from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_drop_only_copies_and_junk(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumn("score", F.lit("mine")).withColumn("id", F.lit(7)).withColumn("stay", F.lit(1))
    docs = docs.union(docs.limit(5))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd_dir).cache()
        assert after.columns == docs.columns
        assert after.where("score = 'mine' AND id = 7").count() == after.count() > 0.8 * docs.count()
        if "copies" in name:
            assert after.count() == after.select("doc_id").distinct().count()
        docs = after
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_copies_among_rows_that_share_an_id(spark, odd_dir):
    # Made-up texts: under each id a longer one occurs twice and a shorter one once.
    texts = {None: ("the long text that has a copy", "another"), 1: ("one more long text with its own copy", "short")}
    docs = spark.createDataFrame([(i, text, "en") for i, (a, b) in texts.items() for text in (a, a, b)], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.first_of_equal, corpus_pipeline.first_of_similar):
        after = stage(spark, docs, odd_dir).collect()
        assert sorted((r["doc_id"] or 0, r["text"]) for r in after) == sorted((i or 0, text) for i, pair in texts.items() for text in pair)
