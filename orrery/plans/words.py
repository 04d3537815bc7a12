"""Word-frequency jobs over delivered text lines and shared documents.

Delivered lines (``text_lines``) may arrive several times; copies share a ``line_id`` and each line counts once.
White-space words are maximal runs of characters other than space, tab, LF, CR and FF; the space rule splits at
every single space so that empty words count. Words are kept exactly as written (case, punctuation, Unicode form).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orrery.operators import words as W
from orrery.session import scratch_path
from orrery.sources import counts as C
from orrery.sources.tables import load_table, table_path
from orrery.sources.text import split_text_lines
from orrery.sources.versions import current_folder, publish


def delivered_lines(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("value",)) -> DataFrame:
    """Each delivered line once, with the ``keep`` columns."""
    return W.distinct_lines(load_table(spark, tables_dir, "text_lines").select("line_id", *keep), keep=keep)


def run_word_count_job(spark: SparkSession, input_path: str, output_path: str, tokenizer: str = "whitespace",
                       fmt: str = "tsv") -> str:
    """The batch word-count job: read delivered lines from ``input_path``, count, write part files."""
    lines = W.distinct_lines(spark.read.parquet(input_path).select("line_id", "value"))
    return C.write_word_counts(W.word_count(lines, tokenizer=tokenizer), output_path, fmt)


def run_word_count_folder(spark: SparkSession, input_folder: str, output_folder: str, tokenizer: str = "whitespace",
                          fmt: str = "tsv") -> str:
    """The batch word-count job over a folder of plain UTF-8 text files. Every line counts, equal ones too."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(input_folder)
    return C.write_word_counts(W.word_count(lines, tokenizer=tokenizer), output_folder, fmt)


def word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space word count of the delivered lines, written as ``word<TAB>count`` part files and read back."""
    out = run_word_count_job(spark, table_path(tables_dir, "text_lines"), scratch_path(spark, "word-count"))
    return C.read_word_count_files(spark, out, "tsv")


def word_count_space_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-space word count (empty words included), written as ``(word,count)`` part files and read back."""
    out = run_word_count_job(spark, table_path(tables_dir, "text_lines"), scratch_path(spark, "word-count-space"),
                             tokenizer="space", fmt="tuple")
    return C.read_word_count_files(spark, out, "tuple")


def word_counts(spark: SparkSession, tables_dir: str, tokenizer: str = "whitespace") -> DataFrame:
    return W.word_count(delivered_lines(spark, tables_dir), tokenizer=tokenizer)


def top_ten_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent white-space words: ``rank, word, count``."""
    return W.top_words(word_counts(spark, tables_dir), 10)


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """White-space word count over every document's text in the shared ``documents`` table."""
    docs = load_table(spark, tables_dir, "documents").select("text")
    return W.word_count(docs, col="text")


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row size summary of the delivered lines under both tokenizers."""
    return W.token_totals(delivered_lines(spark, tables_dir))


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_path, word, count`` for every file of the delivered lines."""
    lines = delivered_lines(spark, tables_dir, keep=("doc_path", "value"))
    return W.word_count(lines, by=("doc_path",))


def top_words_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent white-space words of each file: ``doc_path, rank, word, count``."""
    return W.top_words_per_group(word_count_per_document(spark, tables_dir), "doc_path", 3)


def distinctive_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five words that set each file apart from the others: ``doc_path, rank, word, count, files, score``."""
    path = scratch_path(spark, "words-by-file")
    word_count_per_document(spark, tables_dir).write.parquet(path)
    return W.distinctive_words(spark.read.parquet(path), "doc_path", 5)


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``word, documents, count``: files containing each word and its total occurrences."""
    return W.document_frequency(word_count_per_document(spark, tables_dir))


def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_word_counts_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count sink, tab form: writes the white-space counts and returns the written ``line`` rows."""
    out = C.write_word_counts(word_counts(spark, tables_dir), scratch_path(spark, "counts-tsv"), "tsv")
    return _written_lines(spark, out)


def write_word_counts_tuple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count sink, tuple form: writes the single-space counts and returns the written ``line`` rows."""
    out = C.write_word_counts(word_counts(spark, tables_dir, "space"), scratch_path(spark, "counts-tuple"), "tuple")
    return _written_lines(spark, out)


def read_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-count scan of the saved ``(word,count)`` lines: ``word, count`` summed over lines. Lines that cannot be read are
    listed in a table of their own."""
    invalid_saved_count_lines(spark, tables_dir).write.parquet(scratch_path(spark, "invalid-count-lines"))
    return C.read_word_counts(load_table(spark, tables_dir, "saved_counts"))


def invalid_saved_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved count lines that cannot be read, with ``file_path`` and ``line_no``."""
    saved = load_table(spark, tables_dir, "saved_counts")
    return C.invalid_count_lines(saved).select("file_path", "line_no", "value")


def merge_word_counts(saved_lines: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Saved totals plus counts of newly delivered (already de-duplicated) lines, per word.

    The saved ``(word, count)`` rows and the new words (each counting 1) are unioned and aggregated once, so the
    merge is a single shuffle of partial sums rather than a join of two aggregated tables.
    """
    saved = C.parse_count_lines(saved_lines).where("valid").select("word", "count")
    new = W.explode_words(new_lines).select("word", F.lit(1).cast("bigint").alias("count"))
    return W.merge_counts(saved, new)


def add_to_totals(spark: SparkSession, totals: str, new_lines: DataFrame) -> DataFrame:
    """Count newly delivered lines into the saved totals at ``totals`` and make the sums the current version:
    ``word, count``. Totals are stored as ``(word,count)`` part files."""
    saved = spark.read.option("lineSep", "\n").text(current_folder(spark, totals))
    folder = publish(merge_word_counts(saved, new_lines), totals, lambda counts, path: C.write_word_counts(counts, path, "tuple"))
    return C.read_word_count_files(spark, folder, "tuple")


def word_count_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental word count: the delivered lines' words added to the saved totals, which the sums replace:
    ``word, count``."""
    totals = scratch_path(spark, "word-totals")
    publish(load_table(spark, tables_dir, "saved_counts").select("value"), totals, lambda lines, path: lines.write.text(path))
    return add_to_totals(spark, totals, delivered_lines(spark, tables_dir))


def split_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text scan of the shared documents: ``doc_id, line_no, value`` per line of each text."""
    return split_text_lines(load_table(spark, tables_dir, "documents").select("doc_id", "text"))


def word_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which word follows which in the delivered lines: ``word, next_word, count, share``."""
    return W.word_pairs(delivered_lines(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct white-space words (HyperLogLog++, 0.5% standard error) and exact tokens."""
    return W.approx_distinct_words(delivered_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """About the ``n`` most frequent white-space words with count estimates: ``rank, word, estimate``."""
    return W.approx_top_words(delivered_lines(spark, tables_dir), n)


# Reference SQL (DuckDB, tables as views) for the exactly defined word jobs.
_DISTINCT_LINES_SQL = "SELECT line_id, any_value(value) AS value, any_value(doc_path) AS doc_path FROM text_lines GROUP BY line_id"
_WS_WORDS_SQL = f"""SELECT l.doc_path, w.word FROM ({_DISTINCT_LINES_SQL}) l,
  unnest(regexp_split_to_array(l.value, '[ \\t\\n\\r\\f]+')) AS w(word) WHERE l.value IS NOT NULL AND w.word <> ''"""
_SP_WORDS_SQL = f"""SELECT w.word FROM ({_DISTINCT_LINES_SQL}) l,
  unnest(CASE WHEN l.value = '' THEN [''] WHEN rtrim(l.value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(l.value, ' '), ' ') END) AS w(word) WHERE l.value IS NOT NULL"""

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_WS_WORDS_SQL}) GROUP BY word"
SPACE_WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_SP_WORDS_SQL}) GROUP BY word"
TOP_TEN_WORDS_SQL = f"""SELECT (row_number() OVER (ORDER BY count DESC, word DESC))::INT AS rank, word, count
  FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word DESC LIMIT 10"""
DOCUMENT_WORD_COUNT_SQL = """SELECT w.word, count(*)::BIGINT AS count FROM documents d,
  unnest(regexp_split_to_array(d.text, '[ \\t\\n\\r\\f]+')) AS w(word) WHERE d.text IS NOT NULL AND w.word <> ''
  GROUP BY w.word"""
WORD_COUNT_PER_DOCUMENT_SQL = f"SELECT doc_path, word, count(*)::BIGINT AS count FROM ({_WS_WORDS_SQL}) GROUP BY doc_path, word"
TOP_WORDS_PER_DOCUMENT_SQL = f"""SELECT doc_path, rank, word, count FROM (
  SELECT doc_path, word, count, (row_number() OVER (PARTITION BY doc_path ORDER BY count DESC, word DESC))::INT AS rank
  FROM ({WORD_COUNT_PER_DOCUMENT_SQL})) WHERE rank <= 3"""
DISTINCTIVE_WORDS_SQL = f"""SELECT doc_path, rank, word, count, files, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY doc_path ORDER BY score DESC, word DESC))::INT AS rank FROM (
    SELECT *, round(count * ln((SELECT count(DISTINCT doc_path) FROM ({_WS_WORDS_SQL})) / files), 9) AS score FROM (
      SELECT *, count(*) OVER (PARTITION BY word) AS files FROM ({WORD_COUNT_PER_DOCUMENT_SQL})))) WHERE rank <= 5"""
WORD_DOCUMENT_FREQUENCY_SQL = f"""SELECT word, count(*)::BIGINT AS documents, sum(count)::BIGINT AS count
  FROM ({WORD_COUNT_PER_DOCUMENT_SQL}) GROUP BY word"""
TOKEN_TOTALS_SQL = f"""SELECT
  (SELECT count(*) FROM ({_DISTINCT_LINES_SQL}))::BIGINT AS lines,
  (SELECT count(*) FROM ({_DISTINCT_LINES_SQL}) WHERE value IS NULL)::BIGINT AS null_lines,
  (SELECT count(*) FROM ({_WS_WORDS_SQL}))::BIGINT AS ws_tokens,
  (SELECT count(DISTINCT word) FROM ({_WS_WORDS_SQL}))::BIGINT AS ws_distinct,
  (SELECT count(*) FROM ({_SP_WORDS_SQL}))::BIGINT AS sp_tokens,
  (SELECT count(DISTINCT word) FROM ({_SP_WORDS_SQL}))::BIGINT AS sp_distinct,
  (SELECT count(*) FROM ({_SP_WORDS_SQL}) WHERE word = '')::BIGINT AS sp_empty"""
WORD_PAIRS_SQL = f"""SELECT word, next_word, count, count / sum(count) OVER (PARTITION BY word) AS share FROM (
  SELECT p.word, p.next_word, count(*)::BIGINT AS count FROM (
    SELECT unnest(w[1:len(w) - 1]) AS word, unnest(w[2:]) AS next_word FROM (
      SELECT list_filter(regexp_split_to_array(value, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS w
      FROM ({_DISTINCT_LINES_SQL}) WHERE value IS NOT NULL) WHERE len(w) > 1) p GROUP BY ALL)"""
WRITE_WORD_COUNTS_TSV_SQL = f"SELECT word || chr(9) || count::VARCHAR AS line FROM ({WORD_COUNT_SQL})"
WRITE_WORD_COUNTS_TUPLE_SQL = f"SELECT '(' || word || ',' || count::VARCHAR || ')' AS line FROM ({SPACE_WORD_COUNT_SQL})"
_SAVED_COUNTS_SQL = """SELECT regexp_extract(value, '^\\((.*),([0-9]+)\\)$', 1) AS word,
  regexp_extract(value, '^\\((.*),([0-9]+)\\)$', 2)::BIGINT AS count
  FROM saved_counts WHERE regexp_full_match(value, '\\((.*),([0-9]+)\\)')"""
READ_WORD_COUNTS_SQL = f"SELECT word, sum(count)::BIGINT AS count FROM ({_SAVED_COUNTS_SQL}) GROUP BY word"
WORD_COUNT_MERGE_SQL = f"""SELECT word, sum(count)::BIGINT AS count FROM (
  SELECT word, count FROM ({_SAVED_COUNTS_SQL}) UNION ALL SELECT word, 1 AS count FROM ({_WS_WORDS_SQL})) GROUP BY word"""
SPLIT_DOCUMENT_LINES_SQL = """SELECT doc_id, unnest(generate_series(1, len(parts)))::INT AS line_no, unnest(parts) AS value
  FROM (SELECT doc_id, string_split_regex(regexp_replace(text, '(\\r\\n|\\r|\\n)$', ''), '\\r\\n|\\r|\\n') AS parts
        FROM documents WHERE text IS NOT NULL AND text <> '')"""
