import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from orrery.llm.embedding_dedup import embedding_duplicates
from orrery.llm.exact_dedup import EXACT_GROUPS_SQL, build_fuse, exact_duplicates, in_fuse, store_filters
from orrery.llm.graph import components
from orrery.llm.simhash_dedup import agreeing_bits, near_prints, simhash_duplicates
from tests.helpers import assert_same_bag, duck_rows

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def half():
    return F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0


def groups(ids, near):
    """The smallest id of each id's component, by comparing all pairs."""
    label = np.arange(len(ids))
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            return {int(i): int(ids[k]) for i, k in zip(ids, label)}
        label = new


@pytest.mark.parametrize("digest", ["sha256", "one byte"])
def test_exact_groups_equal_the_sql(spark, odd_dir, duck_odd, digest):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    more = {} if digest == "sha256" else {"digest": lambda text: F.substring(F.unhex(F.sha2(text, 256)), 1, 1)}
    found = exact_duplicates(docs, half(), **more).select(*COLUMNS)
    assert_same_bag([tuple(r) for r in found.collect()], duck_rows(duck_odd, EXACT_GROUPS_SQL, COLUMNS))


@pytest.mark.parametrize("stored_rows", [300, 200_000])
def test_stored_filters_screen_later_batches(spark, odd_dir, duck_odd, tmp_path, stored_rows):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    filters = store_filters(docs.where(half()), str(tmp_path / "filters"), stored_rows)
    assert filters.count() == docs.where(half()).count() // stored_rows + 1
    found = exact_duplicates(docs, half(), slice_rows=50, filters=filters).select(*COLUMNS)
    assert_same_bag([tuple(r) for r in found.collect()], duck_rows(duck_odd, EXACT_GROUPS_SQL, COLUMNS))
    none = store_filters(docs.limit(0), str(tmp_path / "none"))
    rows = exact_duplicates(docs, F.lit(False), filters=none).select(*COLUMNS)
    assert_same_bag([tuple(r) for r in rows.collect()], duck_rows(duck_odd, EXACT_GROUPS_SQL, COLUMNS))


def test_exact_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (4, " \n"), (None, "c")], "doc_id long, text string")
    rows = exact_duplicates(docs.withColumn("digest", F.lit(1)), half()).collect()
    assert sorted((r["doc_id"] or 0, r["keep_id"] or 0, r["group_size"]) for r in rows) == [(0, 0, 1), (1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 4, 2), (4, 4, 2)]
    assert sum(r["kept"] for r in rows) == 3
    assert exact_duplicates(docs.limit(0), half()).count() == 0


@pytest.mark.parametrize("n", [1, 2, 100, 50_000])
def test_fuse_filter_loses_no_key_and_rejects_most_others(n):
    keys = np.random.default_rng(n).integers(0, 2**63, 2 * n, np.uint64)
    held = build_fuse(np.unique(keys[:n]))
    assert in_fuse(keys[:n], *held).all()
    assert in_fuse(keys[n:], *held).mean() < 0.02 or n < 100


def test_fingerprints_and_groups_equal_brute_force(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    prints = {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
        prints[row["doc_id"]] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    ids = np.array(sorted(prints))
    values = np.array([prints[i] for i in ids], np.uint64)
    expected = groups(ids, np.bitwise_count(values[:, None] ^ values) <= 4)
    rows = simhash_duplicates(docs).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in rows} == {i: (prints[i], expected[i]) for i in prints}
    assert sum(r["kept"] for r in rows) == len(set(expected.values()))


def test_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=(30, 16))
    x = np.concatenate([rng.normal(size=(200, 16)), np.repeat(centre, 8, axis=0) + 0.1 * rng.normal(size=(240, 16)), centre[:1] + 0.02 * rng.normal(size=(300, 16))])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16]
    data = [(i, v) for i, v in enumerate([*x.astype(np.float32).tolist(), *odd])]
    rows = {r["vec_id"]: r for r in embedding_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    expected = groups(np.arange(len(x)), near)
    missed = sum(rows[i]["n_links"] != near[i].sum() - 1 or rows[i]["component_id"] != expected[i] for i in expected)
    assert missed <= 0.02 * len(x)
    assert all(rows[i]["n_links"] <= near[i].sum() - 1 for i in expected)
    assert all((rows[len(x) + i]["n_links"], rows[len(x) + i]["component_id"]) == (0, len(x) + i) for i in range(len(odd)))


def test_components_of_a_long_path(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = components(path.repartition(5)).collect()
    assert len(rows) == 301 and {r["component"] for r in rows} == {0}
    assert components(path.limit(0)).count() == 0


@pytest.mark.parametrize("prints", [1, 10**7, 10**9, 10**12])
def test_near_fingerprints_always_share_a_mask(prints):
    masks, rng = np.array(agreeing_bits(prints, 4), np.uint64), np.random.default_rng(1)
    for _ in range(300):
        flips = np.uint64(sum(1 << int(bit) for bit in rng.choice(64, 4, replace=False)))
        assert (masks & flips == 0).any()
    meetings = (2.0 ** -np.bitwise_count(masks).astype(float)).sum() * prints
    assert meetings < 300 or prints > 10**9


def test_longer_masks_find_the_same_links(spark, monkeypatch):
    values = np.random.default_rng(2).integers(-2**63, 2**63 - 1, 300)
    values = np.unique(np.concatenate([values, values ^ (1 << 40), values ^ 0b1111, values ^ (0b11111 << 20)]))
    near = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 4
    expected = groups(np.arange(len(values)), near)
    monkeypatch.setattr("orrery.llm.simhash_dedup.agreeing_bits", lambda n, bits: agreeing_bits(10**10, bits))
    links = near_prints(spark.createDataFrame([(v,) for v in values.tolist()], "fingerprint long"), 4)
    place = {v: i for i, v in enumerate(values.tolist())}
    found = {place[r["id"]]: place[r["component"]] for r in components(links).collect()}
    assert {i: found.get(i, i) for i in expected} == {i: min(j for j in expected if expected[j] == expected[i]) for i in expected}


def test_empty_tables_and_repeated_rows(spark):
    texts = spark.createDataFrame([(1, "a b c d e")] * 3 + [(2, "x")], "doc_id long, text string")
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in simhash_duplicates(texts).collect()) == [(1, 1, False), (1, 1, False), (1, 1, True), (2, 2, True)]
    assert simhash_duplicates(texts.limit(0)).count() == 0
    vectors = spark.createDataFrame([(1, [1.0, 2.0])] * 3 + [(2, [2.0, -1.0])], "vec_id long, embedding array<double>")
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in embedding_duplicates(vectors).collect()) == [(1, 2, 1)] * 3 + [(2, 0, 2)]
    assert embedding_duplicates(vectors.limit(0)).count() == 0
