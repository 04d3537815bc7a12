import json
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orrery.llm import chat
from orrery.llm.chat import format_chats
from orrery.llm.labelled import fold
from orrery.llm.mixing import domain_posteriors, mixing_rates
from orrery.llm.private_data import BASE, personal_data
from orrery.llm.quality import quality_scores
from orrery.llm.queries import mixture
from orrery.llm.token_counts import token_counts
from orrery.llm.toxicity import ToxicityModel, segments, toxicity_scores

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_counts_equal_the_library(spark, sf0001):
    texts = ["", "İstanbul ΑΣ don't I'LL 123 ½ a<|endoftext|>b", "é\x1cb c​  ", "日本語 🙂🙂", "x" * 30000]
    texts += [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in token_counts(docs, WORDS).collect()}
    for i, encoded in enumerate(Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)):
        assert (found[i]["n_tokens"], found[i]["n_bytes"]) == (len(encoded.ids), len(texts[i].encode()))
    assert (found[-1]["n_tokens"], found[-1]["n_bytes"], found[-1]["over_limit"]) == (0, 0, False)


def plain_spans(text):
    """The base kinds by Python's own matching. All numbers and addresses in these tests are made up."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in zip(BASE, patterns):
        for match in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(number[::-1])) % 10 == 0
            ok = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in match[0].split(".")),
                  "card": 12 <= len(number) <= 19 and luhn, "phone": 9 <= len(number) <= 15}
            if ok[kind]:
                yield match.start(), BASE.index(kind), match.end()


def test_personal_data_equals_plain_matching(spark, odd_dir):
    made_up = ["a@b.c_d@e.f.g é x@y +1 (23) 456-789 012 4111 1111 1111 1111 1.2.3.4.5 0001.002.3.255 1.2.3.256", "1" * 5000, "+" + "1 " * 3000,
               "x@" * 2000, "1.2.3.4" * 30 + " 99999999999999999999.1.1.1", "a." * 3000 + "@b.c", "", None]
    texts = made_up + [r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    rows = personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        assert [(s["start"], s["place"], s["end"]) for s in row["spans"] if s["kind"] in BASE] == sorted(plain_spans(texts[row["doc_id"]] or ""))


def test_account_numbers_need_their_check_and_ids_need_context(spark):
    text = "GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32; ssn 123-45-6789" + "." * 50 + " 987-65-4321"
    spans = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in spans if s["kind"] not in BASE] == [("iban", text[:27]), ("national_id", "123-45-6789")]


def test_words_after_account_numbers_are_not_part_of_them(spark):
    # Made-up sentences around the well-known sample numbers of three countries.
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "NO9386011117947"]
    text = "{} EUR, {} BANK 2024 or {} 12".format(*numbers)
    spans = personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [text[s["start"]:s["end"]] for s in spans if s["kind"] == "iban"] == numbers


@pytest.mark.parametrize("score, label, folds, least", [(quality_scores, "quality", 5, 0.85), (toxicity_scores, "toxic", 3, 0.85)])
def test_classifiers_on_held_out_documents(spark, sf001, score, label, folds, least):
    held_out = fold(folds) == 1
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    found = score(docs.select("doc_id", "text"), labels, ~held_out)
    right = found.join(labels, "doc_id").where(held_out).agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert right >= least
    assert score(docs.limit(3).select("doc_id", F.lit(None).cast("string").alias("text")), labels.limit(0), ~held_out).count() == 3


def test_segments_equal_all_intervals():
    scores = [1.0, -2.0, 3.0, -1.0, 2.0, -5.0, 1.0, 1.0, -0.5, 4.0]
    found = segments(np.array(scores))
    best = max(sum(scores[a:b]) for a in range(10) for b in range(a + 1, 11))
    assert max(s for s, _, _ in found) == best
    assert [(a, b) for _, a, b in found] == [(0, 1), (2, 5), (6, 10)]


def test_every_toxic_passage_of_a_text_counts():
    # Made-up texts: bad0 to bad9 stand for abusive words, w0 to w299 for others.
    rng, bad = np.random.default_rng(0), [f"bad{i}" for i in range(10)]
    clean = lambda n: [f"w{i}" for i in rng.integers(0, 300, n)]
    model = ToxicityModel([(" ".join(clean(80) + bad * label), label) for label in (0, 1) for _ in range(100)])
    texts = [" ".join((clean(100) + bad) * n) for n in range(1, 6)]
    assert [model.judge(text)[1] for text in texts] == [1, 2, 3, 4, 5]
    evidence = [model.evidence(*model.passages(text)[1:]) for text in texts]
    assert np.diff(evidence).min() > 4.6
    singly = [word for one in bad for word in [one, *clean(50)]]
    assert model.judge(" ".join(singly + bad))[1] == model.judge(" ".join(singly))[1] + 1


def test_mixture_meets_its_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    names, posteriors = domain_posteriors(docs, docs.select("doc_id", F.col("lang").alias("domain")), BYTES)
    weights = [0.2, 0.4, 0.3, 0.1]
    row = mixing_rates(posteriors, weights).agg(F.min("rate"), *[F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[d]) for d in range(4)]).first()
    assert names == ["de", "en", "es", "fr"] and row[0] >= 0
    assert all(abs(total / sum(row[1:]) - weight) < 0.01 for total, weight in zip(row[1:], weights))


def test_mixture_counts_tokens_of_the_tokenizer(spark, sf0001):
    texts = ["", "x1" * 3000, "日本語のテキスト", "  two  words\n"] + [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    _, posteriors = domain_posteriors(docs, docs.select("doc_id", F.lit("all").alias("domain")), BYTES)
    encoded = Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)
    assert {r["doc_id"]: r["n_tokens"] for r in posteriors.collect()} == {-1: 0, **{i: len(e.ids) for i, e in enumerate(encoded)}}


def test_chat_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns: b uses a; c and d use each other; e has no result and bad arguments; x answers nothing.
    call = lambda turn, i, arguments, uses=(): (1, turn, "assistant", None, i, "add", arguments, list(uses))
    answer = lambda turn, i: (1, turn, "tool", f"result {i}", i, None, None, [])
    rows = [(1, 0, "user", 'say "hi"', None, None, None, []), call(1, "b", '{"y": 2, "x": 1}', "a"), call(2, "a", '{"x":1,"y":2.5}'), call(3, "c", '{"x":1}', "d"),
            call(4, "d", '{"x":1}', "c"), call(5, "e", '{"z":1,"x":"one"}'), answer(6, "a"), answer(6, "b"), answer(7, "b"), answer(6, "c"), answer(6, "d"), answer(8, "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, uses array<string>")
    found = {r["turn"]: r for r in format_chats(messages, {"add": {"x": ("number", True), "y": ("number", False)}}).collect()}
    assert found[1]["json"] == '{"arguments":{"x":1,"y":2},"id":"b","name":"add","result":"result b","role":"assistant"}'
    assert json.loads(found[0]["json"]) == {"content": 'say "hi"', "role": "user"}
    assert [found[t]["level"] for t in (2, 1, 3, 4)] == [0, 1, None, None]
    assert [sorted(found[t]["errors"]) for t in (1, 2, 3, 7, 8)] == [[], [], ["circular use"], ["repeated result"], ["no call"]]
    assert sorted(found[5]["errors"]) == ["no result", "unknown argument z", "x is not of type number"]


def test_identifiers_that_recur_in_other_conversations(spark):
    # Made-up chat turns: each conversation has a call_1 and a call_2; the later calls use the earlier ones in opposite order.
    rows = []
    for conv, first, second in ((1, "call_1", "call_2"), (2, "call_2", "call_1"), (None, "call_1", "call_2")):
        rows += [(conv, 1, "assistant", None, first, "add", "{}", []), (conv, 2, "assistant", None, second, "add", "{}", [first])]
        rows += [(conv, 3, "tool", f"{first} of {conv}", first, None, None, []), (conv, 4, "tool", f"{second} of {conv}", second, None, None, [])]
    rows += [(2, 5, "tool", "again", "call_1", None, None, [])] * 2
    messages = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, uses array<string>")
    found = format_chats(messages, {"add": {}}).collect()
    calls = {(r["conv_id"], json.loads(r["json"])["id"]): (json.loads(r["json"])["result"], r["level"], r["errors"]) for r in found if r["turn"] < 3}
    assert calls == {(conv, i): (f"{i} of {conv}", int((i == "call_1") == (conv == 2)), []) for conv in (1, 2, None) for i in ("call_1", "call_2")}
    assert [(r["conv_id"], json.loads(r["json"])["content"], r["errors"]) for r in found if r["turn"] >= 3] == [(2, "again", ["repeated result"])] * 2


def chat_table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string, uses array<string>")


def brute_links(rows):
    """The result text of each call and the other results, by a plain scan of each conversation in order."""
    calls, results, rest = {}, {}, []
    for conv, turn, role, text, i, tool, *_ in sorted(rows, key=lambda r: (str(r[0]), r[1], r[5] is None, r[3] or "")):
        if tool:
            calls[conv, i] = (conv, turn, i)
            results[conv, turn, i] = None
        elif (conv, i) in calls and results[calls[conv, i]] is None:
            results[calls[conv, i]] = text
        else:
            rest.append((conv, turn, i, ["repeated result" if (conv, i) in calls else "no call"]))
    return results, sorted(rest, key=str)


def test_results_belong_to_the_latest_earlier_call(spark):
    # Made-up chat turns in which a few identifiers are used again and again.
    rng, rows = np.random.default_rng(3), []
    for conv in (1, 2, None):
        for turn in range(60):
            i = f"call_{rng.integers(4)}"
            rows.append((conv, turn, "assistant", None, i, "add", "{}", []) if rng.random() < 0.5 else (conv, turn, "tool", f"result {turn}", i, None, None, []))
    found = format_chats(chat_table(spark, rows).repartition(3), {"add": {}}).collect()
    results, rest = brute_links(rows)
    calls = [(r, json.loads(r["json"])) for r in found if '"name"' in r["json"]]
    assert {(r["conv_id"], r["turn"], call["id"]): call.get("result") for r, call in calls} == results
    assert sorted(((r["conv_id"], r["turn"], json.loads(r["json"])["call_id"], r["errors"]) for r in found if '"name"' not in r["json"]), key=str) == rest


def test_long_chains_of_calls(spark, monkeypatch):
    # Made-up chat turns: each of 400 calls uses the one before it, by an identifier that comes back every fifth turn.
    passes = []
    monkeypatch.setattr("orrery.llm.chat.keep", lambda df, kept=chat.keep: passes.append(1) or kept(df))
    rows = [(1, turn, "assistant", None, f"call_{turn % 5}", "add", "{}", [f"call_{(turn - 1) % 5}"] if turn else []) for turn in range(400)]
    levels = {r["turn"]: r["level"] for r in format_chats(chat_table(spark, rows), {"add": {}}).collect()}
    assert levels == {turn: turn for turn in range(400)} and len(passes) < 15
    assert format_chats(chat_table(spark, rows).limit(0), {"add": {}}).collect() == []


def posterior_table(spark, rows):
    return spark.createDataFrame([(i, int(n), [float(v) for v in p]) for i, (n, p) in enumerate(rows)], "doc_id long, n_tokens long, posterior array<double>")


def mixed_shares(rates, domains):
    total = rates.agg(F.min("rate"), F.max("missed"), *[F.sum(F.col("rate") * F.col("n_tokens") * F.col("posterior")[d]) for d in range(domains)]).first()
    return total[0], total[1], np.array(total[2:]) / sum(total[2:])


@pytest.mark.parametrize("sure", [1.0, 0.6, 0.55])
def test_mixture_meets_targets_of_overlapping_domains(spark, sure):
    rng = np.random.default_rng(6)
    rows = [(rng.integers(50, 500), (sure, 1 - sure) if rng.random() < 0.7 else (1 - sure, sure)) for _ in range(400)]
    least, missed, shares = mixed_shares(mixing_rates(posterior_table(spark, rows), [0.45, 0.55]), 2)
    assert least >= 0 and missed <= 1e-3 and abs(shares[0] - 0.45) <= 2e-3
    # The nearest rates to one that reach the same totals, by a plain solver: alternate projections on the targets and on rates of zero or more.
    n, p = np.array([n for n, _ in rows], float), np.array([p for _, p in rows])
    target, pull = np.array([0.45, 0.55]) * max(n @ p / [0.45, 0.55]), np.zeros(2)
    for _ in range(20000):
        pull += (target - (np.maximum(1 + p @ pull, 0) * n) @ p) / n.sum()
    found = [r["rate"] for r in mixing_rates(posterior_table(spark, rows), [0.45, 0.55], tolerance=1e-6).orderBy("doc_id").collect()]
    assert np.allclose(found, np.maximum(1 + p @ pull, 0), atol=1e-2)


def test_mixture_reports_targets_out_of_reach_and_leaves_other_domains_alone(spark):
    mixed = posterior_table(spark, [(100, (0.5, 0.5)), (100, (0.6, 0.4))])
    assert mixed_shares(mixing_rates(mixed, [0.1, 0.9]), 2)[1] > 0.1
    apart = posterior_table(spark, [(100, (1, 0, 0)), (300, (0, 1, 0)), (50, (0, 0, 1)), (0, (0, 1, 0))])
    assert np.allclose([r["rate"] for r in mixing_rates(apart, [0.5, 0.5, None]).orderBy("doc_id").collect()], [3, 1, 1, 1], atol=0.01)
    assert [r["rate"] for r in mixing_rates(apart, [None] * 3).collect()] == [1] * 4
    assert mixing_rates(apart.limit(0), [0.5, 0.5, None]).collect() == []


def test_without_labels_no_document_is_dropped(spark, sf0001, monkeypatch):
    docs, labels = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("documents", "labels"))
    assert {r["copies"] for r in mixture(docs, labels.limit(0), {"en": 1.0}).collect()} == {1}
    rows = mixture(docs, labels, {"en": 0.6, "de": 0.2, "fr": 0.2}).where("domain = 'es'").agg(F.min("copies"), F.count("*")).first()
    assert rows[0] >= 1 and rows[1] > 0


def test_mixture_that_keeps_every_document(spark):
    rng = np.random.default_rng(7)
    for sure in (1.0, 0.8):
        rows = [(rng.integers(50, 500), (sure, 1 - sure) if rng.random() < 0.7 else (1 - sure, sure)) for _ in range(400)]
        least, missed, shares = mixed_shares(mixing_rates(posterior_table(spark, rows), [0.5, 0.5], at_least=1.0), 2)
        before = np.array([n for n, _ in rows]) @ np.array([p for _, p in rows])
        assert least >= 1 and abs(shares[0] - 0.5) < abs(before[0] / before.sum() - 0.5) / 2
        # Documents that belong to both domains add to the full one too, which is reported.
        assert (missed <= 1e-3 and abs(shares[0] - 0.5) <= 2e-3) if sure == 1 else missed > 1e-3
