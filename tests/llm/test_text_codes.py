import os

import numpy as np
from tokenizers import Tokenizer

from orrery.llm.text_codes import PairTreeCodec, decode_texts, encode_texts

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_codes_equal_the_library_and_give_the_text_back(spark, odd_dir):
    texts = ["", " ", "a  b", "İstanbul don't I'LL 123 ½ a<|endoftext|>b  <|endoftext|> ", "é\x1cb c​  ", "日本語 🙂🙂\n\n x\t y", "x" * 30000, "same", "same"]
    texts += [r["text"] or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()]
    docs = spark.createDataFrame([*((i, text, "x") for i, text in enumerate(texts)), (-1, None, "x"), (None, "no id", "x")], "doc_id long, text string, ids string")
    found = {r["doc_id"]: r for r in decode_texts(encode_texts(docs, BYTES), BYTES).collect()}
    library = Tokenizer.from_file(BYTES)
    library.no_truncation(), library.no_padding()
    for i, encoded in enumerate(library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == encoded.ids and found[i]["n_tokens"] == len(encoded.ids)
        assert found[i]["text"] == texts[i]
    assert (found[-1]["n_tokens"], found[-1]["text"], found[None]["text"], len(found)) == (0, "", "no id", len(texts) + 2)
    assert encode_texts(docs.limit(0), BYTES).collect() == []


def test_random_characters_and_broken_ids():
    library, codec = Tokenizer.from_file(BYTES), PairTreeCodec(open(BYTES, encoding="utf-8").read())
    rng = np.random.default_rng(0)
    pool = [*map(chr, [*range(0x250), 0x301, 0x2028, 0x3000, 0x4E00, 0xA7CB, 0x1F600]), "  ", "\n ", "<|endoftext|>", "'s", "'ll"]
    texts = ["".join(rng.choice(pool, rng.integers(1, 60))) for _ in range(5000)]
    for text, encoded in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == encoded.ids
    for ids in rng.integers(0, 50257, (500, 5)):  # most are no valid UTF-8
        assert codec.decode(ids.astype("<u4").tobytes()) == library.decode(ids.tolist(), skip_special_tokens=False)
