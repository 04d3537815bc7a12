"""Both tokenizer rules against plain-Python versions on generated lines, odd characters included."""

import random
import re

from orrery.operators import words as W


def java_space_split(line: str) -> list[str]:
    """``line.split(" ")`` as Java does it: every space separates and trailing empty strings are dropped."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def whitespace_split(line: str) -> list[str]:
    return [w for w in re.split(r"[ \t\n\r\f]+", line) if w]


def _lines(n: int = 400) -> list[str]:
    rng = random.Random(7)
    alphabet = ["a", "B", "é", "é", ",", "(", ")", "1", " ", " ", "  ", "\t", "\r", "\f", "\n", " ", "x"]
    out = ["", " ", "   ", "\t", "a  b", " lead", "trail ", "a\tb c", "end\r"]
    out += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 12))) for _ in range(n)]
    return out


def test_tokenizers_match_plain_python(spark):
    lines = _lines()
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)] + [(len(lines), None)], "line_id int, value string")
    for tokenizer, rule in (("whitespace", whitespace_split), ("space", java_space_split)):
        got = {(r["word"], r["count"]) for r in W.word_count(df, tokenizer=tokenizer).collect()}
        expect: dict[str, int] = {}
        for s in lines:
            for w in rule(s):
                expect[w] = expect.get(w, 0) + 1
        assert got == set(expect.items()), tokenizer
