"""Pattern finds against the plain patterns, and what the random field learns.

All addresses and numbers are made up for the test.
"""

import hashlib
import random
import re

from quarry.llm import personal_data as pd

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _plain(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = [True, all(int(p) <= 255 for p in m.group().split(".")) if kind == 1 else True,
                    14 <= len(digits) <= 19 and pd.luhn(digits), 10 <= len(digits) <= 15][kind]
            if good:
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_pattern_finds_equal_plain_patterns():
    rnd = random.Random(2)
    parts = ["a", "b.c", "@", ".", "1", "12", "255", "256", " ", "-", "+1", "(", ")", "%", "é", "4111111111111111", "\n", "x@y.zz"]
    for _ in range(30_000):
        text = "".join(rnd.choices(parts, k=rnd.randrange(14)))
        assert pd.pattern_spans(text) == _plain(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1 " * 100_000, "@" * 300_000, "1." * 100_000, "a@" * 100_000):
        pd.pattern_spans(text)
        list(pd.signal_runs(text))


def test_field_adds_what_looks_like_a_find(spark):
    rnd = random.Random(1)
    phone = lambda: f"+1 ({rnd.randrange(100, 999)}) 555-{rnd.randrange(1000, 9999)}"
    texts = [f"call {phone()} now, or mail u.{i % 90 + 10}@mail{i % 9}.example.com in {rnd.randrange(1900, 2030)}" for i in range(300)]
    texts += [None, "", "1 (200) 555-1234 and +1 (200) 555-1234", "no data, only 7 words in 2024 here"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    rows = {r["doc_id"]: r for r in pd.personal_data(df, pd.train_field(df)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        base = _plain(text or "")
        written = ",".join(f"{pd.KINDS[k]}:{s}:{e}" for s, k, e in base)
        assert rows[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert set(filter(None, written.split(","))) <= set(rows[i]["spans"].split(","))
        assert [rows[i][f"n_{k}"] for k in pd.KINDS] == [sum(b[1] == k for b in base) for k in range(4)]
    assert rows[302]["spans"].count("phone") == 2
    assert rows[303]["spans"] == "" == rows[301]["spans"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pd.personal_data(empty, pd.train_field(empty)).count() == 0
