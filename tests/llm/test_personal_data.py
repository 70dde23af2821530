"""All addresses, cards and numbers here are made up for the tests."""

import hashlib
import re

import pytest

from saleslens.llm import personal_data as pd_
from tests.conftest import data_dir
from tests.llm.helpers import documents


def plain_spans(text):
    """The plain identifiers, by straightforward patterns without shortcuts."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(reversed(d))) % 10 == 0

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in patterns.items() for m in re.finditer(p, text or "") if ok(m[0])]


TRICKY = [
    "a@b.c@d.e.f, x@@y.z @q.r a@b a.b@c..d e@f.g-", "1.2.3.4.5 256.1.1.1 1.1.1.256 001.002.003.255 1..2.3.4 9.9.9",
    "4111 1111 1111 1111 4111-1111-1111-1112 4111  1111", "+44 20 7946 0958 +1 (415) 555-0132. +12 +1234567890123456", "é𝒳 a@b.co 1.2.3.4", "", None,
]


def test_plain_identifiers():
    for text in TRICKY:
        base, _ = pd_.find_personal_data(text)
        assert pd_.listed(base) == ",".join(plain_spans(text)), text


@pytest.mark.parametrize(
    ("text", "kind", "found"),
    [
        ("write to jo.smith [at] mail (dot) example [dot] org now", "email", "jo.smith [at] mail (dot) example [dot] org"),
        ("𝒳 jo at example dot org.", "email", "jo at example dot org"),
        ("jo(at)example.org", "email", "jo(at)example.org"),
        ("ask john [dot] q.doe [at] example [dot] org", "email", "john [dot] q.doe [at] example [dot] org"),
        ("ask: john dot doe at example dot org", "email", "john dot doe at example dot org"),
        ("jо@exаmple.org", "email", "jо@exаmple.org"),
        ("ｊｏ＠ｅｘ．ｏｒｇ", "email", "ｊｏ＠ｅｘ．ｏｒｇ"),
        ("call plus four four two zero seven nine four six zero nine!", "phone", "plus four four two zero seven nine four six zero nine"),
        ("host １０.0.0.1", "ip", "１０.0.0.1"),
        ("from 192[.]168[.]0[.]1, twice", "ip", "192[.]168[.]0[.]1"),
        ("from 192 dot 168 (dot) 0.1 on", "ip", "192 dot 168 (dot) 0.1"),
        ("call +44 20 7946 zero nine five eight, please", "phone", "+44 20 7946 zero nine five eight"),
        ("call plus 44 20 7946 zero nine five eight", "phone", "plus 44 20 7946 zero nine five eight"),
        ("card 4111 1111 one one one one 1111.", "card", "4111 1111 one one one one 1111"),
        ("at one nine two dot one six eight dot zero dot one.", "ip", "one nine two dot one six eight dot zero dot one"),
        ("at 192.168.zero.one", "ip", "192.168.zero.one"),
        ("four one one one " + "one " * 11 + "one", "card", "four one one one " + "one " * 11 + "one"),
    ],
)
def test_disguised_identifiers_map_back(text, kind, found):
    _, hidden = pd_.find_personal_data(text)
    assert [text[a:b] for a, b in hidden[kind]] == [found]


def test_prose_is_left_alone():
    for text in ("Meet at noon. The dot at the end is red.", "one two three, four at five", "He was at home dot", "Привет, мир. Καλημέρα", "f(.)x (at) all", "3 dot 5 dot 7", "one of 1999 two three", "plus one dot two", "fıve ſix seven", "300 dot 1 dot 1 dot 1"):
        base, hidden = pd_.find_personal_data(text)
        assert not any(base.values()) and not any(hidden.values()), text


def test_disguised_spans_stand_clear_of_plain_ones():
    text = "a@b.co, jo at ex dot org, c@d.eu"
    base, hidden = pd_.find_personal_data(text)
    assert [text[a:b] for a, b in base["email"]] == ["a@b.co", "c@d.eu"]
    assert [text[a:b] for a, b in hidden["email"]] == ["jo at ex dot org"]


def test_long_runs_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "a." * 100_000 + "@", "one " * 50_000, "one" + " " * 100_000, "plus " * 50_000, "one dot " * 50_000, "dot " * 50_000, "a dot " * 50_000, "1 dot " * 50_000, "a dot " * 50_000 + "b at c dot d " * 20_000, "+1" + "(" * 100_000, "a@b.co " * 50_000 + "jo at ex dot org"):
        pd_.find_personal_data(text)


def test_whole_table(spark):
    tables = data_dir("sf0.01")
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = pd_.personal_data_spans(spark, tables).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in pd_.KINDS] == [sum(s.startswith(k) for s in spans) for k in pd_.KINDS]
        assert set(spans) - {""} <= set(r["spans"].split(","))


def test_rows_and_columns_are_kept(spark):
    docs = documents(spark, ["a@b.co", "a@b.co", None]).selectExpr("*", "1 AS email", "2 AS spans")
    rows = pd_.mark_personal_data(docs).orderBy("doc_id").collect()
    assert [(r["email"], r["personal_data"]["email"]) for r in rows] == [(1, 1), (1, 1), (1, 0)]
    assert pd_.mark_personal_data(docs.limit(0)).collect() == []
