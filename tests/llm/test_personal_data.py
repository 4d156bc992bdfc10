"""Spans equal those of the plain patterns; identifiers are learnt from their context.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

from turnstile.llm.personal_data import KINDS, fixed_spans, masked, mentions, span_report

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(v if k % 2 == 0 else (2 * v - 9 if v > 4 else 2 * v) for k, v in enumerate(values)) % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                    or kind == 2 and 14 <= len(digits) <= 19 and _luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_spans_equal_plain_patterns():
    rng = random.Random(4)
    pieces = ["a", "b@c.d", "@", ".", "1", "23", "4", "4111111111111111", "+1 (202) 555-0143", "10.0.0.1", " ", "-", "_x@y.z",
              "256", "é", "\n", "(", ")", "+", "5500 0000 0000 0004", "%", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        assert fixed_spans(text) == plain_spans(text), text
    for text in ("1" * 50_000, "a" * 200_000 + "@", "a@" * 50_000, "1." * 40_000, "+1" + " " * 50_000):
        fixed_spans(text)


def test_report_equals_plain_patterns(spark):
    """Each kind is counted wherever its spans stand among the others."""
    rng = random.Random(5)
    pieces = ["u@v.example", "10.0.0.1", "4111111111111111", "+1 (202) 555-0143", "words", "é", "300.1.1.1"]
    texts = [None, "", *pieces, *(", ".join(rng.choices(pieces, k=rng.randint(1, 9))) for _ in range(200))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    report = span_report(docs).orderBy("doc_id").collect()
    for got, text in zip(report, texts, strict=True):
        spans = plain_spans(text or "")
        digest = hashlib.sha256(",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans).encode()).hexdigest()
        assert tuple(got)[1:6] == (*(sum(kind == k for _, kind, _ in spans) for k in range(4)), digest), text


def test_context_reveals_identifiers(spark):
    rows = [(i, f"filler text my contact is user{i}@mail.example and so on", "x") for i in range(30)]
    rows += [(50, "once more my contact is QX-77812-B today", "x"), (51, "a part number QX-99999-B here", "x"),
             (52, None, "x"), (53, "", "x"), (53, "my contact is u@v.w", "x"), (53, "my contact is u@v.w", "x"), (None, "9", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    report = span_report(docs).collect()
    assert len(report) == len(rows)
    by_id = {r.doc_id: r for r in report}
    assert by_id[50].spans == "identifier:24:34" and by_id[51].spans == "" and by_id[52].spans == ""
    assert by_id[0].n_email == 1 and by_id[0].base_sha256 == hashlib.sha256(by_id[0].spans.encode()).hexdigest()
    assert by_id[50].base_sha256 == hashlib.sha256(b"").hexdigest()
    texts = sorted((r.doc_id or -1, r.text or "", r.spans) for r in masked(docs).collect())
    assert len(texts) == len(rows)
    assert (50, "once more my contact is <identifier> today", "x") in texts
    assert texts.count((53, "my contact is <email>", "x")) == 2


def test_found_identifiers_reveal_further_contexts(spark):
    texts = [f"my contact is user{i}@mail.example and so on" for i in range(100)]
    texts += [f"my contact is QX-{i}-B today" for i in range(77_000, 77_009)]
    texts += [f"the member number QX-{i}-B again" for i in range(77_000, 77_010)]
    texts += [f"a part number PN-{i}-C here" for i in range(88_000, 88_020)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: r.spans for r in span_report(docs).collect()}
    assert all(spans[i] == "identifier:18:28" for i in range(109, 119))
    assert all(spans[i] == "" for i in range(119, 139))


def test_long_chains_of_discovery(spark):
    """Each context introduces all identifiers of those before it, and some that only it reveals."""
    texts = [f"my contact is user{i}@mail.example and so on" for i in range(400)]
    known = list(range(77_000, 77_024))
    texts += [f"my contact is QX-{i}-B today" for i in known]
    for step in range(7):
        new = range(80_000 + 100 * step, 80_000 + 100 * step + 2)
        known += new
        texts += [f"the level{step} number QX-{i}-B today" for i in known]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r.spans for r in span_report(docs).collect())


def test_whole_context_words():
    text = f"{'w' * 300} {'L' * 90}id= ab12345 x{'y' * 200}:ab12346,ab12347"
    found = {m["surface"]: m["context"] for m in mentions(text, [])}
    other = {m["surface"]: m["context"] for m in mentions("v" + text, [])}
    assert len(set(found.values())) == 3 and found["ab12345"] != other["ab12345"]
    assert found["ab12346"] == other["ab12346"] and found["ab12347"] == other["ab12347"]
    assert [m["context"] for m in mentions("one Two\tab12345 thr(ab12346", [])] == ["one two", "ab12345 thr("]


def test_masked_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a@b.c", "k", 7, "s")], "doc_id long, text string, row_key string, found_spans int, spans string")
    assert [tuple(r) for r in masked(docs).collect()] == [(1, "<email>", "k", 7, "s")] and masked(docs).columns == docs.columns


def test_identifiers_in_runs_without_blanks():
    row = '{"id":"QX-77812-B","to":"a1234567@b.example","old":"QX-77813-B"}'
    for text in (row, row * 50, "会員番号QX-77812-Bと" + "長" * 300 + "QX-77813-Bです", "12345678," * 1000):
        got = [m["surface"] for m in mentions(text, fixed_spans(text)) if not m["seed"]]
        assert got == re.findall("QX-[0-9]+-B|12345678(?=,)", text)
    for text in ("a" * 300_000, "1" * 300_000, "a1-" * 100_000, "-1" * 100_000, "a,1" * 100_000):
        assert mentions(text, []) == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert span_report(docs).collect() == [] and masked(docs).collect() == []
    assert KINDS[:4] == ("email", "ip", "card", "phone")
