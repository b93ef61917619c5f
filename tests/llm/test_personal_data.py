"""Spans equal those of the plain patterns; checksums, context and masking. All personal data here is made up."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from riverbed.llm.personal_data import (BASE_KINDS, find_spans, luhn, mask, mask_personal_data, mod_97,
                                        personal_data_summary)

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def plain(text):
    return [(k, m.start(), m.end()) for k, (p, ok) in PLAIN.items() for m in re.finditer(p, text) if ok(m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(["a", "@", ".", "1", "25", "256", "+", " ", "-", "(", "b.c", "x@y.z", "1.2.3.4", "é", "_",
                                 "4111 1111 1111 1111", "+1 (555) 010-9999", "0"]), max_size=25).map("".join))
def test_base_spans_equal_the_plain_patterns(text):
    assert [s[:3] for s in find_spans(text) if s.kind in BASE_KINDS] == plain(text)


def test_checksums_and_context():
    assert mod_97("GB82WEST12345698765432") and not mod_97("GB83WEST12345698765432")
    assert [s.kind for s in find_spans("IBAN GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert find_spans("part 078-05-1120") == [] and find_spans("SSN 078-05-1120")[0].kind == "ssn"
    assert find_spans("call +1 555 010 9999")[0].score > find_spans("zz +1 555 010 9999")[0].score
    text = "é a@b.cd, 10.0.0.1!"
    assert mask(text, find_spans(text)) == "é <email>, <ip>!"


def test_accounts_end_where_their_check_digits_say():
    for account in ("ES91 2100 0418 4502 0005 1332", "ES9121000418450200051332", "AT61 1904 3002 3457 3201",
                    "BE68 5390 0754 7034", "GB82 WEST 1234 5698 7654 32", "NO93 8601 1117 947"):
        for before in ("", "to ", "REF AB13 ", "AB13 3456 7890 1234 "):
            for after in ("", " EUR", " 250 EUR", " PAID 2024 NOW", ", EUR", " BE68 5390 0754 7034"):
                text = before + account + after
                found = [text[s.start:s.end] for s in find_spans(text) if s.kind == "iban"]
                assert found == [account, *[after.strip()] * after.startswith(" BE")], text
    assert find_spans("ES92 2100 0418 4502 0005 1332 EUR") == []


def test_secrets_are_masked():
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"  # made up for the test
    for text in (f'token = "{key}"', f"API_KEY={key.upper()}", f"the Password: '{key[:20]}'", f'"secret": "{key}"'):
        spans = find_spans(text)
        assert [s.kind for s in spans] == ["secret"] and key[:16] not in mask(text, spans).lower(), text
    for text in (f"commit = {key}", "token = abcdefghijklmnopqrstuvwxyz", "secret: 1234567890123456789012", 'token = "short1"', f"token {key}"):
        assert [s for s in find_spans(text) if s.kind == "secret"] == [], text


def test_tables(spark):
    rows = [(1, "a@b.cd " * 3000, 5, "x"), (2, None, None, "x"), (None, "", 0, None), (1, "a@b.cd", 6, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    got = personal_data_summary(docs).collect()
    assert sorted(r.n_email for r in got) == [0, 0, 1, 3000]
    assert {r.spans for r in got if r.n_email == 1} == {"email:0:6"}
    masked = mask_personal_data(docs)
    assert masked.columns == docs.columns
    assert {(r.text, r.n_chars, r.spans) for r in masked.collect() if r.spans == "y"} == {("<email>", 7, "y")}
    assert personal_data_summary(docs.limit(0)).collect() == []
