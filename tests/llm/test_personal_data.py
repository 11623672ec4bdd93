"""Personal data: fixed patterns against plain searches, learnt identifiers, redaction.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

from ledgerline.llm import personal_data as pii
from tests.llm.builders import SCHEMA, documents, prose

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    spans = []
    for kind, (name, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (name == "email" or name == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or name == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or name == "phone" and 10 <= len(digits) <= 15):
                spans.append((*m.span(), kind))
    return sorted(spans, key=lambda s: (s[0], s[2]))


def test_fixed_spans_match_plain_searches():
    rng = random.Random(8)
    parts = ["a.b@c-d.com", "@x.y", "x@@y.z.", "x@y", "1.2.3.4", "256.1.1.1", "0001.2.3.255", "4539 1488 0343 6467",
             "4539148803436467", "4539-1488-0343-6467-", "+1 (202) 555-0199", "+49", "++12 345 678 901.", " ", "-", "7",
             "é", "\n", "a@b.c@d.e", "(", ".", "٣"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        assert pii.fixed_spans(text) == plain_spans(text), text


def test_very_long_runs_take_linear_time():
    for text in ("a" * 10 ** 6, "1" * 10 ** 6, "1 " * 10 ** 6, "a@" * 10 ** 5, "+1(" * 10 ** 5, "1." * 10 ** 6):
        pii.fixed_spans(text)
        list(pii.number_tokens(text, []))


def test_context_finds_identifiers_of_unknown_form(spark):
    cards = [c for n in range(300) if luhn(c := f"45391488034{n:05d}")]
    texts = [f"please pay from account {card} today" for card in cards]
    first = len(texts)
    texts += ["please pay from account KX-99812-44 today", "the part KX-99812-44 again", "see page 12345678 there"]
    found = {r.doc_id: r for r in pii.personal_data_report(documents(spark, texts)).collect()}
    assert [found[first + i].spans for i in range(3)] == ["id:24:35", "id:9:20", ""]
    row = next(r for r in found.values() if r.n_card)
    assert row.base_sha256 == hashlib.sha256(b"card:24:40").hexdigest() and row.spans == "card:24:40"
    masked = {r.doc_id: r for r in pii.redact(documents(spark, texts)).collect()}
    assert masked[first].text == "please pay from account [id] today" and masked[first + 2].text == texts[-1]
    assert masked[first].n_chars == len(masked[first].text)


def test_tokens_are_learnt_and_lead_to_other_forms(spark):
    rng = random.Random(6)
    hidden = [prose(n, 30) + f' token = "{rng.randbytes(20).hex()}" ' + prose(n + 99, 9) for n in range(40)]
    other = ['set token = "pass-2024-77" here', "build 12345678 of " + prose(7, 9), f"see {rng.randbytes(20).hex()} there"]
    found = {r.doc_id: r.spans for r in pii.personal_data_report(documents(spark, hidden + other)).collect()}
    for n, text in enumerate(hidden):
        start = text.index('"') + 1
        assert found[n] == f"id:{start}:{start + 40}"
    assert [found[40 + i] for i in range(3)] == ["id:13:25", "", ""]


def test_surroundings_hold_the_contexts_of_every_word():
    text = 'Pay (12345) now, from "KX-99" to 77001. The end'
    found = set(pii.surroundings(text, pii.WordParts()).tolist())
    for m in re.finditer(r"[\w-]+", text):
        assert {pii.pattern_key(p) for p in pii.contexts(text, *m.span())} <= found


def test_numbers_after_common_words_stay_in_a_larger_corpus(spark):
    cards = [c for n in range(300) if luhn(c := f"45391488034{n:05d}")]
    for size in (1, 8):
        texts = [f"some part of the {card} was seen" for card in cards[:3 * size]]
        texts += [f"some part of the w{n} was seen" for n in range(100 * size)] + ["one of the 4539148803436460 was lost"]
        found = {r.doc_id: r.spans for r in pii.personal_data_report(documents(spark, texts)).collect()}
        assert found[len(texts) - 1] == ""


def test_odd_rows(spark):
    assert pii.personal_data_report(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "a@b.cc 1.2.3.4", None, None, 1)] * 2 + [(1, None, None, None, None), (None, "x@y.zz", None, None, 2)]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as spans", "2 as learnt", "3 as text_hash")
    found = pii.personal_data_report(frame).collect()
    assert sorted(r.spans for r in found) == ["", "email:0:6", "email:0:6,ip:7:14", "email:0:6,ip:7:14"]
    assert sorted(str(r.text) for r in pii.redact(frame).collect()) == ["None", "[email]", "[email] [ip]", "[email] [ip]"]
