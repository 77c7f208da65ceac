"""Personal data against plain regular expressions, and identifiers found by context.  All data are made up."""

from __future__ import annotations

import random
import re

from ridepulse.llm import pii


def direct_base(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(len(x.lstrip("0")) < 4 and int(x[-3:]) < 256 for x in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        check = sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(reversed(digits)))
        if 14 <= len(digits) <= 19 and check % 10 == 0:
            out.append(("card", *m.span()))
    out += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return out


def test_base_spans_equal_direct_search():
    rng = random.Random(3)
    bits = ["ab.c", "@", "x-1.example", ".com", "_", "12", ".", "255.1.2.3", "300.1.1.1", "4111 1111 1111 1111", "-", " ", "+1 (234) 567-8901",
            "+", "0000000000000000", "é", "\n", "a@b.c_d@e.f", "\U0001F600", "7", "(", ")"]
    for text in [None, "", "@", "a@", "@b.c", "0" * 5000 + ".1.1.1", *("".join(rng.choice(bits) for _ in range(rng.randrange(1, 30))) for _ in range(4000))]:
        assert sorted(pii.base_spans(text or "")) == sorted(direct_base(text)), text


def test_context_finds_identifiers_of_unknown_form(make_docs, spark, tmp_path):
    texts = [f"Some words and you can write to jane.{i}@example.com about it" for i in range(12)]
    texts += ["Please write to JD-4471-x or come by", "room number 4471-x is free", None, "", "write to"]
    make_docs(dict(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in pii.personal_data(spark, str(tmp_path)).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].n_email == 1 and rows[i].spans.startswith("email:") for i in range(12))
    assert rows[12].spans == "context:16:25" and rows[12].n_email == 0
    assert [rows[i].spans for i in range(13, 17)] == [""] * 4
    empty = pii.find_personal_data(make_docs({0: "x"}).limit(0))
    assert empty.count() == 0


def test_context_reaches_patterns_without_any_known_form(make_docs):
    texts = [f"Some words and you can write to jane.{i}@example.com about it" for i in range(12)]
    texts += [f"Please write to C-{i}00{i} today" for i in range(1, 6)] + [f"Your account number C-{i}00{i} is open" for i in range(1, 6)]
    texts += [f"Under file reference C-{i}00{i} we keep it" for i in (7, 8, 9)] + [f"The account number C-{i}00{i} is shut" for i in (6, 7, 8, 9)]
    texts += [f"Under file reference {x} we keep it" for x in ("C-6006", "Z-1234")] + [f"A room number {i}4471 is free" for i in range(9)]
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "context"]
             for r in pii.find_personal_data(make_docs(dict(enumerate(texts)))).collect()}
    # Customer numbers lead from "write to" to "account number", and from there to "file reference".
    for i, text in enumerate(texts):
        expected = [w for w in text.split() if w[:2] in ("C-", "Z-")]
        assert found[i] == expected, text


def test_patterns_do_not_drift_to_ordinary_numbers(make_docs):
    numbers = ["10,000", "20,000", "30,000", "40,000", "50,000"]
    texts = [f"Some words and you can write to jane.{i}@example.com about it" for i in range(40)] + [f"They write to {n} people" for n in numbers]
    texts += [f"It has more than {n} seats" for n in (*numbers, "60,000")]
    found = {r.doc_id: r.spans for r in pii.find_personal_data(make_docs(dict(enumerate(texts)))).collect()}
    assert all(s.kind != "context" for i in range(45, len(texts)) for s in found[i])


def test_context_after_very_long_words(make_docs):
    long = "w" * 70
    texts = [f"see {long} contact jane.{i}@example.com now" for i in range(8)] + [f"see {long} contact ID-4471 now", f"see {'v' * 70} contact ID-4471 now"]
    found = {r.doc_id: [(s.kind, s.start) for s in r.spans] for r in pii.find_personal_data(make_docs(dict(enumerate(texts)))).collect()}
    assert found[8] == [("context", 83)] and found[9] == []
