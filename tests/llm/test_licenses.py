"""License phrases against a direct search over words, and notices with edits."""

from __future__ import annotations

import random
import re

from ridepulse.llm import licenses


def direct(text: str | None) -> tuple:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_and_notices(make_docs):
    rng = random.Random(9)
    bits = ["MIT", "License", "apache", "general", "public", "x", "é", "licenses", "smit", "1", "\U0001F600"]
    texts = [None, "", "...", "MIT", "license", "Released under the M1T Licence.", "Licensed under C.C. BY-NC 4.0.",
             "Redistribution and use in source and binary forms, with or with-out modifications, are permited",
             "licensed under the moon", "Licensed\nunder the Apache License, Version 2.0. Licenced under CC BY NC 4.0"]
    texts += [rng.choice([" ", "-", "\n"]).join(rng.choice(bits) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    rows = {r.doc_id: r for r in licenses.find_licenses(make_docs(dict(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == direct(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [rows[i].labels for i in range(5, 10)] == ["mit", "cc-by-nc", "bsd", "", "apache,cc-by-nc"]
    assert rows[5].notices == "mit:0:5" and 0.9 < rows[5].score < 1 and rows[8].score == 0
    assert licenses.find_licenses(make_docs({0: "x"}).limit(0)).count() == 0


def test_each_license_gets_its_own_label(make_docs):
    texts = {"Licensed under CC BY 4.0": "cc-by", "Licenced under CC BY-SA 4.0": "cc-by-sa", "licensed under CC-BY-ND-4.0": "cc-by-nd",
             "Licensed undr CC BY-NC 4.0": "cc-by-nc", "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa", "Licensed under CC BY-NC-ND 4.0": "cc-by-nc-nd",
             "Licensed under the GNU Lesser General Public Licence, version 3": "lgpl", "Licensed under the GNU Afero General Public License": "gpl",
             "Licensed under the GNU Affero General Public Licence version 3": "agpl", "Released under the ISC Licence": "isc", "Released under the XIT License": "",
             "Licensed under the Eclipse Public License, Version 2.0": "epl", "Permission is hereby granted, free of charge, to any person obtaining copies": "mit"}
    rows = {r.doc_id: r.labels for r in licenses.find_licenses(make_docs(dict(enumerate(texts)))).collect()}
    assert {text: rows[i] for i, text in enumerate(texts)} == texts
