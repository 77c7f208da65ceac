"""Quality measurements against a direct count, and verdicts on texts of known quality (all made up here)."""

from __future__ import annotations

import random
import re

from ridepulse.llm import quality


def direct(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i:i + 8]), []).append(i)
    covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioustrnlmdpé") for _ in range(rng.randrange(2, 10))) for _ in range(n))


def test_measurements_and_verdicts(make_docs):
    rng = random.Random(1)
    phrase = "one two three four five six seven eight nine"
    texts = [None, "", " \n \t\x0b\n", "a", phrase, f"{phrase} x {phrase}", f"{phrase} {phrase} {phrase}", "x " * 40,
             f"\n{phrase}\n\n{phrase}\r\n{phrase}\n \n", "été #*$ %&|<> ß 漢字 " * 9, prose(rng, 5000)]
    clean = [prose(rng, rng.randrange(40, 200)) + "." for _ in range(60)]
    junk = [" ".join(w + "$$$" for w in prose(rng, 60).split()) for _ in range(6)]
    junk += [prose(rng, 60).upper() for _ in range(3)] + [" ".join(w + " " + w for w in prose(rng, 60).split()) for _ in range(3)]
    everything = texts + clean + junk
    docs = make_docs(dict(enumerate(everything)))
    rows = {r.doc_id: r for r in quality.judge(quality.measure(docs)).collect()}
    for i, text in enumerate(everything):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == direct(text), i
    good = range(len(texts), len(texts) + len(clean))
    assert all(rows[i].kept for i in good)
    assert not any(rows[i].kept for i in range(good.stop, len(everything)))
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}


def test_clean_text_of_any_length_is_kept(make_docs):
    rng = random.Random(4)
    words = prose(rng, 20_000).split()
    texts = [" ".join(rng.choices(words, k=k)) for k in (300_000, 5_000, *[100] * 40)]
    rows = {r.doc_id: r for r in quality.judge(quality.measure(make_docs(dict(enumerate(texts))))).collect()}
    assert all(r.kept for r in rows.values())
    assert abs(rows[0].words_seen_before_share - rows[1].words_seen_before_share) < 0.02


def test_empty_table_has_no_verdicts(make_docs):
    assert quality.keep_good(make_docs({0: "x"}).limit(0)).count() == 0


def test_other_votes_can_outvote_a_weak_objection(make_docs):
    rng = random.Random(5)
    clean = [prose(rng, 100) for _ in range(80)]
    technical = [" ".join(w + "#" * (i % 8 == 0) for i, w in enumerate(prose(rng, 100).split())) for _ in range(8)]
    # Made-up junk that breaks several rules, none of them grossly.
    junk = [" ".join((w + "#!" * (i % 8 == 0)).upper() if i % 5 < 2 else w + "#!" * (i % 8 == 0) for i, w in enumerate(prose(rng, 100).split()))
            for _ in range(10)]
    texts = clean + technical + junk
    measured = quality.measure(make_docs(dict(enumerate(texts))))
    rows = {r.doc_id: r for r in quality.judge(measured).collect()}
    assert all(rows[i].symbols_per_word >= 0.10 and rows[i].kept for i in range(80, 88))
    assert all(rows[i].kept for i in range(80)) and not any(rows[i].kept for i in range(88, 98))


def test_clean_texts_stay_among_a_majority_of_junk():
    good, gross = (1,) * len(quality.RULES), (-2,) + (1,) * (len(quality.RULES) - 1)
    prior, weights = quality.learn_rules([(gross, 900), (good, 100)])
    odds = lambda vote: prior + sum(weights[j][quality.LEVELS.index(v)] for j, v in enumerate(vote))
    assert odds(good) > 0 > odds(gross)


def test_scripts_without_spaces_are_kept(make_docs):
    """Made-up Chinese, Japanese and Thai texts with a space after each clause, among other clean texts."""
    rng = random.Random(6)
    letters = {"zh": range(0x4E00, 0x5E00), "ja": range(0x3041, 0x3097), "th": range(0x0E01, 0x0E2F)}
    texts = [" ".join("".join(chr(rng.choice(span)) for _ in range(rng.randrange(15, 35))) for _ in range(60)) for span in letters.values() for _ in range(8)]
    texts += [prose(rng, 100) for _ in range(40)] + ["".join(rng.choice("abcdefgh") for _ in range(900)) + " " + " ".join("x" * 30 for _ in range(30))]
    docs = make_docs(dict(enumerate(texts))).selectExpr("*", "7 as quality", "-1 as n_words", "'own' as kept")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts) - 1))
    assert {(r.quality, r.n_words, r.kept) for r in rows} == {(7, -1, "own")}
