"""Document quality by weak supervision: measurements vote, and what their votes are worth is learnt from their agreement.

Each measurement of a document votes good (1), bad (-1) or grossly bad (-2), or
stands in between (0).  Expectation-maximisation over all documents estimates
the share of good documents, and how often each vote is cast on good and on bad
ones, without labels.  A document stays if its posterior probability of being
good reaches one half, so the other votes can outvote an objection.

Measurements, votes and posteriors are Spark SQL expressions.  The estimation
needs only the number of documents for each combination of votes, of which
there are at most 4 to the number of rules (65,536), whatever the input's size.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.text import with_plain_names
from ridepulse.session import ensure_checkpoint_dir, saved_table

GAP = r"[ \t\n\x0B\f\r]+"
#: All but characters of scripts that are written without spaces between words.
UNSPACED = r"[^\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
WINDOW = 8
#: Word variety is measured in blocks of so many words, for any text repeats more of its words the longer it is.
BLOCK = 1000
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Measurement, largest value that votes good, smallest values that vote bad and grossly bad.
RULES = (
    ("symbols_per_word", 0.02, 0.10, 0.30),
    ("capital_share", 0.10, 0.30, 0.60),
    ("exclamations_per_word", 0.02, 0.10, 0.30),
    ("repeated_share", 0.10, 0.25, math.inf),
    ("repeated_line_share", 0.30, 0.60, 0.80),
    ("words_seen_before_share", 0.60, 0.85, 0.95),
    ("stutter_share", 0.03, 0.10, 0.30),
    ("word_length_off", 2.5, 5.0, 10.0),
)
#: How often each vote is cast on good and on bad documents before any are seen.
LEVELS = (-2, -1, 0, 1)
ON_GOOD = (0.0001, 0.0199, 0.05, 0.93)
ON_BAD = (0.10, 0.10, 0.10, 0.70)
#: So many documents, split between the classes by their shares, the first guess of these rates is worth; and the first
#: guess of the odds of a good document.
GUESS = 10
GOOD_ODDS = 9


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def _shifted(array: str, by: int) -> Column:
    return F.slice(array, 1 + by, F.greatest(F.size(array) - by, F.lit(0)))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements of its texts; null and empty texts have no words and all counts zero.

    ``n_repeat_words`` counts the words covered by windows of eight words that the text holds twice or more,
    compared by 64-bit hashes of the window's words.  ``words_seen_before_share`` counts words that stand earlier in
    the same block; the blocks cover the whole text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumns({
        "q_words": F.array_remove(F.split(text, GAP), ""),
        "q_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t\x0B\f\r]")),
    })
    hashed = split.withColumns({
        "n_words": F.size("q_words").cast("long"),
        "word_chars": F.length(F.array_join("q_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "q_capitals": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")),
        "q_marks": F.length(F.regexp_replace(text, r"[^!]+", "")),
        "n_dup_lines": (F.size("q_lines") - F.size(F.array_distinct("q_lines"))).cast("long"),
        "q_n_lines": F.size("q_lines"),
        "q_hashes": F.transform("q_words", lambda w: F.xxhash64(w)),
    }).drop("q_words", "q_lines")
    # Hashes of 2, 4 and then 8 consecutive words, each from two neighbours of half the length.
    windows = hashed
    for source, width, target in (("q_hashes", 1, "q_pairs"), ("q_pairs", 2, "q_fours"), ("q_fours", 4, "q_windows")):
        windows = windows.withColumn(target, F.zip_with(source, _shifted(source, width), lambda x, y: F.xxhash64(x, y)))
    windows = windows.withColumn("q_windows", F.slice("q_windows", 1, F.greatest(
        F.size("q_hashes") - (WINDOW - 1), F.lit(0)))).drop("q_pairs", "q_fours")
    # Only texts that repeat a window need their windows sorted.
    ordered = windows.withColumn("q_sorted", F.when(
        F.size(F.array_distinct("q_windows")) < F.size("q_windows"),
        F.array_sort(F.transform("q_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    # Arrays are shifted and zipped, never indexed inside a lambda, where Spark may compute them anew per element.
    pairs = F.zip_with("q_sorted", _shifted("q_sorted", 1), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"])))
    places = ordered.withColumn("q_places", F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull())))))
    covered = F.aggregate(
        "q_places", F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n")),
        lambda s, p: F.struct((p + WINDOW).alias("upto"), (s["n"] + p + WINDOW - F.greatest(p, s["upto"])).alias("n")))["n"]
    counted = places.withColumns({
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
        "q_distinct": F.size(F.array_distinct(F.transform("q_hashes", lambda h, i: F.xxhash64(F.floor(i / BLOCK), h)))),
        "q_stutters": F.size(F.filter(F.zip_with("q_hashes", _shifted("q_hashes", 1), lambda x, y: x == y), lambda same: same)),
    })
    n = F.col("n_words")
    return counted.withColumns({
        "symbols_per_word": _ratio(F.col("n_symbols"), n),
        "capital_share": _ratio(F.col("q_capitals"), F.col("word_chars")),
        "exclamations_per_word": _ratio(F.col("q_marks"), n),
        "repeated_share": _ratio(F.col("n_repeat_words"), n),
        "repeated_line_share": _ratio(F.col("n_dup_lines"), F.col("q_n_lines")),
        "words_seen_before_share": _ratio(n - F.col("q_distinct"), n),
        "stutter_share": _ratio(F.col("q_stutters"), n),
        # Runs between spaces are no words in scripts that don't use spaces, so their length says nothing there.
        "word_length_off": F.when((F.col("word_chars") > 8 * n) & (2 * F.length(F.regexp_replace(text, UNSPACED, "")) > F.col("word_chars")), 0.0)
        .otherwise(F.abs(_ratio(F.col("word_chars"), n) - 5.5)),
    }).drop("q_hashes", "q_windows", "q_sorted", "q_places", "q_capitals", "q_marks", "q_distinct",
             "q_stutters", "q_n_lines")


def votes(measured: DataFrame) -> DataFrame:
    """``measured`` with a column of one vote per rule, each one of ``LEVELS``."""
    cast = [F.when(F.col(name) <= good, 1).when(F.col(name) >= gross, -2).when(F.col(name) >= bad, -1).otherwise(0)
            for name, good, bad, gross in RULES]
    return measured.withColumn("q_votes", F.array(*cast))


def learn_rules(counts: list[tuple[tuple[int, ...], int]], steps: int = 1000) -> tuple[float, np.ndarray]:
    """The log odds of a good document, and what each vote of each rule (in the order of ``LEVELS``) adds to them.

    ``counts`` has each combination of votes and its number of documents.  Rules are taken as independent given
    the quality.  All rates are learnt but one: gross values stay as rare on good documents as first guessed.  They
    tell the classes apart where bad documents break a single rule, which no agreement between rules can show.
    """
    cast = np.array([vote for vote, _ in counts], dtype=int).reshape(-1, len(RULES), 1) == np.array(LEVELS)
    n = np.array([count for _, count in counts], dtype=float)
    on_good, on_bad = np.array(ON_GOOD), np.array(ON_BAD)
    prior, weights = math.log(GOOD_ODDS), np.tile(np.log(on_good / on_bad), (len(RULES), 1))
    before = np.full(len(n), np.inf)
    for _ in range(steps if counts else 0):
        odds = np.exp(prior + (cast * weights).sum(axis=(1, 2)))
        posterior = odds / (1 + odds)
        if np.abs(posterior - before).max() < 1e-9:
            break
        before, good, bad = posterior, posterior * n, n / (1 + odds)
        prior = math.log((good.sum() + GOOD_ODDS) / (bad.sum() + 1))
        rates = [(np.tensordot(mass / mass.sum(), cast, 1) + GUESS / n.sum() * guess) / (1 + GUESS / n.sum())
                 for mass, guess in ((good, on_good), (bad, on_bad))]
        rates[0][:, 0] = on_good[0]
        # A good vote never speaks against a document, nor an objection for it.
        weights = np.clip(np.log(rates[0] / rates[1]), [-np.inf, -np.inf, -np.inf, 0], [0, 0, np.inf, np.inf])
    return prior, weights


def judge(measured: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed``, ``quality`` (posterior probability of a good document) and ``kept``.

    Runs one job over ``measured`` to count the combinations of votes of documents that pass the base rules.
    """
    n = F.col("n_words")
    failed = (n < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n)
    voted = votes(measured.withColumn("base_failed", failed))
    tally = voted.groupBy("base_failed", "q_votes").count().collect()
    counts = [(tuple(r.q_votes), r["count"]) for r in tally if not r.base_failed]
    prior, weights = learn_rules(sorted(counts))
    odds = F.lit(prior)
    for j, worth in enumerate(weights.tolist()):
        odds = odds + F.get(F.array(*map(F.lit, worth)), F.get("q_votes", F.lit(j)) - LEVELS[0])
    return (voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("q_votes"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the base rules and are more likely good than not; null and empty texts go.

    Repeated rows are judged alike, and all columns come back as they were, whatever their names.  An empty table stays
    empty.  The documents are written with their measurements once, because learning comes before judging.
    """
    plain, own = with_plain_names(docs, "text")
    return judge(saved_table(measure(plain), "quality")).where("kept").select(*own)


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """Measurements, posterior quality and verdict of every row of the ``documents`` table."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    judged = judge(measure(docs).drop("text").checkpoint())
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "quality")
