"""Line-first quality rules, with built-in functions only.

Each line is judged by itself and removed when it looks like page furniture:

* navigation: three or more short entries set apart by ``|``, ``·``, ``»`` or the like
  with spaces around them; quoted mail, rows of tables, markup and code are content,
* boilerplate: a licence, copyright, cookie or sharing notice of few words,
* punctuation: many words that end in a repeated mark, or many words and no mark at all
  (except in Thai and Lao, which have no sentence marks).

A document is rejected when the removed lines held more than ``MAX_LOST`` of its
characters, or when it is too short or repeats itself too much (``base_failed``).

A null text has no words and is rejected.  Extra columns are not read.  Repeated rows are
judged one by one, and an empty table gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mandiflow.llm.tables import replace_text

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
MAX_LOST = 0.4

# Marks that set menu entries apart, and the mean length up to which entries look like a menu.
ENTRY_CHARS = 40
_MARKS = "|·»›•>"
# A mark counts between spaces, with a short entry on each side.  Entries lack some signs of
# code, and > is a comparison more often than a menu mark unless a capital follows.
_ENTRY = rf"[^{_MARKS}={{}};<]{{1,{ENTRY_CHARS + 2}}}"
ENTRY_MARK = (
    rf"(?:^|(?<=[{_MARKS}])){_ENTRY}(?<=[\x20\x09])(?:[|·»›•]|>(?=[\x20\x09]+[\p{{L}}&&[^\p{{Ll}}]]))"
    rf"(?=[\x20\x09]{_ENTRY}(?:[{_MARKS}]|$))"
)
# Quoted mail, prompts and rows of tables begin with a mark; shell commands have options.
NO_MENU = r"^[\x20\x09]*[>|]|\x20--?[a-z]"
# Notices that sites and licences repeat, matched in short lines only.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|released under|is licensed under|copyright \(c\)"
    r"|privacy policy|terms of (use|service)|cookie (policy|settings)|accept (all )?cookies"
    r"|subscribe to our newsletter|share this (page|article)|javascript (is )?(required|disabled))"
)
NOTICE_WORDS = 25
# An invitation to click is a notice when little else is on the line.
CLICK_HERE = r"(?i)\bclick here\b"
CLICK_WORDS = 8
# A word that begins with a letter or digit and ends in two or more marks of the same kind, as in
# "word!!" or "word%%%".  One in a line may be emphasis or code.
MARKED_WORD = r"([!?#*$%&])\1+(?=[\x20\x09-\x0D]|$)(?<=(?:^|[\x20\x09-\x0D])[\p{L}\p{N}][^\x20\x09-\x0D]{0,60})"
MIN_MARKED_WORDS = 2
MAX_MARKED_WORDS = 0.3
# A line of so many words without a single punctuation mark is a word list, not prose.
UNPUNCTUATED_WORDS = 40
PUNCTUATED = r"[\p{P}\u0E00-\u0EFF]"


def words_of(text: Column) -> Column:
    """The words of ``text``: runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def line_fails(line: Column) -> Column:
    n_words = F.size(F.split(F.trim(line), " "))
    marked = F.regexp_count(line, F.lit(MARKED_WORD))
    entry_marks = F.regexp_count(line, F.lit(ENTRY_MARK))
    return (
        ((entry_marks >= 2) & (F.length(line) <= ENTRY_CHARS * (entry_marks + 1)) & ~line.rlike(NO_MENU))
        | ((n_words <= NOTICE_WORDS) & (line.contains("©") | line.rlike(BOILERPLATE)))
        | ((n_words <= CLICK_WORDS) & line.rlike(CLICK_HERE))
        | ((marked >= MIN_MARKED_WORDS) & (marked > MAX_MARKED_WORDS * n_words))
        | ((n_words >= UNPUNCTUATED_WORDS) & ~line.rlike(PUNCTUATED))
    )


def _covered_words(starts: Column) -> Column:
    """Words covered by windows that begin at the ascending ``starts``."""
    return F.aggregate(
        starts,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda seen, i: F.struct(
            (i + REPEAT_WINDOW).alias("end"),
            (seen["covered"] + i + REPEAT_WINDOW - F.greatest(seen["end"], i)).alias("covered"),
        ),
        lambda seen: seen["covered"],
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, its counts, ``base_failed``, ``lost``
    (share of characters in removed lines), ``kept`` and ``clean_text`` (the lines
    that stay)."""
    return _judge(docs.select(F.col("doc_id").alias("row"), "text")).withColumnRenamed("row", "doc_id")


def keep_clean(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, without their failing lines."""
    judged = _judge(docs.select(F.struct("*").alias("row"), "text"))
    # As the output of a generator, the verdict is computed once and filtered afterwards;
    # otherwise Spark moves the filter down and works out each step anew for every word.
    once = judged.select(F.inline(F.array(F.struct("row", "clean_text", "kept")))).where("kept")
    text = F.struct(F.col("clean_text").alias("text")).alias("_clean")
    return replace_text(once.select("row.*", text), F.col("_clean.text")).select(docs.columns)


def _judge(docs: DataFrame) -> DataFrame:
    """The verdicts on ``text``, beside a column ``row`` that is passed through."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.split(F.col("body"), "\n")
    split = docs.select("row", text.alias("body")).select("row", "body", words_of(F.col("body")).alias("words"))
    hashed = split.select(
        "row",
        "body",
        F.size("words").cast("long").alias("n_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    last = F.size("hashes") - REPEAT_WINDOW
    window = F.transform(
        F.sequence(F.lit(0), last),
        lambda i: F.xxhash64(*[F.get("hashes", i + k) for k in range(REPEAT_WINDOW)]),
    )
    windowed = hashed.withColumn("windows", F.when(last >= 0, window).otherwise(F.array().cast("array<long>")))
    # Sorting a document's windows brings equal ones together; most documents repeat none and skip it.
    sorted_windows = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn("ordered", F.when(repeats, sorted_windows)).drop("windows", "hashes")

    def beside_equal(w: Column, k: Column) -> Column:
        before, after = F.get("ordered", k - 1)["h"], F.get("ordered", k + 1)["h"]
        return F.when((before == w["h"]) | (after == w["h"]), w["i"])

    marked = F.filter(F.transform("ordered", beside_equal), lambda i: i.isNotNull())
    started = ordered.withColumn("starts", F.array_sort(marked)).drop("ordered")
    kept_lines = F.filter(F.split("body", "\n"), lambda line: ~line_fails(line))
    counted = started.select(
        "row",
        "body",
        "n_words",
        F.length(F.translate("body", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(_covered_words(F.col("starts")), F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array_join(kept_lines, "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (
        counted.withColumn("base_failed", failed)
        .withColumn("lost", 1 - F.length("clean_text") / F.greatest(F.length("body"), F.lit(1)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost") <= MAX_LOST))
        .drop("body")
    )
