"""Line-first cleaning of documents with quality rules, as native column expressions.

Every line is judged on its own: by its punctuation, as navigation, and as
boilerplate. Failing lines go, and a document that loses too much of its text that
way is rejected as a whole. Two document rules stand before that verdict: enough
words, and not too many words in repeated five-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
BOILERPLATE = (
    r"(?i)\b(all rights reserved|terms of (use|service)|privacy policy|cookie policy|accept (all )?cookies|"
    r"enable javascript|javascript is disabled|lorem ipsum|click here|read more|sign up for our newsletter|"
    r"share (this )?on (facebook|twitter)|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)\b"
)
SAME_WORD_AGAIN = r"(?<!\S)(\S++)(?:\s\1){7}(?!\S)"
NAVIGATION = r"[^|»›•>]\s?[|»›•>]\s[^|»›•>]+[|»›•>]\s[^|»›•>]+[|»›•>]\s"
MENU_ENTRY = r"^\s*(?:\S+\s+){0,2}\S*[\p{L}\p{N}]\s*$"  # up to three words without a mark at the end
MENU_CHARACTERS = 30
WINDOW = 5


def words_of(text: Column) -> Column:
    """The words of a text, which ASCII white space parts; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def fails(line: Column, max_marks_percent: int = 12) -> Column:
    """True for a line to remove: too many marks for prose, a link or a row of them, or boilerplate.

    Marks are all characters but letters, their accents, digits and white space.
    """
    marks = F.length(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\s]+", ""))
    return (
        (100 * marks > max_marks_percent * F.length(line))
        | ((F.length(line) <= MENU_CHARACTERS) & line.rlike(MENU_ENTRY)) | line.rlike(NAVIGATION) | line.rlike(SAME_WORD_AGAIN) | line.rlike(BOILERPLATE)
    )


def _repeated_words(staged: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of five that the text has twice or more.

    Windows are compared by 64-bit hashes. Only texts in which a hash repeats sort
    them: hashes and places share one long, so that equal windows become neighbours.
    """
    grams = F.transform(
        F.sequence(F.lit(0), F.size("words") - WINDOW),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WINDOW)]),
    )
    staged = staged.withColumn("grams", F.when(F.size("words") > WINDOW, grams))
    staged = staged.withColumn(
        "low", F.when(F.size(F.array_distinct("grams")) < F.size("grams"),
                      F.expr("shiftleft(1L, length(bin(size(grams)))) - 1"))
    )
    low = F.col("low")
    keys = F.sort_array(F.transform("grams", lambda g, i: g.bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("long"))))
    staged = staged.withColumn("keys", F.when(low.isNotNull(), keys))

    def gram(key: Column) -> Column:
        return F.get("grams", key.bitwiseAND(low).cast("int"))

    twice = F.filter("keys", lambda k, i: gram(k).eqNullSafe(gram(F.get("keys", i - 1)))
                     | gram(k).eqNullSafe(gram(F.get("keys", i + 1))))
    staged = staged.withColumn("places", F.sort_array(F.transform(twice, lambda k: k.bitwiseAND(low))))
    covered = F.aggregate(
        "places", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-WINDOW).cast("long").alias("last")),
        lambda s, p: F.struct((s["sum"] + F.least(F.lit(WINDOW).cast("long"), p - s["last"])).alias("sum"), p.alias("last")),
        lambda s: s["sum"],
    )
    return staged.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def clean_lines(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                max_lost_percent: int = 40) -> DataFrame:
    """Per row: ``doc_id``, the counts, both verdicts and ``cleaned``, the text without failing lines.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of
    ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` are longs. ``base_failed`` holds for fewer than ``min_words``
    words or more than ``max_repeat_percent`` of them repeated; ``kept`` is false then,
    and where over ``max_lost_percent`` of the characters stand in failing lines. A null
    text counts as empty and fails; repeated rows are judged alike; other columns are ignored. Texts are judged whole,
    so a task needs several times the memory of its longest one.
    """
    staged = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    staged = _repeated_words(staged.withColumn("words", words_of(F.col("text"))))
    staged = staged.select(
        "doc_id", "text", "n_repeat_words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    staged = staged.withColumn("good", F.filter("lines", lambda line: ~fails(line)))
    total, left = F.length(F.array_join("lines", "")), F.length(F.array_join("good", ""))
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return staged.select(
        "doc_id", "n_words", "word_chars",
        F.length(F.regexp_replace("text", SYMBOLS, "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words", base.alias("base_failed"),
        (~base & (100 * (total - left) <= max_lost_percent * total)).alias("kept"),
        F.array_join("good", "\n").alias("cleaned"),
    )
