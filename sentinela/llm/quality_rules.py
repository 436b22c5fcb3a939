"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit for each failed rule; a policy is a set of rules, so changing a
policy or asking what one rule costs reads the ledger, never the texts.

A NULL or blank text has no words and fails ``too_short``.  Repeated rows are
judged one by one.  All work is column expressions on the text, so other
columns of a table can have any name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentinela.llm.support import WHITE_SPACE, WORD_BREAK, let, table

SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name -> does a document with these measurements fail it?  A rule's bit
#: is its place in this list: append new rules, never reorder.
RULES = {
    "too_short": lambda m: m["n_words"] < 10,
    "repetitive": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbol_heavy": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "shouting": lambda m: 2 * m["n_exclamations"] > m["n_words"],
    "repeated_lines": lambda m: 2 * m["n_dup_lines"] > m["n_lines"],
    "overlong_words": lambda m: m["word_chars"] > 100 * m["n_words"],
}
BASE = ("too_short", "repetitive")
#: Policy version -> the rules it enforces.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "symbol_heavy", "shouting", "repeated_lines", "overlong_words"),
}


def _occurrences(text: Column, characters: str) -> Column:
    """How often any of some ASCII characters stands in ``text``."""
    return sum((F.octet_length(text) - F.octet_length(F.replace(text, F.lit(c), F.lit("")))
                for c in characters), F.lit(0)).cast("long")


def _repeated_words(words: Column) -> Column:
    """Words inside a window of five that stands at least twice in the text.

    Windows are compared by 64-bit hash.  Texts without a repeated window,
    nearly all, end at the count of distinct windows."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    # Single reads, as slice() copies the whole array each time.
    windows = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(rows: Column) -> Column:
            same = lambda row, other: F.coalesce(F.get(rows, other)["h"] == row["h"], F.lit(False))
            return F.sort_array(F.transform(
                F.filter(rows, lambda row, i: same(row, i - 1) | same(row, i + 1)), lambda row: row["i"]))

        def words_under(places: Column) -> Column:
            reach = F.transform(places, lambda p, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

        return let(let(placed, repeated), words_under)

    counted = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted).cast("long")


def measurements(text: Column) -> Column:
    """Struct of everything the rules look at."""
    text = F.coalesce(text, F.lit(""))
    body = F.btrim(text, F.lit(WHITE_SPACE))
    words = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, WORD_BREAK))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(words, lambda w: let(lines, lambda l: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _occurrences(text, SYMBOLS).alias("n_symbols"),
        _occurrences(text, "!").alias("n_exclamations"),
        F.size(l).cast("long").alias("n_lines"),
        (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"))))


def failures(measured: Column) -> Column:
    """Bit mask of the failed rules."""
    bits = [F.when(fails(measured), 1 << place).otherwise(0) for place, fails in enumerate(RULES.values())]
    return sum(bits[1:], bits[0]).cast("long")


def breaks(mask: Column, rules: tuple[str, ...]) -> Column:
    """Does a mask have a bit of any of these rules?"""
    wanted = sum(1 << place for place, name in enumerate(RULES) if name in rules)
    return mask.bitwiseAND(F.lit(wanted)) != 0


def ledger(docs: DataFrame) -> DataFrame:
    """One row per document: its id, measurements and failure bits."""
    rows = docs.select("doc_id", measurements(F.col("text")).alias("measured"))
    return rows.select("doc_id", "measured", failures(F.col("measured")).alias("failures"))


def ablation(ledger_rows: DataFrame, policy: str = "v1") -> DataFrame:
    """What each rule of a policy does: documents that fail it, and documents
    that only it rejects, which dropping the rule would bring back."""
    rules = POLICIES[policy]
    wanted = sum(1 << place for place, name in enumerate(RULES) if name in rules)
    patterns = ledger_rows.groupBy(F.col("failures").bitwiseAND(F.lit(wanted)).alias("bits")).count()
    bits = F.explode(F.map_from_arrays(
        F.array(*[F.lit(name) for name in rules]),
        F.array(*[F.lit(1 << list(RULES).index(name)).cast("long") for name in rules]))).alias("rule", "bit")
    hit = F.col("bits").bitwiseAND(F.col("bit")) != 0
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    return patterns.select("bits", "count", bits).groupBy("rule").agg(
        count(hit).alias("failed"), count(F.col("bits") == F.col("bit")).alias("only_this_rule"))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    return docs.filter(~breaks(failures(measurements(F.col("text"))), POLICIES[policy]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and verdict for every document."""
    rows, measured = ledger(table(spark, data_dir, "documents")), F.col("measured")
    return rows.select(
        "doc_id", *[measured[name].alias(name) for name in
                    ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        breaks(F.col("failures"), BASE).alias("base_failed"),
        (~breaks(F.col("failures"), POLICIES["v1"])).alias("kept"),
        "failures")
