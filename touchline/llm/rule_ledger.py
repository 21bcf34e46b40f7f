"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once for each document.  The ledger stores what was measured and
one bit for each rule that the document fails.  A policy is a set of rules, hence a bit
mask: changing a policy, comparing two of them or asking what each rule removes needs the
ledger only, never the texts again.  Everything is built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrow_text import WORD_PATTERN

SPACE_PATTERN = r"[\x20\x09-\x0D]+"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

# Bit positions follow this order.  Append new rules; never reorder, or stored ledgers change their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "shouting": "10 * n_exclamations > 3 * n_words",
}

BASE_POLICY = ("few_words", "repeated_words")
# Policies by version; a version once used is not changed.
POLICIES: dict[int, tuple[str, ...]] = {1: BASE_POLICY, 2: tuple(RULES)}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once a row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _covered(places: Column) -> Column:
    """How many words windows starting at the ascending ``places`` cover."""
    lengths = F.transform(
        places,
        lambda x, i: F.coalesce(F.least(F.lit(WINDOW_WORDS), F.get(places, i + 1) - x), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x)


def _repeated(grams: Column) -> Column:
    """Words inside windows whose hash occurs twice or more among ``grams``."""

    def places(ranked: Column) -> Column:
        twins = F.filter(
            ranked,
            lambda x, i: F.coalesce(x["g"] == F.get(ranked, i - 1)["g"], F.lit(False))
            | F.coalesce(x["g"] == F.get(ranked, i + 1)["g"], F.lit(False)),
        )
        return F.sort_array(F.transform(twins, lambda x: x["i"]))

    ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0).cast("long")).otherwise(
        _let(_let(ranked, places), _covered)
    )


def _repeated_words(words: Column) -> Column:
    def grams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW_WORDS)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW_WORDS)]))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > WINDOW_WORDS, _let(_let(hashes, grams), _repeated)).otherwise(
        F.lit(0).cast("long")
    )


def _count(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def measure(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text.

    A null text counts as an empty one.  Other columns of the input are not kept.
    """
    text = F.col("text")
    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def counts(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words"))

    def line_counts(lines: Column) -> Column:
        total = F.size(lines).cast("long")
        return F.struct(total.alias("n_lines"), (total - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    words = F.filter(F.split(text, SPACE_PATTERN), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return rows.select(
        "doc_id",
        _let(words, counts).alias("w"),
        _let(lines, line_counts).alias("l"),
        F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _count(text, "!").alias("n_exclamations"),
    ).select("doc_id", "w.*", "l.*", "word_chars", "n_symbols", "n_exclamations")


def policy_mask(rules: Iterable[str]) -> int:
    """The bit mask of a set of rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failures``: bit i is set where the document fails the i-th rule of ``RULES``."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(mask: int) -> Column:
    """Whether a ledger row passes every rule in ``mask``."""
    return F.col("failures").bitwiseAND(F.lit(mask)) == 0


def ablation(entries: DataFrame, mask: int) -> DataFrame:
    """What each rule of a policy removes.

    One row a rule: ``failed`` documents fail it, ``failed_alone`` fail no other rule of the
    policy, so that many would come back without it.  An empty ledger gives zeros.
    """
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask)).alias("bits")).agg(
        F.count(F.lit(1)).alias("n")
    )
    used = [(name, 1 << i) for i, name in enumerate(RULES) if mask >> i & 1]

    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0))

    bits = F.col("bits")
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                total(bits.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                total(bits == bit).alias("failed_alone"),
            )
            for name, bit in used
        ]
    )
    return patterns.agg(rows.alias("r")).select(F.inline("r"))


def judge(documents: DataFrame, version: int = 2) -> DataFrame:
    """Ledger rows with ``base_failed`` and ``kept``, the verdict of one version of the policy."""
    entries = ledger(measure(documents))
    failed = ~passes(policy_mask(BASE_POLICY))
    return entries.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & passes(policy_mask(POLICIES[version]))
    )
