"""Heuristic quality rules, with results stored in a ledger of failure bitmasks.

Scanning the text is the expensive part, so it happens once: the ledger stores each document's
metrics and one bit for every rule it fails. Policies are masks over these bits, so evaluating
another policy or running a rule ablation needs only the ledger. No step uses a Python UDF.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmill.llm.expressions import WORD_PATTERN, let, null_to_empty, split_words
from sheetmill.llm.frames import unique_column_name

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the text metrics. Stored ledgers rely on its bit (0-62) being stable."""

    bit: int
    name: str
    fails_if: str


TOO_SHORT = Rule(0, "too_short", "n_words < 20")
REPETITIVE = Rule(1, "repetitive", "100 * n_repeat_words > 30 * n_words")
SYMBOL_HEAVY = Rule(2, "symbol_heavy", "10 * n_symbols > n_words")
ABNORMAL_WORD_LENGTH = Rule(
    3, "odd_words", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"
)
REPEATED_LINES = Rule(
    4, "repeated_lines", "n_dup_lines > 2 AND 2 * n_dup_lines > n_lines"
)
EXCESSIVE_UPPERCASE = Rule(5, "shouting", "2 * n_capitals > n_letters")
LOW_LETTER_RATIO = Rule(6, "few_letters", "2 * n_letters < word_chars")
RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOL_HEAVY,
    ABNORMAL_WORD_LENGTH,
    REPEATED_LINES,
    EXCESSIVE_UPPERCASE,
    LOW_LETTER_RATIO,
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    enforced: tuple[Rule, ...]

    def violations(self) -> Column:
        """Return ``failed_rules`` masked to the rules this policy enforces."""
        return F.col("failed_rules").bitwiseAND(
            sum({1 << rule.bit for rule in self.enforced})
        )

    def keeps(self) -> Column:
        return self.violations() == 0


BASE_POLICY = Policy(1, (TOO_SHORT, REPETITIVE))
CURRENT_POLICY = Policy(2, RULES)


def with_rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add text metrics and ``failed_rules``, a bitmask of the rules each document fails.

    The metrics are ``n_words``; ``word_chars`` (code points in words); ``n_symbols``;
    ``n_letters``; ``n_capitals``; ``n_lines`` (lines containing a word); ``n_dup_lines`` (those
    that duplicate an earlier line); and ``n_repeat_words`` (words in an eight-word window that
    occurs more than once in the text). All are 0 for null or empty text, which is therefore too
    short. A rule whose predicate is null passes. Rows are evaluated independently, including
    duplicates.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not set(bits) <= set(range(63)):
        raise ValueError("every rule needs a bit of its own from 0 to 62")
    metrics_col = unique_column_name(docs, "measured")
    # Emit the metrics from a generator so that filters on them do not recompute them.
    with_metrics = docs.withColumn(
        metrics_col, F.explode(F.array(_compute_text_metrics(null_to_empty("text"))))
    )
    metrics = {
        key: F.col(metrics_col)[key].cast("long")
        for key in with_metrics.schema[metrics_col].dataType.names
    }
    failure_bits = [
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    ]
    failure_mask = sum(failure_bits, F.lit(0).cast("long"))
    return (
        with_metrics.withColumns(metrics)
        .drop(metrics_col)
        .withColumn("failed_rules", failure_mask)
    )


def ablate_rules(ledger: DataFrame, policies: Sequence[Policy]) -> DataFrame:
    """Measure the impact of each rule, returning one row per ``policy_version`` and ``rule``.

    ``n_failing`` counts the documents that fail the rule. ``n_rescued`` and ``words_rescued`` count
    the documents (and their words) that fail only this rule and would be kept without it.
    ``always_with`` and ``ever_with`` are bitmasks of the other rules failed by all and by any of
    the failing documents; both are null if no document fails. An empty ledger returns no rows.
    """
    counts_by_mask = ledger.groupBy("failed_rules").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("mask"),
            policy.violations().alias("violations"),
        )
        for policy in policies
        for rule in policy.enforced
    ]
    other_violations = "if((violations & mask) != 0, violations ^ mask, NULL)"
    return (
        counts_by_mask.select("documents", "words", F.inline(F.array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if((violations & mask) != 0, documents, 0)) AS n_failing"),
            F.expr("sum(if(violations = mask, documents, 0)) AS n_rescued"),
            F.expr("sum(if(violations = mask, words, 0)) AS words_rescued"),
            F.expr(f"bit_and({other_violations}) AS always_with"),
            F.expr(f"bit_or({other_violations}) AS ever_with"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        return F.struct(
            F.size(words).alias("n_words"),
            word_chars.alias("word_chars"),
            count_matches(SYMBOL_PATTERN).alias("n_symbols"),
            (word_chars - count_matches(r"[^\p{L}\s\p{M}]")).alias("n_letters"),
            count_matches(r"\p{Lu}").alias("n_capitals"),
            F.size(lines).alias("n_lines"),
            _count_duplicates(lines).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated window.

    A hash check rules out repeats in most texts; only the rest need their windows sorted.
    """

    def map_windows(func: Callable[[Column, Column], Column]) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
        return F.transform(
            starts,
            lambda start: func(
                F.array_join(F.slice(words, start, REPEAT_WINDOW), " "), start
            ),
        )

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.words.isin(
                F.get(sorted_windows, i - 1).words, F.get(sorted_windows, i + 1).words
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda total, n: total + n)

    hashes = map_windows(lambda window, _: F.xxhash64(window))
    windows = map_windows(
        lambda window, start: F.struct(window.alias("words"), start.alias("start"))
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(let(hashes, _count_duplicates) == 0, 0)
        .otherwise(
            let(let(F.sort_array(windows), find_repeat_starts), count_covered_words)
        )
    )
