"""Document quality filters as a short-circuiting cascade of native Spark SQL expressions.

Each rule is profiled on a sample, and the rules are ordered by rejections per second. The cascade is a single CASE
expression, so later rules are not evaluated once a document is rejected.

Words are runs of characters other than ASCII whitespace, and null text is treated as empty. Rows are evaluated
independently, including duplicates. Added columns overwrite existing columns with the same name.
"""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
)

from millrace.execution import cached
from millrace.llm.tables import bounded_sample, with_struct_fields

SAMPLE_ROWS = 2_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TRIGRAM_PATTERN = r"\G(?=([^ ]++ [^ ]++ [^ ]++))[^ ]++ "
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Timings below this are noise.
_MIN_COST_SECONDS = 1e-3


@dataclass(frozen=True)
class TextMetrics:
    """The input to a rule: the non-null text and its base metrics, which are evaluated only if referenced."""

    value: Column
    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, measured: bool = False, words: Column | None = None) -> Self:
        """Build metric expressions for the `text` column, or reference precomputed metric columns if `measured`."""
        text = coalesce("text", lit(""))
        if measured:
            return cls(text, *map(col, METRIC_COLUMNS))
        words = _words(text) if words is None else words
        metrics = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _let(_lines(text), _count_duplicates),
            _let(words, _count_repeated_words),
        )
        return cls(text, *(metric.cast("bigint") for metric in metrics))


@dataclass(frozen=True)
class QualityRule:
    """A named predicate that is true for texts to reject. Null is treated as false."""

    name: str
    rejects: Callable[[TextMetrics], Column]


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its cost in seconds per document and its rejection rate on the sampled rows that reach it."""

    rule: QualityRule
    cost: float
    selectivity: float


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _non_matching_ratio(text: Column, pattern: str) -> Column:
    return try_divide(length(regexp_replace(text, pattern, "")), length(text))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by any trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent. Each is encoded as a string suffixed with its start position, because
    structs are much slower to sort.
    """

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def matches_previous(index: Column) -> Column:
            return substring_index(sorted_trigrams[index], " ", 3) == substring_index(
                sorted_trigrams[index - 1], " ", 3
            )

        def word_positions(index: Column) -> Column:
            start = substring_index(sorted_trigrams[index], " ", -1).cast("int")
            return sequence(start, start + 2)

        duplicate_indices = F.filter(
            sequence(lit(1), size(sorted_trigrams) - 1), matches_previous
        )
        positions = flatten(
            transform(
                duplicate_indices,
                lambda index: concat(word_positions(index - 1), word_positions(index)),
            )
        )
        return size(array_distinct(positions))

    def count_from_trigrams(trigrams: Column) -> Column:
        indexed_trigrams = transform(
            trigrams, lambda trigram, start: concat(trigram, lit(" "), start)
        )
        return when(
            _count_duplicates(trigrams) > 0,
            _let(sort_array(indexed_trigrams), count_covered_words),
        ).otherwise(0)

    return _let(
        regexp_extract_all(concat_ws(" ", words), lit(_TRIGRAM_PATTERN)),
        count_from_trigrams,
    )


def _has_mostly_duplicate_lines(text: TextMetrics) -> Column:
    def is_mostly_duplicated(lines: Column) -> Column:
        return length(array_join(array_distinct(lines), "")) < 0.5 * length(
            array_join(lines, "")
        )

    return _let(_lines(text.value), is_mostly_duplicated)


BASE_RULES = (
    QualityRule("too_short", lambda text: text.n_words < MIN_WORDS),
    QualityRule(
        "repeated_phrases",
        lambda text: 100 * text.n_repeat_words > MAX_REPEAT_PERCENT * text.n_words,
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule("symbols", lambda text: text.n_symbols > 0.02 * length(text.value)),
    QualityRule(
        "shouting", lambda text: _non_matching_ratio(text.value, r"\P{Lu}+") > 0.4
    ),
    QualityRule(
        "few_letters",
        lambda text: _non_matching_ratio(text.value, r"[\p{L}\p{M}\s]+") > 0.4,
    ),
    QualityRule("repeated_lines", _has_mostly_duplicate_lines),
    QualityRule(
        "odd_word_length",
        lambda text: ~try_divide(text.word_chars, text.n_words).between(2, 15),
    ),
)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the base metrics for the `text` column.

    The added columns are `n_words`; `word_chars`, the number of code points in words; `n_symbols`; `n_dup_lines`, the
    number of non-blank lines that duplicate an earlier line; `n_repeat_words`, the number of words in repeated
    trigrams; and `base_failed`, which is true if any of `BASE_RULES` rejects the text. A text with no words fails.
    """

    def build_metrics_struct(words: Column) -> Column:
        metrics = TextMetrics.of(words=words)
        return struct(*(getattr(metrics, name).alias(name) for name in METRIC_COLUMNS))

    too_short, repetitive = (
        rule.rejects(TextMetrics.of(measured=True)) for rule in BASE_RULES
    )
    return with_struct_fields(
        docs, _let(_words(TextMetrics.of().value), build_metrics_struct)
    ).withColumn("base_failed", too_short | repetitive)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    measured: bool = False,
) -> list[CascadeStep]:
    """Order the rules by rejections per second, profiled on at most `sample_rows` documents.

    Each step considers only the documents that pass the earlier rules, so a rule made redundant by a cheaper one
    moves to the end. On ties, and for empty input, cheaper rules come first. If `measured` is true, the plan targets
    the output of `with_text_metrics`, where the metrics are precomputed.
    """
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    metrics = TextMetrics.of(measured)
    sampled_texts = bounded_sample(
        docs.select("text"), ["text"], sample_rows
    ).repartition(parallelism)
    predicates = [coalesce(rule.rejects(metrics), lit(False)) for rule in rules]
    with cached(
        with_text_metrics(sampled_texts) if measured else sampled_texts
    ) as sample:
        outcome_counts = sample.groupBy(array(*predicates)).count().collect()
        scan_seconds = _time_predicate(sample, length("text") > 0)
        rule_seconds = [
            max(_time_predicate(sample, predicate) - scan_seconds, _MIN_COST_SECONDS)
            for predicate in predicates
        ]
    sample_size = max(1, sum(count for _, count in outcome_counts))
    return order_rules(
        rules, [total / sample_size for total in rule_seconds], outcome_counts
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcome_counts: Sequence[tuple[Sequence[bool], int]],
) -> list[CascadeStep]:
    """Order rules greedily, given their costs and the document count for each combination of rule outcomes."""
    steps, remaining = [], list(range(len(rules)))
    while remaining:
        num_docs = max(1, sum(count for _, count in outcome_counts))
        rejection_rates = {
            i: sum(count for rejected, count in outcome_counts if rejected[i])
            / num_docs
            for i in remaining
        }
        *_, best = min((-rejection_rates[i] / costs[i], costs[i], i) for i in remaining)
        steps.append(CascadeStep(rules[best], costs[best], rejection_rates[best]))
        remaining.remove(best)
        outcome_counts = [
            (rejected, count)
            for rejected, count in outcome_counts
            if not rejected[best]
        ]
    return steps


def _time_predicate(sample: DataFrame, predicate: Column) -> float:
    """Time a predicate on the sample. Return the faster of two runs, because the first includes compilation."""
    durations = []
    for _ in range(2):
        start_time = time.perf_counter()
        sample.select(predicate).write.format("noop").mode("append").save()
        durations.append(time.perf_counter() - start_time)
    return min(durations)


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], measured: bool = False
) -> DataFrame:
    """Add `rejected_by`, the name of the first rule that rejects `text` (null if none does), and the `kept` flag.

    Set `measured` if the rows come from `with_text_metrics`. `kept` is independent of step order, but `rejected_by`
    depends on it when several rules would reject a text.
    """
    metrics = TextMetrics.of(measured)
    rejected_by = when(lit(False), "")
    for step in steps:
        rejected_by = rejected_by.when(step.rule.rejects(metrics), step.rule.name)
    return with_struct_fields(
        docs, struct(rejected_by.alias("rejected_by"))
    ).withColumn("kept", col("rejected_by").isNull())


def filter_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    steps = plan_cascade(docs, rules, sample_rows)
    return (
        apply_cascade(docs.select("text", struct("*").alias("row")), steps)
        .filter("kept")
        .select("row.*")
    )
