from collections import Counter
from random import Random

from pyspark.sql.functions import aggregate, isnull, lit, raise_error, sequence, sha2

from millrace.llm import sql
from millrace.llm.quality import (
    RULES,
    QualityRule,
    CascadeStep,
    apply_cascade,
    filter_quality,
    with_text_metrics,
    order_rules,
    plan_cascade,
)
from millrace.llm.queries import document_quality
from millrace.sources.tables import read_table
from tests.llm.corpus import documents, random_words, random_text, with_clashing_columns
from tests.support import assert_matches_sql, assert_same_rows, physical_plan

# Synthetic low-quality texts, one per rule.
LOW_QUALITY_TEXTS = {
    "too_short": random_text(49, 1),
    "repeated_phrases": f"{random_text(26, 2)} {random_text(49, 3)} {random_text(26, 2)}",
    "symbols": " | ".join(random_words(60, 4)),
    "shouting": random_text(60, 5).upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "repeated_lines": "".join(
        f"{word}\nthe_same_long_line_again\n" for word in random_words(60, 6)
    ),
    "odd_word_length": " ".join(word * 3 for word in random_words(60, 7)),
}


def test_text_metrics_handle_edge_cases(spark):
    texts = [
        None,
        "",
        " \n\n \n",
        "a a a",
        "a a a a",
        "x y z q X y z\nx y z",
        "é😀 #<\x0b|",
        "a\n a\na\r\na\n\n",
    ]
    metrics_df = with_text_metrics(
        with_clashing_columns(documents(spark, enumerate(texts)), "n_words")
    )
    expected = [(0, 0, 0, 0, 0)] * 3 + [
        (3, 3, 0, 0, 0),
        (4, 4, 0, 0, 4),
        (10, 10, 0, 0, 6),
        (2, 6, 3, 0, 0),
    ]
    expected.append((4, 4, 0, 1, 4))
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_same_rows(
        metrics_df.where("base_failed").select(*columns),
        [(n, *row) for n, row in enumerate(expected)],
    )


def test_each_rule_rejects_its_low_quality_text(spark):
    steps = [CascadeStep(rule, 1.0, 0.0) for rule in RULES]
    result_df = apply_cascade(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), random_text(50, 9)])),
        steps,
    ).orderBy("doc_id")
    assert [row.rejected_by for row in result_df.collect()] == [
        *LOW_QUALITY_TEXTS,
        None,
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, isnull) for name in ("slow", "cheap", "echo", "rare")]
    outcomes = [
        ([True, True, True, False], 40),
        ([True, False, False, False], 30),
        ([False, False, False, True], 30),
    ]
    steps = order_rules(rules, [50.0, 1.0, 2.0, 10.0], outcomes)
    assert [(step.rule.name, step.selectivity) for step in steps] == [
        ("cheap", 0.4),
        ("rare", 0.5),
        ("slow", 1.0),
        ("echo", 0.0),
    ]


def test_measured_cost_orders_slow_rule_last(spark):
    def slow_predicate(text):
        return (
            aggregate(
                sequence(lit(1), lit(10_000)), text.value, lambda acc, _: sha2(acc, 512)
            )
            != ""
        )

    docs_df = documents(
        spark, [(doc_id, random_text(5, doc_id)) for doc_id in range(100)]
    )
    steps = plan_cascade(
        docs_df,
        [
            QualityRule("slow", slow_predicate),
            QualityRule("quick", lambda text: text.value < "t"),
        ],
    )
    assert [step.rule.name for step in steps] == ["quick", "slow"]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = QualityRule(
        "explodes", lambda text: raise_error(text.value).cast("boolean")
    )
    steps = [CascadeStep(RULES[0], 1.0, 1.0), CascadeStep(raising_rule, 1.0, 0.0)]
    assert (
        apply_cascade(documents(spark, [(1, "short")]).repartition(1), steps)
        .first()
        .rejected_by
        == "too_short"
    )


def test_filter_preserves_passing_rows_and_columns(spark):
    valid_rows = [
        (1, random_text(50, 1)),
        (1, random_text(50, 1)),
        (None, random_text(60, 2)),
        (2, random_text(300_000, 3)),
    ]
    base_df = documents(
        spark,
        [
            *valid_rows,
            (3, None),
            (4, ""),
            (5, "la " * 300_000),
            *enumerate(LOW_QUALITY_TEXTS.values(), 6),
        ],
    )
    docs_df = with_clashing_columns(base_df, "kept", "rejected_by", "row")
    assert_same_rows(
        filter_quality(docs_df), docs_df.where("doc_id < 3 OR doc_id IS NULL").collect()
    )
    assert filter_quality(docs_df.limit(0)).count() == 0


def test_job_matches_sql_and_labels_without_python_udfs(spark, medium_dir):
    result_df = document_quality(spark, medium_dir)
    assert_matches_sql(result_df, medium_dir, sql.DOCUMENT_QUALITY)
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    labelled_pdf = (
        result_df.where("NOT base_failed")
        .join(read_table(spark, medium_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (labelled_pdf.kept == (labelled_pdf.quality == 1)).mean() > 0.99


def test_text_metrics_match_python_reference(spark):
    def reference_metrics(text):
        words = text.encode().split()
        lines = [line for line in text.split("\n") if line.encode().split()]
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {
            i + offset
            for i, trigram in enumerate(trigrams)
            if Counter(trigrams)[trigram] > 1
            for offset in range(3)
        }
        n_symbols = sum(map(text.count, "#*$%&|<>"))
        counts = (
            len(words),
            len(b"".join(words).decode()),
            n_symbols,
            len(lines) - len(set(lines)),
        )
        return *counts, len(repeated), len(words) < 50 or 2 * len(repeated) > len(words)

    rng, alphabet = Random(6), [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "\N{NO-BREAK SPACE}",
    ]
    texts = [
        "".join(rng.choices(alphabet, k=rng.choice([0, 3, 60, 400])))
        for _ in range(150)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics_df = with_text_metrics(documents(spark, enumerate(texts))).select(
        "doc_id", *columns
    )
    assert_same_rows(
        metrics_df,
        [(doc_id, *reference_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_rule_order_breaks_ties_by_cost_then_input_order():
    outcomes = [
        ([True, False, False], 2),
        ([False, True, False], 1),
        ([False, False, True], 1),
    ]
    assert [
        step.rule for step in order_rules(RULES[:3], [2.0, 1.0, 1.0], outcomes)
    ] == [RULES[1], RULES[2], RULES[0]]
