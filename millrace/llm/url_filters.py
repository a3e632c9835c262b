"""URL filtering with allow/block rules, falling back to gradient-boosted trees when no rule matches.

The model uses lexical features (see `url_features`) and the block rate of labelled URLs with the same suffixes.
Rule and suffix statistics tables can be any size. When they are small, URLs are classified without a shuffle.
"""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    get,
    left,
    length,
    lit,
    max_by,
    nvl2,
    split,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from millrace.execution import settle
from millrace.functions.sampling import SEED, assign_fold
from millrace.llm.tables import bounded_sample, temp_column_name
from millrace.llm.url_features import lexical_features, suffixes, parse_url_parts
from millrace.ml.features import class_label, assemble_features
from millrace.operators.joins import join_lookup, join_summary

RULES_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

MAX_TRAINING_URLS = 50_000

# Up to this many rules are inlined in the query plan as a literal set; larger rule sets use a join.
MAX_INLINE_RULES = 2_000

# Pseudo-count used to smooth each suffix's block rate towards the global rate.
PRIOR_WEIGHT = 10

_NUM_FOLDS = 5

# Fixed for reproducibility, since MLlib's feature binning depends on how the input is partitioned.
_TRAINING_TASKS = 4


@dataclass(frozen=True)
class SuffixStatistics:
    """Per-fold counts of labelled and blocked URLs for each `suffix`."""

    table: DataFrame
    size: int
    urls: int
    block_rate: float

    @classmethod
    def count(cls, examples: DataFrame) -> "SuffixStatistics":
        """Compute the statistics over all rows, which must have the URL parts, `fold` and `blocked`."""
        url_count, block_rate = examples.agg(
            F.count("*"), avg(col("blocked").cast("int"))
        ).first()
        fold_filters = [col("fold") == fold for fold in range(_NUM_FOLDS)]
        suffix_df = examples.select(
            "fold", "blocked", explode(array(*suffixes().values())).alias("suffix")
        )
        counts_df = settle(
            suffix_df.groupBy("suffix").agg(
                array(*map(count_if, fold_filters)).alias("seen"),
                array(
                    *(count_if(in_fold & col("blocked")) for in_fold in fold_filters)
                ).alias("refused"),
            )
        )
        return cls(counts_df, counts_df.count(), url_count, block_rate or 0.0)

    def with_features(self, df: DataFrame, fold: Column) -> DataFrame:
        """Add the `features` vector. Counts from the row's own `fold` are excluded to prevent target leakage."""
        stat_cols = []
        for kind, suffix in suffixes().items():
            total, blocked = (
                _out_of_fold_count(name, fold) for name in ("seen", "refused")
            )
            suffix_stats = {
                f"{kind}_share": total
                / max(self.urls, 1)
                * nvl2(fold, lit(_NUM_FOLDS / (_NUM_FOLDS - 1)), lit(1.0)),
                f"{kind}_block_rate": (blocked + PRIOR_WEIGHT * self.block_rate)
                / (total + PRIOR_WEIGHT),
            }
            df = join_lookup(
                df.withColumn("suffix", suffix),
                self.table,
                ["suffix"],
                self.size,
                "left",
            )
            df = df.withColumns(suffix_stats).drop(*self.table.columns)
            stat_cols = [*stat_cols, *suffix_stats]
        return df.select(
            "*", assemble_features([*lexical_features().values(), *stat_cols])
        ).drop(*stat_cols)


@dataclass(frozen=True)
class UrlModel:
    """A gradient-boosted tree classifier and its suffix statistics. `trees` is None if no URLs were labelled."""

    statistics: SuffixStatistics
    trees: GBTClassificationModel | None

    def with_scores(self, df: DataFrame) -> DataFrame:
        """Add `block_score`, the probability that a URL should be blocked, to rows with `url` and its parts."""
        if self.trees is None:
            return df.withColumn("block_score", lit(0.0))
        scored_df = self.trees.transform(
            self.statistics.with_features(df, lit(None).cast("int"))
        )
        return scored_df.select(
            *df.columns, vector_to_array("probability")[1].alias("block_score")
        )


def fit_url_model(
    df: DataFrame,
    max_urls: int = MAX_TRAINING_URLS,
    trees: int = 12,
    depth: int = 4,
    step_size: float = 0.3,
) -> UrlModel:
    """Train a model on `url` and `blocked`. Rows with a null in either are dropped; duplicates are kept.

    Suffix statistics use all rows. The trees are fitted on at most `max_urls` rows, sampled by URL hash.
    """
    valid_df = df.select("url", col("blocked").cast("boolean")).dropna()
    examples = settle(valid_df).withColumns(
        parse_url_parts(col("url")) | {"fold": assign_fold("url", folds=_NUM_FOLDS)}
    )
    statistics = SuffixStatistics.count(examples)
    sample_df = bounded_sample(examples, ["url"], max_urls).repartition(_TRAINING_TASKS)
    train_df = settle(
        statistics.with_features(sample_df, col("fold")).select(
            "features", class_label("blocked", 2)
        )
    )
    gbt = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=step_size,
        minInstancesPerNode=3,
        seed=SEED,
    )
    return UrlModel(statistics, None if train_df.isEmpty() else gbt.fit(train_df))


def classify_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add or overwrite `host`, `path`, `rule`, `block_score` and `verdict` on rows with a `url`.

    The best matching rule determines the verdict (see `with_matching_rule`). If none matches, the URL is blocked
    when its score is at least `threshold`. A null URL, or one without `://`, has an empty host and path, matches no
    rule and is scored as is. URLs are never truncated, and duplicate rows get the same verdict.
    """
    parsed_df = pages.select(struct("*").alias("row"), "url").withColumns(
        parse_url_parts(col("url"))
    )
    scored_df = model.with_scores(with_matching_rule(parsed_df, rules))
    verdict = coalesce(
        "rule_verdict", when(col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    )
    temp_col = temp_column_name(pages, "judged")
    output_cols = ["host", "path", "rule", "verdict", "block_score"]
    nested_df = scored_df.withColumn("verdict", verdict).select(
        "row.*", struct(*output_cols).alias(temp_col)
    )
    return nested_df.withColumns(
        {field: col(temp_col)[field] for field in output_cols}
    ).drop(temp_col)


def filter_urls(
    pages: DataFrame, rules: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that `classify_urls` allows, with their columns unchanged."""
    classified_df = classify_urls(
        pages.select("url", struct("*").alias("page")), rules, model, threshold
    )
    return classified_df.filter(col("verdict") == ALLOW).select("page.*")


def with_matching_rule(
    df: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Add the best matching `rule` (host and path concatenated) and its `rule_verdict`, or nulls if none matches.

    `rules` follows `RULES_SCHEMA`. A rule matches its host and all subdomains when its path is a prefix of the URL's
    path; a null path matches any path. The longest rule takes precedence, with ties broken by the longer host. A rule
    listed with both verdicts blocks. Rules with no host, an unknown verdict, or a path that does not begin with a
    slash are ignored.
    """
    rules_df = settle(_deduplicate_rules(rules))
    rule_count = rules_df.count()
    # Build candidate keys by truncating each URL to every (host labels, path length) pair, few even for many rules.
    lengths = (
        rules_df.select(F.size(split("host", r"\.")), length("path"))
        .distinct()
        .collect()
    )
    keys = [
        concat(substring_index("host", ".", -labels), left("path", lit(chars)))
        for labels, chars in lengths
    ]
    candidates = array(*keys).cast("array<string>")
    if rule_count <= max_inline_rules:
        verdicts = dict(rules_df.select("rule", "rule_verdict").collect())
        matches = transform(
            F.filter(candidates, lambda rule: rule.isin(*verdicts)), _rule_precedence
        )
        is_blocked = col("rule").isin(
            [rule for rule, verdict in verdicts.items() if verdict == BLOCK]
        )
        matched_df = df.withColumn("rule", array_max(matches)["rule"])
        return matched_df.withColumn(
            "rule_verdict", when(is_blocked, BLOCK).when(col("rule").isNotNull(), ALLOW)
        )
    candidates_df = (
        df.select("host", "path").distinct().withColumn("rule", explode(candidates))
    )
    grouped = join_lookup(
        candidates_df, rules_df.select("rule", "rule_verdict"), ["rule"], rule_count
    ).groupBy("host", "path")
    best_match = max_by(
        struct("rule", "rule_verdict"), _rule_precedence(col("rule"))
    ).alias("best")
    return join_summary(
        df,
        grouped.agg(best_match).select("host", "path", "best.*"),
        ["host", "path"],
        "left",
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    raw_df = rules.select(
        col("host").alias("given"), coalesce("path", lit("")).alias("path"), "verdict"
    )
    parsed_df = raw_df.withColumn(
        "host", parse_url_parts(concat(lit("://"), "given"))["host"]
    )
    valid_df = parsed_df.filter(
        "host != '' AND length(host) = length(given) AND (path = '' OR startswith(path, '/'))"
    )
    verdict = (
        when(bool_or(col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("rule_verdict")
    )
    deduplicated_df = (
        valid_df.filter(col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(verdict)
    )
    return deduplicated_df.withColumn("rule", concat("host", "path"))


def _rule_precedence(rule: Column) -> Column:
    host_length = length(substring_index(rule, "/", 1))
    return struct(
        length(rule).alias("length"),
        host_length.alias("host_length"),
        rule.alias("rule"),
    )


def _out_of_fold_count(counts_col: str, fold: Column) -> Column:
    total = aggregate(counts_col, lit(0).cast("bigint"), lambda acc, count: acc + count)
    return zeroifnull(total) - zeroifnull(get(counts_col, fold))
