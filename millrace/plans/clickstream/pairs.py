"""Click totals per referrer and page, and next-month totals for one month's top pairs."""

from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    percentile_approx,
    xxhash64,
)

from millrace.execution import materialize
from millrace.functions.columns import all_of
from millrace.operators.joins import broadcast_if_small
from millrace.operators.ordering import top_rows
from millrace.sources.lines import count_line, write_key_counts, write_lines
from millrace.sources.tables import read_table
from millrace.workspace import get_job_folder

PAIR = ("referrer", "page_title")
FIRST_MONTH, SECOND_MONTH = "2023-11", "2023-12"
TOP_PAIRS = 10_000

Task = Literal["totals", "broadcast_join", "shuffle_join"]

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.7%.
_SKETCH_BITS = 14


def filter_valid_clicks(clicks: DataFrame) -> DataFrame:
    """Keep rows with a non-null count whose three string fields are non-empty and free of whitespace delimiters."""
    string_cols = [col(name) for name in (*PAIR, "link_type")]
    field_checks = [
        (column != "") & all_of(~column.contains(delimiter) for delimiter in " \t\n\r")
        for column in string_cols
    ]
    return clicks.filter(col("click_count").isNotNull() & all_of(field_checks))


def pair_totals(clicks: DataFrame, *by: str) -> DataFrame:
    """Sum the clicks of each directed pair over all link types."""
    return clicks.groupBy(*by, *PAIR).agg(F.sum("click_count").alias("total_clicks"))


def carry_over(clicks: DataFrame, target_pairs: DataFrame, output: str) -> DataFrame:
    """Sum the clicks of `target_pairs` and write the totals to `carry_over` as text lines sorted by key.

    Aggregating first avoids key skew in a shuffle join. When `target_pairs` is broadcast, Spark pushes the join
    below the aggregation and filters out other pairs at the scan.
    """
    totals = materialize(
        pair_totals(clicks).join(target_pairs.select(*PAIR), list(PAIR), "left_semi")
    )
    write_lines(
        totals.orderBy(*PAIR), count_line(PAIR, "total_clicks"), f"{output}/carry_over"
    )
    return totals


def clickstream_pair_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum clicks per month and pair, and write them as key-sorted text files partitioned by month."""
    output = output or get_job_folder(spark, "clickstream_pair_totals", data_dir)
    totals = materialize(
        pair_totals(
            filter_valid_clicks(read_table(spark, data_dir, "clickstream")),
            "dump_month",
        )
    )
    write_key_counts(
        totals, PAIR, "total_clicks", f"{output}/pair_totals", folders=["dump_month"]
    )
    return totals


def clickstream_top_pairs(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: str = FIRST_MONTH,
    top: int = TOP_PAIRS,
) -> DataFrame:
    """Find a month's most clicked pairs and write them in rank order to `top_pairs`."""
    output = output or get_job_folder(spark, "clickstream_top_pairs", data_dir)
    totals = pair_totals(_read_month_clicks(spark, data_dir, month))
    top_pairs = materialize(top_rows(totals, [desc("total_clicks"), *PAIR], top))
    write_lines(top_pairs, count_line(PAIR, "total_clicks"), f"{output}/top_pairs")
    return top_pairs


def clickstream_carry_over(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    task: Task = "broadcast_join",
    first_month: str = FIRST_MONTH,
    second_month: str = SECOND_MONTH,
    top: int = TOP_PAIRS,
) -> DataFrame:
    """Report how often the first month's top pairs were clicked in the second month.

    Both join tasks return the same rows: 'broadcast_join' broadcasts the top pairs if there are few enough,
    and 'shuffle_join' uses a sort-merge join. The 'totals' task only sums clicks per month and pair.
    """
    if task not in get_args(Task):
        raise ValueError(
            f"Unknown task {task!r}; choose one of {', '.join(get_args(Task))}."
        )
    output = output or get_job_folder(spark, "clickstream_carry_over", data_dir)
    if task == "totals":
        return clickstream_pair_totals(spark, data_dir, output)
    top_pairs = clickstream_top_pairs(spark, data_dir, output, first_month, top)
    top_pairs = (
        broadcast_if_small(top_pairs, top)
        if task == "broadcast_join"
        else top_pairs.hint("merge")
    )
    return carry_over(
        _read_month_clicks(spark, data_dir, second_month), top_pairs, output
    )


def clickstream_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each month and link type in one pass, using sketches for distinct counts and quantiles."""

    def approx_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    quantiles = percentile_approx("click_count", [0.5, 0.99], 10_000)
    return (
        filter_valid_clicks(read_table(spark, data_dir, "clickstream"))
        .groupBy("dump_month", "link_type")
        .agg(
            count("*").alias("row_count"),
            F.sum("click_count").alias("total_clicks"),
            approx_distinct_count("referrer").alias("referrers"),
            approx_distinct_count("page_title").alias("page_titles"),
            approx_distinct_count(*PAIR).alias("pairs"),
            quantiles[0].alias("median_clicks"),
            quantiles[1].alias("p99_clicks"),
        )
    )


def _read_month_clicks(spark: SparkSession, data_dir: str, month: str) -> DataFrame:
    return filter_valid_clicks(
        read_table(spark, data_dir, "clickstream").filter(col("dump_month") == month)
    )
