"""Command-line interface: `python -m millrace JOB ...`. Each job's arguments come from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.archives import jobs as archives
from millrace.plans.books import orders, segments, titles
from millrace.plans.clickstream import dumps, pairs
from millrace.plans.digits import networks, scans, similarity, trees
from millrace.plans.films import jobs as films
from millrace.plans.games import jobs as games
from millrace.plans.listings import models, prices
from millrace.plans.names import jobs as names
from millrace.plans.passengers import classifiers, comparison, features, survival
from millrace.plans.profiles import age_model, age_scoring, assembly, lemmas, posts
from millrace.plans.questions import classifiers as languages
from millrace.plans.questions import dataset
from millrace.plans.ratings import files, recommendations, reports
from millrace.plans.recipes import jobs as recipes
from millrace.plans.stores import forecasts, history
from millrace.plans.telemetry import groupings, motion, pings, places
from millrace.plans.texts import pages, term_weights, word_pairs
from millrace.plans.vectors import comparisons, embeddings, groups
from millrace.session import build_session
from millrace.streaming import (
    accelerations,
    click_totals,
    latest_profiles,
    promotion_model,
)

JOBS: Sequence[Callable[..., DataFrame]] = (
    archives.extract_archives,
    archives.unreadable_archives,
    orders.book_orders_clean,
    orders.book_entity_summary,
    orders.best_selling_book_lines,
    orders.book_calendar_totals,
    orders.book_order_correlations,
    segments.book_order_pca,
    segments.book_order_segments,
    segments.book_segment_elbow,
    segments.book_segment_silhouettes,
    segments.book_order_density_clusters,
    segments.book_order_birch_summaries,
    titles.book_title_segment_model,
    titles.book_new_title_scoring,
    titles.score_book_titles,
    dumps.load_click_tables,
    dumps.join_mixed_folder,
    pairs.clickstream_pair_totals,
    pairs.clickstream_top_pairs,
    pairs.clickstream_carry_over,
    pairs.clickstream_summary_approx,
    scans.normalise_photo_folder,
    scans.digit_convolution,
    scans.neighbour_search_approx,
    scans.neighbour_graph_approx,
    similarity.digit_spectral_embedding,
    similarity.photo_example_matches,
    trees.digit_decision_tree,
    networks.digit_dense_classifiers,
    networks.digit_photo_recognition,
    networks.digit_training_curve,
    networks.score_digit_grids,
    films.film_card_extract,
    films.extract_film_folder,
    films.film_year_stats,
    films.film_top_directors,
    games.load_game_sales,
    games.append_game_sales,
    games.platform_dimension,
    games.eu_sales_mart,
    games.best_seller_per_year,
    prices.listing_category_prices,
    prices.listing_leaders,
    prices.brand_price_tiers,
    prices.listing_features,
    prices.listing_price_density,
    models.listing_price_forest,
    models.listing_price_model_comparison,
    models.listing_price_boosting_search,
    names.total_name_files,
    names.top_name_trends,
    names.follow_namesakes,
    names.name_period_leaders,
    names.name_diversity,
    names.name_letter_distribution,
    features.passenger_column_profile,
    features.passenger_features,
    classifiers.passenger_best_splits,
    classifiers.passenger_decision_tree,
    classifiers.passenger_tree_validation,
    classifiers.passenger_knn_vote,
    classifiers.passenger_linear_svm,
    classifiers.logistic_descent_trace,
    survival.passenger_survival_model,
    survival.passenger_feature_importance,
    comparison.passenger_model_comparison,
    assembly.post_bundle_unpack,
    assembly.profile_assembly,
    assembly.profile_field_extract,
    age_model.profile_age_band_model,
    age_model.profile_band_top_terms,
    age_scoring.compare_profile_features,
    age_scoring.profile_unknown_age_scoring,
    age_scoring.score_profile_ages,
    lemmas.weigh_profile_lemmas,
    posts.profile_posts_per_day,
    dataset.build_question_dataset,
    languages.classify_questions,
    languages.question_language_logistic_search,
    files.ratings_join_load,
    files.load_rating_folder,
    reports.rater_bias,
    reports.movie_consensus,
    reports.cold_start_picks,
    reports.rating_activity_summary,
    reports.rating_count_histograms,
    reports.rating_leaderboards,
    recommendations.rating_model_search,
    recommendations.movie_recommendations,
    recommendations.newcomer_recommendations,
    recipes.saved_feature_recipes,
    recipes.encode_with_recipe,
    history.store_coverage_check,
    history.store_calendar_gaps,
    history.store_promo_effect,
    history.store_turnover_box_stats,
    history.store_lag_features,
    history.store_month_lags,
    history.store_lag_gap_fill,
    history.store_naive_backtest,
    forecasts.store_sales_forecast,
    forecasts.store_walk_forward,
    forecasts.store_leafwise_boosting,
    forecasts.store_lag_backtest,
    pings.ingest_ping_bundles,
    motion.vehicle_tracks,
    motion.vehicle_acceleration,
    motion.fleet_acceleration_stats,
    motion.speed_histogram,
    motion.operator_speed_box_stats,
    motion.vehicle_sample_speeds,
    places.stop_density_clusters,
    places.stop_neighbour_distances,
    places.position_gaussian_mixture,
    places.position_mean_shift,
    groupings.stop_linkage_dendrogram,
    groupings.stop_linkage_clusters,
    groupings.position_minibatch_centres,
    word_pairs.sentence_file_prepare,
    word_pairs.word_pairs_forward,
    word_pairs.word_pairs_symmetric,
    word_pairs.word_pair_report,
    term_weights.document_top_terms,
    term_weights.class_top_terms,
    term_weights.bigram_weights,
    pages.count_page_lemmas,
    pages.profile_link_handles,
    embeddings.vector_row_features,
    embeddings.neighbour_graph,
    groups.group_vector_table,
    groups.match_vector_tables,
    comparisons.tune_density_clustering,
    comparisons.compare_clustering_methods,
    click_totals.update_click_totals,
    latest_profiles.update_latest_profiles,
    accelerations.update_accelerations,
    promotion_model.update_promotion_model,
)


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Required parameters are positional; the rest become options."""
    parser = argparse.ArgumentParser(
        prog="millrace", description="Run one job and show or save its result."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    parser.add_argument(
        "--result",
        help="save the result as Parquet in this new folder instead of showing it",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            arg_options = _argparse_options(parameter.annotation)
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **arg_options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                help_text = "default: %(default)s" if parameter.default else None
                subparser.add_argument(
                    flag, default=parameter.default, help=help_text, **arg_options
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    result_path = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(master), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def _argparse_options(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _argparse_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Mapping:
        return {"type": json.loads, "metavar": "JSON"}
    if origin is Sequence:
        return {"type": type_args[0], "nargs": "+"}
    return {"action": "store_true"} if annotation is bool else {"type": annotation}
