"""Test approximate queries against exact results and ML models against held-out data."""

from datetime import date
from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.learning.forecast import forecast_units
from tallyhouse.learning.lifecycles import SHARE_COLUMNS, cluster_lifecycles
from tallyhouse.learning.page_detection import detect_sales_pages
from tallyhouse.learning.title_matching import match_titles
from tallyhouse.queries import estimates
from tallyhouse.queries.analytics_sql import SALES_GROWTH
from tallyhouse.queries.extraction_sql import FILTER_REPORT_PAGES
from tallyhouse.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.builders import HEADER_ROW, HEADING, make_df, silver_row, tuples
from tests.comparison import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def ordinary(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module", params=["large", "dirty", "empty"])
def any_tables(request, data_root, tmp_path_factory) -> str:
    if request.param == "large":
        return str(data_root / "sf0.1")
    tables = generate_edge_case_tables(seed=5) if request.param == "dirty" else {}
    return write_tables(tmp_path_factory.mktemp("tables"), tables)


def test_approx_distinct_titles_are_within_five_percent(spark, any_tables):
    sql = """
        SELECT ['both', 'platform', '', 'total'][grouping(platform_name, fiscal_year) + 1],
            platform_name, fiscal_year, count(*), count(DISTINCT game_title)
        FROM silver_sellers GROUP BY ROLLUP (platform_name, fiscal_year)
    """
    exact_counts = {row[:4]: row[4] for row in run_sql(sql, any_tables).fetchall()}
    rows = estimates.approx_distinct_titles(spark, any_tables).collect()
    assert_same_rows([row[:4] for row in rows], exact_counts)
    for row in rows:
        assert row.approx_titles == pytest.approx(exact_counts[row[:4]], rel=0.05)


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, any_tables
):
    sql = "SELECT platform_name, list(global_sales) FROM silver_sellers GROUP BY ALL"
    sales = {
        platform: np.array(units)
        for platform, units in run_sql(sql, any_tables).fetchall()
    }
    rows = estimates.approx_sales_quantiles(spark, any_tables).collect()
    assert len(rows) == 6 * len(sales)
    for platform, pct, row_count, value in rows:
        units = sales[platform]
        assert row_count == len(units) and value in units
        assert (units < value).mean() <= (pct + 1) / 100
        assert (units <= value).mean() >= (pct - 1) / 100


def test_approx_frequent_titles_include_heavy_hitters_and_exclude_rare_titles(
    spark, any_tables
):
    sql = "SELECT game_title, count(*) FROM bronze_sellers WHERE game_title NOTNULL GROUP BY ALL"
    exact_counts = dict(run_sql(sql, any_tables).fetchall())
    total = sum(exact_counts.values())
    rows = estimates.approx_frequent_titles(spark, any_tables).collect()
    assert {title for title, n in exact_counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for title, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[title] >= 0.001 * total
        assert abs(estimate - exact_counts[title]) <= 0.001 * total


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, any_tables):
    keys_sql = "SELECT game_title, source, as_of, count(*) FROM {} GROUP BY ALL"
    stored_keys = {
        row[:3]
        for row in run_sql(keys_sql.format("bronze_sellers"), any_tables).fetchall()
    }
    incoming_key_counts = run_sql(
        keys_sql.format("extract_batches"), any_tables
    ).fetchall()
    rows = estimates.approx_stored_key_filter(spark, any_tables).collect()
    assert_same_rows([row[:4] for row in rows], incoming_key_counts)
    assert all(row.maybe_stored for row in rows if row[:3] in stored_keys)
    false_positive_flags = [
        row.maybe_stored for row in rows if row[:3] not in stored_keys
    ]
    assert sum(false_positive_flags) <= 0.005 * len(false_positive_flags) + 1


def test_forecast_covers_all_eligible_rows_and_beats_naive_baseline(spark, ordinary):
    expected_sql = f"""
        SELECT game_title, platform_name, quarter_start, round(units / quarter_ratio)::BIGINT, units
        FROM ({SALES_GROWTH}) WHERE quarter_ratio > 0 AND quarter_start >= '2023-01-01'
    """
    rows = estimates.forecast_next_quarter(spark, ordinary).collect()
    assert_same_rows(
        [row[:5] for row in rows], run_sql(expected_sql, ordinary).fetchall()
    )
    previous, actual, predicted = np.log([row[3:] for row in rows]).T
    assert np.abs(predicted - actual).mean() < 0.6 * np.abs(previous - actual).mean()


def test_forecast_has_no_leakage_from_target_or_later_quarters(spark, ordinary):
    silver_df = read_table(spark, ordinary, "silver_sellers")
    tripled_df = silver_df.withColumns(
        {
            name: F.expr(f"if(snapshot_date >= DATE '2024-01-01', 3, 1) * {name}")
            for name in schemas.MEASURE_COLUMNS
        }
    )

    def collect_early_forecasts(df):
        forecasts_df = forecast_units(df, date(2023, 1, 1)).predictions.drop(
            "actual_units"
        )
        return forecasts_df.where("quarter_start <= DATE '2024-01-01'").collect()

    assert_same_rows(
        collect_early_forecasts(tripled_df), collect_early_forecasts(silver_df)
    )


@pytest.mark.parametrize("first_month", [7, 10], ids=["one case to learn from", "none"])
def test_forecast_is_flat_for_constant_sales_with_minimal_history(spark, first_month):
    dates = [date(2022, first_month, 1), date(2022, 10, 1), date(2023, 1, 1)]
    silver_df = make_df(spark, [silver_row(day=day) for day in dates], schemas.SILVER)
    result = forecast_units(silver_df, date(2023, 1, 1))
    assert tuples(result.predictions, "predicted_units") == [(30_000,)]
    assert result.metrics == {"forecast_error": 0, "repeat_error": 0}


def test_lifecycle_clusters_are_compact_and_ordered_by_first_quarter_share(
    spark, ordinary
):
    clusters_pdf = estimates.lifecycle_clusters(spark, ordinary).toPandas()
    shares = clusters_pdf[list(SHARE_COLUMNS)].to_numpy()
    labels = clusters_pdf.cluster_no.to_numpy() - 1
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    assert ((shares - centroids[labels]) ** 2).sum() < 0.4 * len(shares) * shares.var(
        axis=0
    ).sum()
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)


def test_clustering_requires_sales_in_each_of_first_four_quarters(spark):
    units_by_title = {
        "Whole": [4, 3, 2, 1, 9],
        "Twin": [8, 6, 4, 2],
        "Gap": [4, None, 2, 1, 1],
        "Late": [0, 4, 3, 2, 1],
    }
    rows = [
        silver_row(title, date(2020 + age // 4, age % 4 * 3 + 1, 9), global_sales=units)
        for title, series in units_by_title.items()
        for age, units in enumerate(series)
        if units is not None
    ]
    clustered_df = cluster_lifecycles(make_df(spark, rows, schemas.SILVER))
    assert tuples(clustered_df) == [
        (t, "Zyra", 0.4, 0.3, 0.2, 0.1, 1) for t in ("Twin", "Whole")
    ]
    assert (
        cluster_lifecycles(make_df(spark, [], schemas.SILVER)).dtypes
        == clustered_df.dtypes
    )


def test_title_matching_is_accurate_on_held_out_labels(spark, ordinary):
    rows = estimates.title_match_model(spark, ordinary).collect()
    sql = "SELECT review_id, same_game, review_id % 5 = 0 FROM title_reviews"
    assert_same_rows([row[:3] for row in rows], run_sql(sql, ordinary).fetchall())
    assert all(row.predicted_same == (row.match_score >= 0.5) for row in rows)
    labeled_test_rows = [
        row for row in rows if row.held_out and row.same_game is not None
    ]
    assert (
        np.mean([row.predicted_same == row.same_game for row in labeled_test_rows])
        > 0.9
    )


def test_match_scores_are_symmetric_and_independent_of_held_out_labels(
    spark, data_root
):
    is_held_out = F.expr("review_id % 5 = 0")
    reviews_df = read_table(spark, str(data_root / "sf0.001"), "title_reviews")
    perturbed_df = reviews_df.withColumns(
        {
            "title_a": F.col("title_b"),
            "title_b": F.col("title_a"),
            "same_game": F.col("same_game") != is_held_out,
        }
    )
    baseline, perturbed = (
        match_titles(df, is_held_out) for df in (reviews_df, perturbed_df)
    )
    assert_same_rows(
        *(r.predictions["review_id", "score"].collect() for r in (baseline, perturbed))
    )
    assert baseline.metrics["accuracy"] + perturbed.metrics[
        "accuracy"
    ] == pytest.approx(1)


@pytest.mark.parametrize("verdict", [True, False, None])
def test_title_matching_handles_single_class_or_unlabeled_data(spark, verdict):
    reviews_df = make_df(
        spark, [(1, "", "", verdict), (2, "A", "*", verdict)], schemas.TITLE_REVIEWS
    )
    predictions_df = match_titles(reviews_df, F.lit(False)).predictions
    assert tuples(predictions_df, "predicted") == [(verdict is not False,)] * 2


def test_sales_page_model_has_high_f1_on_held_out_reports(spark, ordinary):
    rows = estimates.sales_page_model(spark, ordinary).collect()
    expected_pages = [
        row[:2] for row in run_sql(FILTER_REPORT_PAGES, ordinary).fetchall()
    ]
    assert_same_rows([row[:2] for row in rows if row.is_sales_page], expected_pages)
    assert all(
        row.held_out == (md5(row.source.encode()).hexdigest()[0] in "0123")
        for row in rows
    )
    actual, predicted = np.array(
        [(r.is_sales_page, r.predicted) for r in rows if r.held_out]
    ).T
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) > 0.9


def test_sales_page_score_ignores_known_heading_and_generalizes_to_new_heading(
    spark, ordinary
):
    sales_rows = [[f"Game {letter}", "30", "10", "20", "100"] for letter in "ABCDEFGH"]
    body = "\nZyra FY24\n" + "\n".join(map(" ".join, sales_rows))
    test_pages = [
        ("probe", page_no, heading + body, [[HEADER_ROW, *sales_rows]])
        for page_no, heading in enumerate([HEADING, "", "Best Sellers"])
    ]
    train_df = read_table(spark, ordinary, "report_pages")
    pages_df = train_df.union(make_df(spark, test_pages, schemas.REPORT_PAGES))
    scored_df = detect_sales_pages(
        pages_df, F.expr("source = 'probe'")
    ).predictions.where("held_out")
    known_heading_score, no_heading_score, new_heading_score = (
        score for _, score in tuples(scored_df, "page_no", "score")
    )
    assert known_heading_score == no_heading_score and new_heading_score > 0.5
