"""Validate models and sketches against NumPy reference results and held-out releases."""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from careatlas.operators.clustering import k_means
from careatlas.plans.intake.columns import approx_column_cardinality
from careatlas.plans.models import effects, outlook, profiles, small_areas, summaries
from careatlas.plans.warehouse.panel import read_figures, read_panel
from careatlas.sources.tables import read_table
from careatlas.vocabulary import MEASURES, PROVIDER_MEASURES
from tests.brute_force import standardized
from tests.helpers import assert_same_rows, run_reference_sql, make_panel

KEY = ["county_fips_code", "release_year"]


def load_expected_panel(data_dir):
    return (
        run_reference_sql("county_panel", data_dir)
        .to_pandas()
        .set_index(KEY)
        .sort_index()
    )


def to_indexed_pandas(df, key=KEY):
    return df.toArrow().to_pandas().set_index(key).sort_index()


@pytest.fixture
def features(data_dir):
    panel = load_expected_panel(data_dir).query("population > 0")
    return panel.assign(
        log_population=np.log(panel.population),
        senior_share=panel.population_65plus / panel.population,
    ).dropna(subset=profiles.FEATURES)


def make_profile_rows(points):
    columns = ["pct_below_poverty", "pct_uninsured_under65"]
    constants = {"population": 900, "population_65plus": 90}
    constants |= {"unemployment_rate": 0.1, "median_household_income": 7}
    return [
        dict(
            zip(columns, point),
            county_fips_code=f"{n:05}",
            primary_care_mds=n % 4,
            **constants,
        )
        for n, point in enumerate(points)
    ]


def test_expected_supply_matches_least_squares_fit(spark, data_dir, features, tmp_path):
    actual = to_indexed_pandas(
        profiles.expected_supply_model(spark, data_dir, str(tmp_path))
    )
    assert actual.index.equals(features.index)
    for _, rows in features.groupby("release_year"):
        design = np.c_[
            np.ones(len(rows)), standardized(rows[profiles.FEATURES].to_numpy())
        ]
        fitted = design @ np.linalg.lstsq(design, rows.density)[0]
        np.testing.assert_allclose(
            actual.expected_density[rows.index], fitted, atol=1e-8
        )
        ratio = (rows.density / fitted).where(fitted > 0)
        np.testing.assert_allclose(actual.supply_ratio[rows.index], ratio, rtol=1e-6)
    assert read_table(spark, str(tmp_path), "supply_coefficients").count() == 3 * 7


def test_expected_supply_with_collinear_and_constant_features(spark):
    panel = make_panel(spark, make_profile_rows([(n, 2 * n) for n in range(4)]))
    fitted = profiles.fit_expected_supply(panel)
    actual = to_indexed_pandas(fitted.counties)
    np.testing.assert_allclose(actual.expected_density, actual.density, atol=1e-9)


def test_need_components_match_principal_components(spark, data_dir, features):
    actual = to_indexed_pandas(profiles.need_components(spark, data_dir))
    z_scores = standardized(features[profiles.NEED_FEATURES].to_numpy())
    axes = np.linalg.svd(z_scores, full_matrices=False).Vh[:2]
    components = [axis * np.sign(max(axis, key=abs)) for axis in axes]
    assert actual.index.equals(features.index)
    np.testing.assert_allclose(
        actual.to_numpy(), z_scores @ np.transpose(components), atol=1e-8
    )


def test_clusters_converge_with_cost_near_best_random_restart(
    spark, data_dir, features, tmp_path
):
    actual = to_indexed_pandas(profiles.county_typology(spark, data_dir, str(tmp_path)))
    points = standardized(features[profiles.FEATURES].to_numpy())

    def compute_centroid_distances(labels):
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return np.linalg.norm(points[:, None] - centroids, axis=2)

    def compute_k_means_cost(seed):
        initial_centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        labels = np.linalg.norm(points[:, None] - initial_centroids, axis=2).argmin(
            axis=1
        )
        for _ in range(30):
            labels = compute_centroid_distances(labels).argmin(axis=1)
        return (compute_centroid_distances(labels).min(axis=1) ** 2).sum()

    labels = actual.type_id.to_numpy()
    assert actual.index.equals(features.index) and set(labels) == {1, 2, 3, 4, 5}
    expected_distances = compute_centroid_distances(labels)[
        range(len(labels)), labels - 1
    ]
    np.testing.assert_allclose(actual.center_distance, expected_distances, atol=1e-9)
    assert (
        compute_centroid_distances(labels).argmin(axis=1) == labels - 1
    ).mean() >= 0.99
    assert (actual.center_distance**2).sum() <= 1.05 * min(
        map(compute_k_means_cost, range(20))
    )
    sizes = read_table(spark, str(tmp_path), "county_types").select(
        "type_id", "counties"
    )
    assert dict(sizes.collect()) == actual.type_id.value_counts().to_dict()


def test_small_outlier_group_forms_separate_cluster(spark):
    rng = np.random.default_rng(0)
    corners = np.array([(0, 0), (0, 5), (5, 0), (5, 5)])[rng.integers(4, size=20_000)]
    points = np.vstack([corners, [(120, 120)] * 3]) + rng.normal(size=(20_003, 2))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    df = spark.createDataFrame(pd.DataFrame(points, columns=["x", "y"]))
    clusters = k_means(df, ["x", "y"], 5)
    labels, distances = np.array(
        df.select(clusters.cluster(), clusters.distance()).collect()
    ).T

    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (distance_matrix.argmin(axis=1) == labels).all() and np.allclose(
        distance_matrix.min(axis=1), distances
    )
    assert (labels == labels[-1]).sum() == 3


def test_cluster_count_is_limited_by_distinct_points(spark):
    panel = make_panel(spark, make_profile_rows([(1, 1)] * 20 + [(2, 1), (9, 9)]))
    actual = to_indexed_pandas(profiles.cluster_counties(panel).counties)
    assert sorted(actual.type_id.value_counts()) == [1, 1, 20]
    assert actual.center_distance.max() < 1e-9


def compute_peer_recall(actual, features):
    hits = []
    for release, rows in features.groupby("release_year"):
        rows = rows.droplevel("release_year")
        points = standardized(rows[profiles.FEATURES].to_numpy())
        ranked = actual[actual.release_year == release].sort_values("peer_rank")
        peers_by_county = ranked.groupby("county_fips_code")
        assert peers_by_county.ngroups == len(rows)
        for code, peers in peers_by_county:
            county_index = rows.index.get_loc(code)
            peer_indices = rows.index.get_indexer(peers.peer_fips_code)
            distances = np.linalg.norm(points - points[county_index], axis=1)
            assert (
                list(peers.peer_rank) == [1, 2, 3, 4, 5]
                and len({county_index, *peer_indices}) == 6
            )
            assert peers.feature_distance.is_monotonic_increasing
            assert np.allclose(peers.feature_distance, distances[peer_indices])
            gaps = rows.density.iloc[county_index] - rows.density.iloc[peer_indices]
            assert np.allclose(peers.density_gap, gaps)
            hits += list(
                distances[peer_indices] <= np.partition(distances, 5)[5] + 1e-12
            )
    return np.mean(hits)


def test_peer_counties_match_nearest_neighbors(spark, data_dir, features):
    actual = profiles.approx_peer_counties(spark, data_dir).toArrow().to_pandas()
    assert compute_peer_recall(actual, features) >= 0.95


def test_peer_recall_with_many_blocks_and_duplicate_feature_vectors(spark):
    values = np.abs(np.random.default_rng(10).normal(10, 2, (9000, 6)))
    values[::3] = 10
    counties = pd.DataFrame(values, columns=profiles.FEATURES).assign(
        county_fips_code=[f"{n:05}" for n in range(len(values))],
        release_year="2024-2025",
        population=lambda df: np.exp(df.log_population),
        population_65plus=lambda df: df.senior_share * df.population,
        density=0.0,
    )
    actual = (
        profiles.find_peers(make_panel(spark, counties.to_dict("records")))
        .toArrow()
        .to_pandas()
    )
    assert compute_peer_recall(actual, counties.set_index(KEY)) >= 0.95


def test_uninsured_estimates_outperform_mean_baseline(spark, sample_dir, tmp_path):
    actual = to_indexed_pandas(
        small_areas.impute_uninsured_rate(spark, sample_dir, str(tmp_path))
    )
    assert actual.index.equals(
        load_expected_panel(sample_dir).query("population > 0").index
    )
    assert actual.estimated_pct.between(0, 100).all()
    reported = actual.query("reported_pct <= 100")
    rmse = np.sqrt(((reported.estimated_pct - reported.reported_pct) ** 2).mean())
    assert rmse <= 0.8 * reported.reported_pct.std()
    metrics = read_table(spark, str(tmp_path), "uninsured_rate_accuracy").first()
    assert metrics.root_mean_squared_error == pytest.approx(rmse)


def test_county_reported_rates_do_not_leak_into_its_estimates(spark, odd_dir):
    panel = read_panel(spark, odd_dir)
    county_filter = "county_fips_code = '01005'"
    reported = F.expr(f"if({county_filter}, 99, pct_uninsured_under65)")
    altered = panel.withColumn("pct_uninsured_under65", reported)
    before = to_indexed_pandas(small_areas.estimate_uninsurance(panel).counties)
    after = to_indexed_pandas(small_areas.estimate_uninsurance(altered).counties)
    assert before.estimated_pct.between(0, 100).all()
    np.testing.assert_allclose(
        before.estimated_pct["01005"], after.estimated_pct["01005"]
    )
    assert not np.allclose(before.estimated_pct, after.estimated_pct)


def test_single_reported_rate_is_imputed_only_to_other_counties(spark):
    rows = [{"county_fips_code": f"{n:05}", "population": 100 + n} for n in range(30)]
    rows[0]["pct_uninsured_under65"] = 12
    actual = to_indexed_pandas(
        small_areas.estimate_uninsurance(make_panel(spark, rows)).counties
    )
    np.testing.assert_allclose(actual.estimated_pct, [np.nan] + [12] * 29)


def area_under_roc(scores, labels):
    positives = labels.sum()
    concordant_pairs = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return concordant_pairs / (positives * (~labels).sum())


def test_risk_model_is_accurate_on_holdout_and_reloadable(spark, sample_dir, tmp_path):
    risks = outlook.shortage_risk_model(spark, sample_dir, str(tmp_path))
    actual = to_indexed_pandas(risks, "county_fips_code")
    density = load_expected_panel(sample_dir).density.unstack()
    assert actual.index.equals(density["2023-2024"].dropna().index)

    holdout = actual.join(
        density["2024-2025"].dropna().lt(10).rename("short"), how="inner"
    )
    base_rate = density[["2022-2023", "2023-2024"]].dropna()["2023-2024"].lt(10).mean()
    auc = area_under_roc(holdout.risk, holdout.short)
    assert auc >= area_under_roc(-holdout.density, holdout.short) - 0.01
    assert ((holdout.risk - holdout.short) ** 2).mean() < (
        (base_rate - holdout.short) ** 2
    ).mean() / 2
    metrics = read_table(spark, str(tmp_path), "shortage_risk_accuracy").first()
    assert metrics.area_under_roc == pytest.approx(auc)

    model = PipelineModel.load(str(tmp_path / outlook.RISK_MODEL))
    earlier_releases = read_figures(spark, sample_dir).where(
        "release_year < '2024-2025'"
    )
    rescored = outlook.score_risk(model, earlier_releases, "2023-2024")
    assert_same_rows(rescored.collect(), risks.collect())


def test_risk_is_a_probability_despite_missing_measures(spark, odd_dir):
    actual = outlook.shortage_risk_model(spark, odd_dir).toArrow().to_pandas()
    assert len(actual) and actual.risk.between(0, 1).all()


def test_risk_model_learns_from_features_other_than_density(spark):
    """Counties start above the shortage threshold; high-poverty ones drop below. Some rates are null."""
    poverty = {f"{n:05}": [35, 8, 8, None][n % 4] for n in range(200)}
    rows = [
        {
            "county_fips_code": code,
            "release_year": release,
            "population": 10_000,
            "pct_below_poverty": rate,
            "nurse_practitioners": 9 if rate == 35 and release == "later" else 11,
        }
        for code, rate in poverty.items()
        for release in (("earlier", "later") if code < "00150" else ("unseen",))
    ]
    panel = make_panel(spark, rows)
    model = outlook.train_risk_model(panel, "earlier", "later")
    risks = outlook.score_risk(model, panel, "unseen").collect()
    assert len(risks) == 50
    assert all(
        (row.risk > 0.5) == (poverty[row.county_fips_code] == 35) for row in risks
    )


def test_forecast_learns_growth_per_profession_and_corrects_tenfold_error(spark):
    rows = [
        {
            "county_fips_code": f"{n:05}",
            "release_year": release,
            **dict.fromkeys(PROVIDER_MEASURES, 10 * n),
            "nurse_practitioners": growth * n,
        }
        for n in range(30)
        for release, growth in (("2023-2024", 100), ("2024-2025", 110))
    ]
    rows[-1]["primary_care_mds"] *= 10
    forecasts = outlook.project_providers(
        make_panel(spark, rows), {"2024-2025": "next"}
    ).counties
    actual = to_indexed_pandas(forecasts, "county_fips_code").forecast
    np.testing.assert_allclose(actual, (30 + 121) * np.arange(30))


def test_forecast_outperforms_last_value_baseline(spark, sample_dir, tmp_path):
    forecasts = outlook.forecast_providers(spark, sample_dir, str(tmp_path))
    predictions = to_indexed_pandas(
        forecasts.withColumnRenamed("target_release", "release_year")
    )
    complete = load_expected_panel(sample_dir).dropna(subset=PROVIDER_MEASURES)
    assert len(predictions) == len(complete.query("release_year > '2022-2023'"))
    holdout = predictions.join(complete.providers, how="inner")
    mae = (holdout.forecast - holdout.providers).abs().mean()
    assert mae < 0.8 * (holdout.last_providers - holdout.providers).abs().mean()
    assert holdout.forecast.sum() == pytest.approx(holdout.providers.sum(), rel=0.03)
    metrics = read_table(spark, str(tmp_path), "forecast_accuracy").first()
    assert metrics.forecast_error == pytest.approx(mae)


def test_forecast_has_no_target_leakage(spark, odd_dir):
    panel = read_figures(spark, odd_dir)
    with_target, without_target = (
        outlook.project_providers(df, {"2023-2024": "2024-2025"}).counties.collect()
        for df in (panel, panel.where("release_year < '2024-2025'"))
    )
    assert with_target and all(row.forecast >= 0 for row in with_target)
    assert_same_rows(with_target, without_target)


def test_matching_recovers_known_effect_despite_confounding(spark):
    """High-poverty counties are treated more often and lose density regardless; the true effect is 2."""
    rng = np.random.default_rng(11)
    rows = []
    for n in range(600):
        is_high_poverty = n % 2
        is_treated = rng.random() < (0.5 if is_high_poverty else 0.05)
        county = {
            "county_fips_code": f"{n:05}",
            "state_fips_code": [None, "01", "43"][n % 3],
            "population": 100_000,
            "pct_below_poverty": 30 if is_high_poverty else 5,
            **dict.fromkeys(PROVIDER_MEASURES, 50),
        }
        mds_after = (
            50 - 40 * is_high_poverty + 20 * is_treated + int(rng.integers(-5, 6))
        )
        rows += [
            {**county, "release_year": "2023-2024", "fqhcs": 0},
            {
                **county,
                "release_year": "2024-2025",
                "fqhcs": int(is_treated),
                "primary_care_mds": mds_after,
            },
        ]
    (actual,) = (
        effects.estimate_treatment_effect(make_panel(spark, rows))
        .where("opened_in = 'all'")
        .collect()
    )
    assert actual.effect_low < 2 < actual.effect_high and actual.standard_error < 0.1
    assert actual.treated_baseline == pytest.approx(actual.control_baseline)


def test_pre_treatment_trend_appears_in_before_period(spark):
    """Treated counties trend up by 1 per release; a center adds 2 from the release after it opens."""
    rows = []
    for n, year in product(range(40), range(4)):
        is_treated = n % 4 == 0
        rows.append(
            {
                "county_fips_code": f"{n:05}",
                "release_year": f"202{year}-202{year + 1}",
                "population": 10_000,
                "fqhcs": int(is_treated and year >= 2),
                **dict.fromkeys(PROVIDER_MEASURES, 6),
                "primary_care_mds": 6 + is_treated * (year + 2 * (year == 3)),
            }
        )
    actual = effects.estimate_treatment_effect(make_panel(spark, rows)).where(
        "opened_in = 'all'"
    )
    effect_by_period = dict(actual.select("period", "effect").collect())
    assert effect_by_period == pytest.approx(
        {"before": 1, "opening": 1, "through_next": 4}
    )


def test_every_treated_county_is_matched_or_counted_as_unmatched(spark, data_dir):
    panel = load_expected_panel(data_dir)
    running_max = panel.fqhcs.groupby("county_fips_code").cummax()
    previous = panel.assign(most=running_max).groupby("county_fips_code").shift()
    has_outcome = (panel.pct_uninsured_under65 - previous.pct_uninsured_under65).notna()
    is_treated = (
        (previous.most == 0)
        & (previous.population > 0)
        & (panel.fqhcs > 0)
        & has_outcome
    )
    actual = effects.health_center_effect(spark, data_dir).where("period = 'opening'")
    rows = actual.where("opened_in = 'all' AND outcome <> 'density'").collect()
    assert (
        sum(row.treated_counties + row.unmatched_counties for row in rows)
        == is_treated.sum()
    )


def test_approx_quantile_rank_error_is_within_one_percentage_point(spark, data_dir):
    raw = run_reference_sql("raw_measures", data_dir).to_pandas()
    values = pd.concat([raw, raw.assign(release_year="all")]).melt(
        "release_year", MEASURES
    )
    valid_values = values[np.isfinite(values.value) & (values.value >= 0)]
    groups = valid_values.groupby(["release_year", "variable"])
    rows = summaries.approx_measure_quantiles(spark, data_dir).collect()
    assert len(rows) == 7 * groups.ngroups
    for row in rows:
        group = groups.get_group((row.release_year, row.measure_name)).value
        assert row.value_count == len(group) and (group == row.estimate).any()
        assert 100 * (group < row.estimate).mean() <= row.percentile + 1
        assert 100 * (group <= row.estimate).mean() >= row.percentile - 1


def test_cardinalities_are_within_five_percent(spark, data_dir):
    key = ["file_id", "column_name"]
    actual = to_indexed_pandas(approx_column_cardinality(spark, data_dir), key)
    expected = (
        run_reference_sql("exact_column_cardinality", data_dir)
        .to_pandas()
        .set_index(key)
        .sort_index()
    )
    assert actual.filled_cells.equals(expected.filled_cells)
    errors = (actual.distinct_estimate - expected.distinct_texts).abs()
    assert (errors <= 0.05 * expected.distinct_texts).all()
