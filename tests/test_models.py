"""Test the models against brute-force results, known synthetic structure and held-out values."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from carbonpanel.models import elasticity
from carbonpanel.models.convergence import ClubSearch, emission_convergence_clubs
from carbonpanel.models.imputation import impute_panel_with_uncertainty
from carbonpanel.models.prediction import (
    classify_income_level,
    forecast_emissions,
    impute_poverty_gap,
)
from carbonpanel.models.profiles import cluster_country_profiles, development_index
from carbonpanel.operators.bounded import local_table
from carbonpanel.reports.distribution import emission_inequality
from carbonpanel.vocabulary import (
    ENROLMENT,
    INCOME,
    LIFE_EXPECTANCY,
    POPULATION,
    POVERTY_GAP,
    UNEMPLOYMENT,
)
from tests.support import (
    INF,
    NAN,
    add_rows,
    make_observation,
    make_report,
    collect_sorted_rows,
)

CODES = {
    "population": POPULATION,
    "income": INCOME,
    "life": LIFE_EXPECTANCY,
    "enrolment": ENROLMENT,
    "unemployment": UNEMPLOYMENT,
    "poverty": POVERTY_GAP,
}
LEVELS = np.array(["low", "lower_middle", "upper_middle", "high"])


def make_synthetic_panel(n_countries: int = 90, seed: int = 0) -> pd.DataFrame:
    """Generate a panel in which richer countries have higher emissions and life expectancy and lower poverty."""
    rng = np.random.default_rng(seed)
    country_idx, year = (
        axis.ravel()
        for axis in np.meshgrid(
            np.arange(n_countries), np.arange(2010, 2026), indexing="ij"
        )
    )

    def draw_country_effect(mean, std):
        return rng.normal(mean, std, n_countries)[country_idx]

    def draw_noise(std):
        return rng.normal(0, std, len(year))

    log_income = (
        draw_country_effect(8.5, 1.2)
        + draw_country_effect(0.02, 0.01) * (year - 2010)
        + draw_noise(0.03)
    )
    population = np.exp(
        draw_country_effect(12, 0.7)
        + draw_country_effect(0.01, 0.005) * (year - 2010)
        + draw_noise(0.005)
    )
    columns = {
        "country": [f"C{n:03}" for n in country_idx],
        "year": year,
        "population": population,
        "income": np.exp(log_income),
        "life": 30 + 4.5 * log_income + draw_noise(2),
        "enrolment": 9 * log_income + draw_noise(8),
        "unemployment": np.exp(draw_country_effect(1.8, 0.4) + draw_noise(0.1)),
        "poverty": 35 / (1 + np.exp(1.5 * (log_income - 7.5) + draw_noise(0.1))),
        "total": population
        * np.exp(0.7 * log_income + draw_country_effect(-5, 0.4) + draw_noise(0.04)),
    }
    return pd.DataFrame(columns).set_index(["country", "year"])


def write_panel_feeds(directory, panel: pd.DataFrame, country_rows=()) -> str:
    """Write a panel as feed tables, adding invalid and duplicate rows that must not affect the results."""
    indicator_values = panel.reindex(columns=list(CODES)).stack().dropna()
    observations = [
        make_observation(n, *key, CODES[name], value)
        for n, ((*key, name), value) in enumerate(indicator_values.items())
    ]
    country, year = panel.index[0]
    invalid_rows = [
        (None, 5.0),
        ("", 5.0),
        (country, NAN),
        (country, INF),
        (country, None),
    ]
    observations += [
        make_observation(10**9 + n, code, year, INCOME, value)
        for n, (code, value) in enumerate(invalid_rows)
    ]
    reports = [
        make_report(*key, total / 2) for key, total in panel["total"].dropna().items()
    ] * 2
    reports += [make_report(code, year, value) for code, value in invalid_rows]
    return add_rows(
        directory,
        indicator_obs=observations + observations[:20],
        emission_rows=reports,
        countries=country_rows,
    )


def to_indexed_pandas(df, *keys) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(keys or ("country", "year")))
        .sort_index()
    )


def z_scores(values):
    return (values - values.mean()) / values.std(ddof=0)


def test_gini_index_matches_pairwise_formula(spark, tmp_path):
    panel = make_synthetic_panel(30)
    year_rows = panel.xs(2020, level="year")
    population = year_rows.population.to_numpy()
    per_capita = (year_rows.total / year_rows.population).to_numpy()
    gini = (
        np.outer(population, population) * abs(per_capita[:, None] - per_capita)
    ).sum() / (2 * population.sum() * year_rows.total.sum())
    assert to_indexed_pandas(
        emission_inequality(spark, write_panel_feeds(tmp_path, panel)), "year"
    ).gini[2020] == pytest.approx(gini)


def test_two_way_fixed_effects_match_dummy_variable_regression(spark, tmp_path):
    panel = make_synthetic_panel(25).sample(frac=0.6, random_state=1).sort_index()
    # These two countries share no year with the others.
    for key, value in {("X1", 1990): 2.0, ("X1", 1991): 3.0, ("X2", 1980): 4.0}.items():
        panel.loc[key, :] = value
    fit = to_indexed_pandas(
        elasticity.two_way_income_elasticity(
            spark, write_panel_feeds(tmp_path / "data", panel), str(tmp_path)
        )
    )
    dummies = [
        pd.get_dummies(panel.index.get_level_values(level)).to_numpy(float)
        for level in (0, 1)
    ]
    design_matrix = np.column_stack([np.log(panel.income), *dummies])
    coefficients = np.linalg.lstsq(
        design_matrix, np.log(panel.total / panel.population)
    )[0]
    assert fit.elasticity.to_numpy() == pytest.approx(coefficients[0], rel=1e-9)
    assert fit.fitted_per_head.to_numpy() == pytest.approx(
        np.exp(design_matrix @ coefficients), rel=1e-9
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/two_way_elasticity/fit_report"), "converged"
    ) == [(True,)]


def test_elasticity_is_undefined_when_income_growth_is_uniform(spark, tmp_path):
    panel = make_synthetic_panel(6)
    panel["income"] = (
        panel.groupby("country").income.transform("first")
        * 1.03 ** panel.groupby("country").cumcount()
    )
    fit = to_indexed_pandas(
        elasticity.two_way_income_elasticity(spark, write_panel_feeds(tmp_path, panel))
    )
    residuals = np.log(panel.total / panel.population / fit.fitted_per_head)
    assert fit.elasticity.isna().all()
    assert all(
        residuals.groupby(level).sum().abs().max() < 1e-9
        for level in ("country", "year")
    )


def test_robust_fit_minimises_huber_loss(spark, tmp_path):
    panel = make_synthetic_panel(40)
    years = panel.index.get_level_values("year")
    panel["total"] *= np.exp(
        np.random.default_rng(1).standard_cauchy(len(panel)).clip(-8, 8)
        * (years - 2010)
        / 3
    )
    panel = panel[
        panel.groupby("year").cumcount()
        < np.where(years % 2, 40, np.where(years == 2010, 4, 6))
    ]
    data_dir = write_panel_feeds(tmp_path / "data", panel)
    fits = to_indexed_pandas(
        elasticity.robust_income_elasticity(spark, data_dir, str(tmp_path)), "year"
    )
    assert list(fits.index) == list(range(2011, 2026))
    for year, fit in fits.iterrows():
        rows = panel.xs(year, level="year")
        x = np.log(rows.income)
        clipped_residuals = (
            np.log(rows.total / rows.population) - fit.intercept - fit.elasticity * x
        ).clip(-0.5, 0.5)
        assert (
            fit.n_countries,
            clipped_residuals.sum(),
            (clipped_residuals * x).sum(),
        ) == pytest.approx((len(rows), 0, 0), abs=1e-7)
    assert (
        spark.read.parquet(f"{tmp_path}/robust_elasticity/fit_report")
        .where("NOT converged")
        .isEmpty()
    )


def test_robust_fit_reports_non_convergence_at_iteration_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(elasticity, "MAX_PASSES", 1)
    elasticity.robust_income_elasticity(
        spark,
        write_panel_feeds(tmp_path / "data", make_synthetic_panel(40)),
        str(tmp_path),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/robust_elasticity/fit_report")
        .where("NOT converged")
        .count()
        == 16
    )


def test_curve_fit_is_numerically_stable_for_narrow_income_range(spark, tmp_path):
    panel = make_synthetic_panel(12)
    x = np.random.default_rng(2).uniform(3, 3.01, len(panel))
    panel["income"], panel["total"] = 10_000 * np.exp(x), panel.population * np.exp(
        1 + 2 * x - 0.25 * x**2
    )
    fits = to_indexed_pandas(
        elasticity.fit_emission_income_curve(spark, write_panel_feeds(tmp_path, panel)),
        "year",
    )
    assert fits.to_numpy() == pytest.approx(
        np.tile([12, 1, 2, -0.25, 1, 4], (16, 1)), rel=1e-7
    )


def test_development_score_matches_first_principal_component(spark, tmp_path):
    panel = make_synthetic_panel(30).assign(unemployment=5.1)
    panel.loc[panel.index[::7], "life"] = NAN
    scores = to_indexed_pandas(
        development_index(
            spark, write_panel_feeds(tmp_path / "data", panel), str(tmp_path)
        )
    )
    z = z_scores(
        panel.assign(income=np.log(panel.income))[
            ["income", "life", "enrolment"]
        ].dropna()
    )
    _, singular_values, components = np.linalg.svd(z, full_matrices=False)
    assert scores.score.to_numpy() == pytest.approx(
        100 + 10 * z.to_numpy() @ components[0] * np.sign(components[0, 0])
    )
    assert scores.explained_share.to_numpy() == pytest.approx(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )
    model = to_indexed_pandas(
        spark.read.parquet(f"{tmp_path}/development_index/model"), "feature"
    )
    assert tuple(model.loc["unemployment"]) == pytest.approx((5.1, 0, 0))


@pytest.mark.parametrize("n_identical", [0, 110])
def test_clusters_converge_and_are_tighter_than_income_quintiles(
    spark, tmp_path, n_identical
):
    panel = make_synthetic_panel(165).xs(2025, level="year", drop_level=False).copy()
    panel.iloc[:n_identical] = panel.iloc[0]
    profiles = to_indexed_pandas(
        cluster_country_profiles(
            spark, write_panel_feeds(tmp_path / "data", panel), str(tmp_path)
        )
    )
    z = profiles[["z_income", "z_life", "z_emissions"]]

    def assign_clusters(centroids):
        return (
            ((z.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
            .sum(axis=2)
            .argmin(axis=1)
        )

    def compute_inertia(groups):
        return ((z - z.groupby(groups).transform("mean")) ** 2).to_numpy().sum()

    assert z.z_life.to_numpy() == pytest.approx(z_scores(panel.life))
    assert set(profiles.cluster) == set(range(5))
    assert (
        assign_clusters(z.groupby(profiles.cluster).mean()) == profiles.cluster
    ).mean() >= 0.95
    assert compute_inertia(profiles.cluster) <= compute_inertia(
        (z.z_income.rank(method="first") - 1) // 33
    )
    stored_centroids = to_indexed_pandas(
        spark.read.parquet(f"{tmp_path}/country_profiles/centres"), "cluster"
    )
    assert (assign_clusters(stored_centroids) == profiles.cluster).all()
    assert spark.read.parquet(f"{tmp_path}/country_profiles/fit_report").first().settled


def test_country_label_does_not_leak_into_own_prediction(spark, tmp_path):
    panel = make_synthetic_panel()
    income = panel.groupby("country").income.last()
    labels = pd.Series(
        LEVELS[np.searchsorted([2000, 7000, 20000], income)], income.index
    )
    labels.iloc[-5:] = None

    def predict_levels(directory, labels):
        country_rows = [
            (country, None, None, label) for country, label in labels.items()
        ]
        return to_indexed_pandas(
            classify_income_level(
                spark, write_panel_feeds(directory, panel, country_rows), str(directory)
            ),
            "country",
        )

    baseline = predict_levels(tmp_path / "honest", labels)
    accuracy = (baseline.predicted_level == labels)[:-5].mean()
    assert accuracy > 0.85 and baseline.predicted_level.notna().all()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/honest/income_levels/fit_report")
    ) == [(85, pytest.approx(accuracy))]
    labels[income[:-5].idxmax()] = "one of a kind"
    assert (
        predict_levels(tmp_path / "changed", labels).predicted_level[
            income[:-5].idxmax()
        ]
        == "high"
    )


def test_forecasts_beat_naive_baseline_without_target_leakage(spark, tmp_path):
    panel = (
        make_synthetic_panel(200)[["total"]]
        .sample(frac=0.9, random_state=3)
        .sort_index()
    )
    panel.iloc[::37] *= 1000
    forecasts = to_indexed_pandas(
        forecast_emissions(
            spark, write_panel_feeds(tmp_path / "data", panel), str(tmp_path)
        ),
        "country",
    )
    errors = (
        forecasts[["forecast", "last_total"]]
        .div(forecasts.actual, axis=0)
        .sub(1)
        .abs()
        .median()
    )
    assert len(forecasts) == 200 and errors.forecast < errors.last_total
    assert PipelineModel.load(f"{tmp_path}/emission_forecast/model").stages

    panel.loc[(slice(None), 2025), "total"] *= 7
    rerun_forecasts = to_indexed_pandas(
        forecast_emissions(spark, write_panel_feeds(tmp_path / "changed", panel)),
        "country",
    )
    assert rerun_forecasts.forecast.to_numpy() == pytest.approx(
        forecasts.forecast, rel=1e-9
    )


@pytest.mark.parametrize("n_earlier_years", [3, 4])
def test_forecasts_require_only_one_training_example(spark, tmp_path, n_earlier_years):
    reports = [
        make_report("AAA", 2025 - lag, 100.0 + lag**2)
        for lag in range(n_earlier_years + 1)
    ]
    forecasts_df = forecast_emissions(spark, add_rows(tmp_path, emission_rows=reports))
    assert collect_sorted_rows(forecasts_df) == [
        ("AAA", 2025, 101, 100, pytest.approx(100, rel=0.15))
    ]


def test_poverty_model_beats_linear_baseline_on_held_out_years(spark, tmp_path):
    panel = make_synthetic_panel()
    panel.loc[panel.index[::3], "poverty"] = NAN
    panel.loc[panel.index[::4], ["life", "enrolment"]] = NAN
    predictions = to_indexed_pandas(
        impute_poverty_gap(
            spark, write_panel_feeds(tmp_path / "data", panel), str(tmp_path)
        )
    )
    is_train = predictions.role == "train"
    is_test = predictions.role == "test"
    x = np.log(panel.income)
    baseline = np.polyval(
        np.polyfit(x[is_train], panel.poverty[is_train], 1), x[is_test]
    )
    mae = (predictions.predicted - predictions.observed)[is_test].abs().mean()
    assert predictions.predicted.between(0, 100).all() and len(predictions) == len(
        panel
    )
    assert mae < 0.5 * abs(baseline - panel.poverty[is_test]).mean()
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/poverty_gap/fit_report")
    ) == [(is_test.sum(), pytest.approx(mae))]


@pytest.mark.parametrize("n_known", [1, 2, 45, 400])
def test_poverty_model_specification_is_independent_of_training_size(
    spark, tmp_path, n_known
):
    panel = make_synthetic_panel(40)
    train_rows = panel[panel.index.get_level_values("year") % 5 != 0]
    panel.loc[
        train_rows.sample(len(train_rows) - n_known, random_state=0).index, "poverty"
    ] = NAN
    predictions = to_indexed_pandas(
        impute_poverty_gap(
            spark, write_panel_feeds(tmp_path / "data", panel), str(tmp_path)
        )
    )
    coefficients = (
        PipelineModel.load(f"{tmp_path}/poverty_gap/model").stages[-1].coefficients
    )
    assert len(coefficients) == 10 and (n_known < 3 or coefficients.numNonzeros() >= 8)

    is_train = predictions.role == "train"
    is_test = predictions.role == "test"
    x = np.log(panel.income)
    baseline = np.polyval(
        np.polyfit(x[is_train], panel.poverty[is_train], min(1, n_known - 1)),
        x[is_test],
    )
    assert (predictions.predicted - predictions.observed)[
        is_test
    ].abs().mean() <= 1.1 * abs(baseline - panel.poverty[is_test]).mean()


def test_recovers_known_clubs_despite_outliers_and_missing_years(spark, tmp_path):
    panel = make_synthetic_panel(61)
    country_idx = panel.groupby("country").ngroup()
    year_idx = panel.groupby("country").cumcount()
    initial_offset = np.random.default_rng(4).normal(0, 0.6, 61)[country_idx]
    panel["total"] = panel.population * np.exp(
        3 - 2 * (country_idx % 3) + initial_offset * 0.8**year_idx
    )
    panel.loc[panel.index[5::83], "total"] *= 1000
    panel = panel[(country_idx < 60) | (year_idx < 3)].drop(panel.index[7:900:29])
    clubs = to_indexed_pandas(
        emission_convergence_clubs(spark, write_panel_feeds(tmp_path, panel)), "country"
    )
    assert clubs.status.iloc[-1] == "too_few_years"
    assert list(clubs.club[:-1]) == [n % 3 + 1 for n in range(60)]
    assert (clubs.n_members[:-1] == 20).all() and (clubs.speed[:-1] > 0).all()


def test_detects_individual_divergent_countries_in_large_panel(spark, tmp_path):
    panel = make_synthetic_panel(903)[["population"]].copy()
    country_idx = panel.groupby("country").ngroup()
    year_idx = panel.groupby("country").cumcount()
    offset = (
        np.random.default_rng(4).normal(0, 0.6, 903)[country_idx]
        * (year_idx + 1) ** -0.75
    )
    # The last three countries start at their club means and diverge while all others converge.
    offset[country_idx >= 900] = -0.012 * year_idx
    panel["total"] = panel.population * np.exp(3 - 2 * (country_idx % 3) + offset)
    clubs = to_indexed_pandas(
        emission_convergence_clubs(spark, write_panel_feeds(tmp_path, panel)), "country"
    )
    assert list(clubs.club[:900]) == [n % 3 + 1 for n in range(900)]
    assert list(clubs.status[900:]) == ["divergent"] * 3
    for club, final_per_capita in enumerate(clubs.end_per_head[900:], 1):
        assert (
            clubs.end_per_head[clubs.club == club].min()
            < final_per_capita
            < clubs.end_per_head[clubs.club == club].max()
        )


def test_convergence_paths_include_sparsely_reported_years(spark, tmp_path):
    panel = make_synthetic_panel(5)[["population"]].copy()
    country_idx = panel.groupby("country").ngroup()
    year_idx = panel.groupby("country").cumcount()
    panel["total"] = panel.population * np.where(year_idx < 6, 50, 1 + country_idx)
    clubs_df = emission_convergence_clubs(
        spark, write_panel_feeds(tmp_path, panel[(country_idx == 0) | (year_idx >= 10)])
    )
    assert to_indexed_pandas(clubs_df, "country").start_per_head.iloc[
        0
    ] == pytest.approx(50, rel=0.02)


def test_log_t_expression_matches_published_regression(spark):
    paths = 8 + np.random.default_rng(6).normal(0, 1, (7, 20)) / np.arange(1, 21)
    dispersion = ((paths / paths.mean(axis=0) - 1) ** 2).mean(axis=0)
    periods = np.arange(7, 21)
    x = np.log(periods)
    y = np.log(dispersion[0] / dispersion[6:]) - 2 * np.log(np.log(periods))
    slope, intercept = np.polyfit(x, y, 1)
    residuals = y - intercept - slope * x
    variance = (
        (residuals @ residuals + residuals[1:] @ residuals[:-1]) / 12 / (14 * x.var())
    )

    sufficient_stats = [7.0, *paths.sum(axis=0), *(paths**2).sum(axis=0)]
    log_t_df = local_table(
        spark, [(sufficient_stats,)], "own array<double>"
    ).selectExpr(ClubSearch(spark, 20).log_t("own"))
    assert tuple(log_t_df.first()[0]) == pytest.approx(
        (slope / np.sqrt(variance), slope / 2)
    )


def test_intervals_report_amount_from_suspected_unit_errors(spark, tmp_path):
    panel = make_synthetic_panel(10)
    panel.loc[("C003", 2025), "total"] *= 1000
    country_rows = [(country, None, "R", None) for country in panel.index.levels[0]]
    intervals_df = impute_panel_with_uncertainty(
        spark, write_panel_feeds(tmp_path, panel, country_rows)
    )
    flagged_rows = collect_sorted_rows(
        intervals_df.where("n_doubtful > 0 OR doubtful > 0"),
        "figure",
        "year",
        "n_doubtful",
        "doubtful",
    )
    assert flagged_rows == [
        ("total", 2025, 1, pytest.approx(panel.total["C003", 2025]))
    ]


def test_imputation_intervals_cover_true_totals(spark, tmp_path):
    full_panel = make_synthetic_panel(120)
    masked_panel = full_panel.mask(
        np.random.default_rng(5).random(full_panel.shape) < 0.25
    )
    masked_panel.loc[["C000", "C001", "C002"], "total"] = NAN
    regions = {
        country: f"R{n % 6}" for n, country in enumerate(full_panel.index.levels[0])
    }
    country_rows = [
        (country, None, region, None) for country, region in regions.items()
    ] + [("SILENT", None, None, None)]
    intervals = impute_panel_with_uncertainty(
        spark,
        write_panel_feeds(tmp_path / "data", masked_panel, country_rows),
        str(tmp_path),
    )
    intervals = to_indexed_pandas(intervals, "figure", "region", "year")

    group_keys = [
        full_panel.index.get_level_values("country").map(regions).rename("region"),
        "year",
    ]
    true_values = {
        "total": full_panel.total,
        "population": full_panel.population,
        "gdp": full_panel.population * full_panel.income,
    }
    for metric, values in true_values.items():
        bounds = intervals.loc[metric].drop("unknown")
        true_total = values.groupby(group_keys).sum()
        assert (
            true_total.between(
                bounds.low * (1 - 1e-12), bounds.high * (1 + 1e-12)
            ).mean()
            > 0.85
        )
        assert ((bounds.high - bounds.low) / true_total).median() < 0.05
    assert intervals.loc["co2"].estimate.isna().all()
    assert (
        intervals.loc["total", "unknown"].high
        > 1.5 * intervals.loc["total", "unknown"].low
    ).all()

    imputed_panel = to_indexed_pandas(
        spark.read.parquet(f"{tmp_path}/completed_panels").where("version = 1")
    ).drop("SILENT")
    assert list(imputed_panel.si_pov_gaps_imputed) == list(masked_panel.poverty.isna())
    assert imputed_panel.sp_pop_totl[
        masked_panel.population.notna()
    ].to_numpy() == pytest.approx(masked_panel.population.dropna())
    assert imputed_panel.si_pov_gaps.between(0, 100).all()
