"""Models that predict values and labels that are missing or not yet reported."""

import math
from collections.abc import Sequence
from functools import partial
from sys import float_info

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    expr,
    lit,
    log,
    struct,
    when,
)

from carbonpanel.functions.literals import sql_double
from carbonpanel.functions.numbers import median_of_sorted
from carbonpanel.models.common import (
    Scaling,
    clip_sql,
    fit_linear,
    store_parameters,
    store_report,
)
from carbonpanel.operators.bounded import collect_at_most
from carbonpanel.sources.feeds import INDICATOR_COLUMNS, Feeds, latest_year
from carbonpanel.vocabulary import INCOME, KEYS
from carbonpanel.workspace import run_concurrently, materialize, output_folder

# Forecast lookback windows: the number of totals used for the level, and of yearly changes used for growth.
RECENT_TOTALS = 3
RECENT_CHANGES = 9
# In log space. Larger residuals are treated as data errors and clipped to this value.
MAX_RESIDUAL = 0.1

# Knots of the linear spline of poverty against income, in standard deviations of log income.
INCOME_KNOTS = (-1.5, -0.75, 0.0, 0.75, 1.5)
# Strength of the ridge penalty that shrinks the spline towards a straight line, in pseudo-observations.
PRIOR_ROWS = 10

MAX_LABELS = 1_000


def forecast_emissions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    recent_changes: int = RECENT_CHANGES,
) -> DataFrame:
    """Forecast each country's emissions for the latest year from earlier years only, alongside the actuals.

    A single model is trained on all countries and years, using a country's last three totals and the median
    of its last ``recent_changes`` yearly changes. The model and its error on the latest year are saved.
    If no country has enough history for training, the forecast falls back to the last total.
    """
    totals = materialize(Feeds.read(spark, data_dir).yearly().where("total > 0"))
    max_year = totals.agg(F.max("year")).first()[0]
    features = materialize(
        build_forecast_features(totals, max_year or 0, recent_changes)
    )
    test_df = features.where("outcome IS NULL")
    model = fit_forecaster(features.where("outcome IS NOT NULL"))
    if model is None:
        return test_df.selectExpr(
            *KEYS, "last_total", "actual", "last_total AS forecast"
        )

    correction = clip_sql("prediction", -MAX_RESIDUAL, MAX_RESIDUAL)
    forecast_sql = clip_sql(
        f"last_total * exp(anchor + {correction} - level_0)",
        float_info.min,
        float_info.max,
    )
    forecasts = model.transform(test_df).selectExpr(
        *KEYS, "last_total", "actual", f"{forecast_sql} AS forecast"
    )
    report = forecasts.selectExpr(
        "count(actual) AS n_held_out",
        "approx_percentile(abs(forecast - actual) / actual, 0.5) AS median_error",
        "approx_percentile(abs(last_total - actual) / actual, 0.5) AS median_error_of_last_total",
    )
    _store_model_and_report(
        model,
        report,
        f"{output_folder(spark, output, 'forecast_emissions')}/emission_forecast",
    )
    return forecasts


def build_forecast_features(
    totals: DataFrame, year: int, recent_changes: int = RECENT_CHANGES
) -> DataFrame:
    """Build log-scale lag features for each country and year up to ``year``, using only earlier years.

    ``level_<n>`` holds the lagged totals, most recent first, and ``age_<n>`` their lags in years.
    ``own_growth`` is the country's median yearly change. ``outcome`` is the target, and is null for
    ``year`` itself.
    """
    histories = totals.groupBy("country").agg(
        expr(
            f"sort_array(collect_list(struct(year, total)) FILTER (WHERE year < {year})) AS series"
        ),
        expr(f"max(total) FILTER (WHERE year = {year}) AS actual"),
    )
    cutoffs = histories.where(f"size(series) >= {RECENT_TOTALS}").selectExpr(
        "*", f"explode(sequence({RECENT_TOTALS}, size(series))) AS n_known"
    )
    examples = cutoffs.selectExpr(
        "country",
        "actual",
        f"coalesce(get(series, n_known).year, {year}) AS year",
        "ln(get(series, n_known).total) AS outcome",
        f"slice(reverse(slice(series, 1, n_known)), 1, {recent_changes + 1}) AS past",
    )
    change_lambda = (
        "(it, n) -> (ln(past[n].total) - ln(it.total)) / (past[n].year - it.year)"
    )
    changes = expr(
        f"sort_array(transform(slice(past, 2, size(past)), {change_lambda}))"
    )
    return (
        examples.withColumn("changes", changes)
        .withColumn("own_growth", median_of_sorted("changes"))
        .selectExpr(
            "* EXCEPT (past, changes)",
            "past[0].total AS last_total",
            *(f"ln(past[{n}].total) AS level_{n}" for n in range(RECENT_TOTALS)),
            *(f"year - past[{n}].year AS age_{n}" for n in range(RECENT_TOTALS)),
        )
    )


def fit_forecaster(train_df: DataFrame) -> PipelineModel | None:
    """Fit a model where ``anchor + prediction`` is the log of the next total. Return None without training data.

    Recent totals are extrapolated at the average of the country's growth rate and the global rate.
    The baseline (``anchor``) is their median, which is robust to a single outlier year, or the last total
    if that has lower training error. A regression is then fitted to the baseline's residuals.
    """
    global_growth = train_df.selectExpr(
        f"avg({clip_sql('own_growth', -0.5, 0.5)})"
    ).first()[0]
    if global_growth is None:
        return None
    derived_cols = {"growth": f"(own_growth + {sql_double(global_growth)}) / 2"}
    derived_cols |= {
        f"carried_{n}": f"level_{n} + growth * age_{n}" for n in range(RECENT_TOTALS)
    }
    extrapolated = train_df.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in derived_cols.items())
    )

    baselines = (
        "greatest(least(carried_0, carried_1), least(greatest(carried_0, carried_1), carried_2))",
        "level_0",
    )
    errors = extrapolated.selectExpr(
        *(f"avg(least(abs(outcome - {baseline}), 0.5))" for baseline in baselines)
    ).first()
    baseline = min(zip(errors, baselines))[1]

    def clipped_residual_sql(level: str) -> str:
        return clip_sql(f"{level} - {baseline}", -MAX_RESIDUAL, MAX_RESIDUAL)

    terms = [clipped_residual_sql(f"carried_{n}") for n in range(RECENT_TOTALS)]
    terms.append(clip_sql("own_growth", -MAX_RESIDUAL, MAX_RESIDUAL))
    labelled = extrapolated.withColumn(
        "label", expr(clipped_residual_sql("outcome"))
    ).drop(*derived_cols)
    return fit_linear(
        labelled,
        terms,
        LinearRegression(solver="normal", fitIntercept=False),
        **derived_cols,
        anchor=baseline,
    )


def impute_poverty_gap(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the poverty gap from the other indicators for each country-year with income data.

    The model is a linear spline in log income plus the other indicators, which are mean-imputed where
    missing. A ridge penalty shrinks it towards a straight line when there is little training data.
    Years divisible by five are held out; the model and its holdout error are saved.
    """
    indicators = (
        Feeds.read(spark, data_dir)
        .figures(INDICATOR_COLUMNS)
        .where("ny_gdp_pcap_cd > 0")
    )
    covariates = ["sp_dyn_le00_in", "se_sec_enrr", "si_pov_gini", "sl_uem_totl_zs"]
    features = materialize(
        indicators.selectExpr(
            *KEYS,
            "si_pov_gaps AS observed",
            "CASE WHEN si_pov_gaps IS NULL THEN 'impute' WHEN year % 5 = 0 THEN 'test' ELSE 'train' END AS role",
            "ln(ny_gdp_pcap_cd) AS log_income",
            *covariates,
        )
    )
    train_df = features.where("role = 'train'").withColumn(
        "label", expr(clip_sql("observed", 0, 100))
    )
    scaling = Scaling.of(train_df, ["log_income", *covariates])
    output_cols = (*KEYS, "observed", "role")
    if not scaling.n_rows:
        return features.selectExpr(*output_cols, "double(NULL) AS predicted")

    income = scaling.z_score("log_income")
    terms = [
        income,
        *(f"greatest(0D, {income} - {sql_double(knot)})" for knot in INCOME_KNOTS),
    ]
    terms += [clip_sql(scaling.z_score(name), -3, 3) for name in covariates]
    mean, slope, variance = train_df.selectExpr(
        "avg(label)", f"covar_pop(label, {income})", "var_pop(label)"
    ).first()
    baseline = f"{sql_double(mean)} + {sql_double(slope)} * {income}"
    # Spark divides the penalty by the standard deviation of the label, which here is the linear baseline's residual.
    penalty = (
        PRIOR_ROWS
        / scaling.n_rows
        * math.sqrt(max(variance - slope**2, float_info.epsilon))
    )
    residuals = train_df.withColumn("label", col("label") - expr(baseline))
    model = fit_linear(
        residuals,
        terms,
        LinearRegression(solver="normal", regParam=penalty),
        line=baseline,
    )
    imputed = model.transform(features).selectExpr(
        *output_cols, f"{clip_sql('line + prediction', 0, 100)} AS predicted"
    )
    report = imputed.where("role = 'test'").selectExpr(
        "count(*) AS n_held_out",
        "avg(abs(predicted - observed)) AS mean_absolute_error",
    )
    _store_model_and_report(
        model,
        report,
        f"{output_folder(spark, output, 'impute_poverty_gap')}/poverty_gap",
    )
    return imputed


def classify_income_level(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each registered country's income level from its latest income.

    Uses a nearest-centroid classifier on log income. Each country is excluded from its own class mean,
    so an incorrect label cannot leak into its prediction and the saved accuracy is a leave-one-out
    estimate. The class means over all countries are saved as the model for classifying new countries.
    """
    feeds = Feeds.read(spark, data_dir)
    incomes = latest_year(feeds.figures({"income": INCOME}).where("income > 0"))
    countries = materialize(
        incomes.join(feeds.countries, "country").select(
            "country", "income", "income_level"
        )
    )
    by_level = countries.where("income_level IS NOT NULL").groupBy("income_level")
    class_stats = collect_at_most(
        by_level.agg(count("*"), expr("avg(ln(income))")), MAX_LABELS, "income levels"
    )
    predictions = countries.withColumn(
        "predicted_level", _nearest_leave_one_out_label(class_stats)
    )

    output_dir = (
        f"{output_folder(spark, output, 'classify_income_level')}/income_levels"
    )
    schema = "income_level string, n_countries bigint, mean_log_income double"
    store_parameters(spark, class_stats, schema, f"{output_dir}/model")
    accuracy = predictions.where("income_level IS NOT NULL").selectExpr(
        "count(*) AS n_labelled",
        "avg(int(income_level <=> predicted_level)) AS held_out_accuracy",
    )
    store_report(accuracy, f"{output_dir}/fit_report")
    return predictions


def _nearest_leave_one_out_label(class_stats: Sequence[Row]) -> Column:
    """Return the label with the nearest leave-one-out class mean, given ``(label, size, mean)`` rows."""
    if not class_stats:
        return lit(None).cast("string")
    candidates = []
    for label, size, mean in class_stats:
        n_others = size - col("income_level").eqNullSafe(label).cast("int")
        # Excluding a value from a mean of n values scales its distance to the mean by n / (n - 1).
        distance = F.abs(log("income") - mean) * size / n_others
        candidates.append(
            when(n_others > 0, struct(distance.alias("gap"), lit(label).alias("label")))
        )
    return array_min(array(*candidates))["label"]


def _store_model_and_report(
    model: PipelineModel, report: DataFrame, output_dir: str
) -> None:
    save_model = partial(model.write().overwrite().save, f"{output_dir}/model")
    run_concurrently(
        report.sparkSession,
        [save_model, partial(store_report, report, f"{output_dir}/fit_report")],
    )
