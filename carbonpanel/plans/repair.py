"""Repair the data quality issues that audits find in the emission feed, and record each correction."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least, when

from carbonpanel.functions.numbers import finite
from carbonpanel.operators.clean import with_country
from carbonpanel.operators.codes import with_registered_code
from carbonpanel.operators.measures import finite_sums
from carbonpanel.operators.series import neighbouring_medians
from carbonpanel.sinks.parquet import write_table, write_years
from carbonpanel.sources.feeds import Feeds
from carbonpanel.vocabulary import KEYS, MEASURES
from carbonpanel.workspace import materialize, output_folder

KILOGRAMS_PER_TONNE = 1000
# A code's total may be in kilograms if it exceeds its country's preceding and following medians by this factor.
SUSPECT_RATIO = 30
# Convert it only if that brings the country's yearly total within this factor of those medians.
PLAUSIBLE_RATIO = 3
MIN_YEARS_TO_INFER_UNIT = 5


def sum_by_reported_code(reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum each measure by ``sent_code`` and year, excluding exact duplicates; ``raw_<measure>`` includes them.

    ``country`` is the matching registered code, falling back to the reported code.
    """
    deduplicated_df = reports.groupBy(*reports.columns).agg(
        count("*").alias("n_copies")
    )
    sums_df = deduplicated_df.groupBy(*KEYS).agg(
        *finite_sums(MEASURES),
        *(
            F.sum(finite(col(name)) * col("n_copies")).alias(f"raw_{name}")
            for name in MEASURES
        ),
        expr("count(*) AS n_reports"),
        expr("sum(n_copies - 1) AS n_copies_dropped"),
    )
    code_cols = {
        "sent_code": col("country"),
        "country": coalesce("registered_code", "country"),
    }
    return (
        with_registered_code(sums_df, countries)
        .withColumns(code_cols)
        .drop("registered_code")
    )


def infer_units(sums_df: DataFrame) -> DataFrame:
    """Add ``unit``, the divisor for each reported code and year: 1 for tonnes, 1000 for kilograms.

    Units are inferred per code, since one spelling of a country may be reported in kilograms and another in tonnes.
    A sustained increase is close to either the preceding or following median, so it is not rescaled however large.
    """
    yearly_df = (
        with_country(sums_df)
        .groupBy(*KEYS)
        .agg(F.sum("total").alias("level"))
        .where("level > 0")
    )
    medians = neighbouring_medians("level")
    n_years = count("*").over(Window.partitionBy("country")).alias("n_years")
    baseline_df = yearly_df.select(
        *KEYS, least(*medians).alias("low"), greatest(*medians).alias("high"), n_years
    )
    divisor = when(
        col("total") > SUSPECT_RATIO * col("high"), KILOGRAMS_PER_TONNE
    ).otherwise(1)
    converted_total = F.sum(col("total") / divisor).over(Window.partitionBy(*KEYS))
    is_plausible = converted_total.between(
        col("low") / PLAUSIBLE_RATIO, col("high") * PLAUSIBLE_RATIO
    )
    joined_df = sums_df.join(
        baseline_df.where(col("n_years") >= MIN_YEARS_TO_INFER_UNIT), list(KEYS), "left"
    )
    return joined_df.select(
        *sums_df.columns, when(is_plausible, divisor).otherwise(1).alias("unit")
    )


def list_corrections(sums_df: DataFrame) -> DataFrame:
    """Return one row per correction and measure, with the reported code's ``before`` and ``after`` sums.

    Corrections apply in the order ``copies``, ``kilograms``, ``recoded``. Recoding leaves the value unchanged and
    reassigns it from ``sent_code`` to ``country``.
    """

    def build_stack_args(name: str) -> str:
        return f"""'{name}', 'copies', n_copies_dropped > 0, raw_{name}, {name},
                   '{name}', 'kilograms', unit > 1, {name}, {name} / unit,
                   '{name}', 'recoded', sent_code != country, {name} / unit, {name} / unit"""

    stack_args = ", ".join(map(build_stack_args, MEASURES))
    stack_sql = f"stack({3 * len(MEASURES)}, {stack_args}) AS (measure, kind, applies, before, after)"
    return (
        sums_df.selectExpr(*KEYS, "sent_code", stack_sql)
        .where("applies AND before IS NOT NULL")
        .drop("applies")
    )


def repair_emission_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed's yearly sums after deduplicating, fixing country codes and converting kilograms to tonnes.

    The source feed is not modified. The ``emission_corrections`` table traces the repaired sums back to the raw ones.
    Returns the repaired rows, each with counts of the corrections applied.
    """
    feeds = Feeds.read(spark, data_dir)
    output = output_folder(spark, output, "repair_emission_sums")
    sums_df = materialize(
        infer_units(
            materialize(sum_by_reported_code(feeds.emission_rows, feeds.countries))
        )
    )
    write_table(
        list_corrections(sums_df).hint("rebalance"), f"{output}/emission_corrections"
    )
    repaired_df = sums_df.groupBy(*KEYS).agg(
        *(expr(f"sum({name} / unit) AS {name}") for name in MEASURES),
        expr("sum(n_reports) AS n_reports"),
        expr("sum(n_copies_dropped) AS n_copies_dropped"),
        expr("sum(IF(sent_code != country, n_reports, 0)) AS n_recoded"),
        expr("max(unit) > 1 AS rescaled"),
    )
    return write_years(repaired_df, f"{output}/repaired_emissions").read()
