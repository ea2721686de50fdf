"""Convergence clubs by the log-t method of Phillips and Sul (Econometrica, 2007).

A group converges if the relative variance of its members' paths shrinks fast enough. The test needs only the
group's sufficient statistics (its *sums*): its size and the yearly sum and sum of squares of its paths. These are
additive, so cumulative sums in rank order test every candidate core at once, and one more pass tests every other
country against the chosen core. Each club takes a fixed number of passes, and only sums are collected to the driver.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    expr,
    percentile,
    sort_array,
    struct,
)

from carbonpanel.functions.literals import sql_double, sql_list
from carbonpanel.operators.bounded import local_table
from carbonpanel.operators.clean import with_column_evaluated_once
from carbonpanel.operators.ordering import PrefixScan, add_row_numbers
from carbonpanel.operators.skew import lookup_join
from carbonpanel.operators.years import Years, distinct_years, select_years
from carbonpanel.sources.feeds import Feeds, join_copartitioned
from carbonpanel.vocabulary import KEYS, POPULATION
from carbonpanel.workspace import materialize

MIN_YEARS = 6
# The one-sided 5% critical value of the t statistic, and the fraction of early years trimmed from the regression.
CRITICAL_T = -1.65
TRIM_FRACTION = 0.3
# While a club fails the test, its admission threshold (1 + the required t statistic) is multiplied by this factor.
TIGHTENING_FACTOR = 1.1

_VARIANCE_EPSILON = 1e-12


def emission_convergence_clubs(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Cluster countries into clubs whose per capita emissions converge to a common path.

    Paths cover the selected ``years``, by default every year in which any country has data. Returns one row per
    country with per capita emissions. Its ``status`` is ``member``, ``divergent`` or ``too_few_years``.
    ``club`` is numbered from 1 for the highest path; ``log_t`` and ``speed`` are the club's test statistic and rate of
    convergence. ``start_per_head`` and ``end_per_head`` are the endpoints of the country's smoothed path, in tonnes.
    """
    feeds = Feeds.read(spark, data_dir)
    panel = join_copartitioned(
        feeds.figures({"population": POPULATION}), feeds.yearly()
    ).where("population > 0 AND total > 0")
    # Relative paths need positive values, so use log1p of kilograms per capita.
    levels = materialize(
        select_years(panel, years).selectExpr(
            *KEYS, "log1p(1000 * total / population) AS level"
        )
    )
    panel_years = distinct_years(levels)
    ranked = add_row_numbers(
        smooth_paths(levels, panel_years), [desc("final_level"), "country"], "rank"
    )
    # With fewer years than the test needs, every path is null.
    return (
        ClubSearch(spark, max(len(panel_years), MIN_YEARS))
        .assign(ranked)
        .selectExpr(
            "country",
            "CASE WHEN path IS NULL THEN 'too_few_years' WHEN club IS NULL THEN 'divergent' ELSE 'member' END AS status",
            "club",
            "n_members",
            "log_t",
            "speed",
            "expm1(get(path, 0)) / 1000 AS start_per_head",
            "expm1(final_level) / 1000 AS end_per_head",
        )
    )


def smooth_paths(levels: DataFrame, years: list[int]) -> DataFrame:
    """Return each country's smoothed ``path`` over ``years``, or null with fewer than ``MIN_YEARS`` observations.

    A rolling median removes outliers, then a kernel-weighted average smooths the series and fills the gaps.
    """
    rolling_window = Window.partitionBy("country").orderBy("year").rowsBetween(-2, 2)
    despiked = levels.withColumn("level", percentile("level", 0.5).over(rolling_window))
    series = despiked.groupBy("country").agg(
        expr("sort_array(collect_list(struct(year, level))) AS series")
    )
    weight = "pow(1 + pow(double(known.year) - at, 2), -2)"
    weighted_sum, total_weight = (
        _array_sum_sql(f"transform(series, known -> {term})")
        for term in (f"known.level * {weight}", weight)
    )
    path = f"IF(size(series) >= {MIN_YEARS}, transform(array{sql_list(years)}, at -> {weighted_sum} / {total_weight}), NULL)"
    return series.selectExpr(
        "country", f"{path} AS path", "try_element_at(path, -1) AS final_level"
    )


@dataclass(frozen=True)
class ClubSearch:
    """Finds clubs among paths of ``n_years`` years. A group's sums are one array: size, sums, sums of squares."""

    spark: SparkSession
    n_years: int

    def assign(self, ranked: DataFrame) -> DataFrame:
        """Add ``club``, ``n_members``, ``log_t`` and ``speed`` to countries ranked by ``rank``, highest ``path`` first.

        Each new group is merged into the previous club if their union still converges.
        """
        country_sums = (
            "concat(array(1D), path, transform(path, level -> level * level)) AS own"
        )
        countries = ranked.selectExpr("*", country_sums, "int(NULL) AS group_no")
        clubs = []
        club_by_group = []
        while core := self._find_core(
            unassigned := countries.where("group_no IS NULL AND path IS NOT NULL")
        ):
            in_core, core_sums = core
            # The grade is the number of times the admission threshold can be tightened without excluding the country.
            grade = f"floor(log({TIGHTENING_FACTOR}D, 1 + {self.log_t(_core_with_candidate_sql(_array_literal_sql(core_sums)))}.log_t))"
            min_grade, sums = self._admit(
                unassigned.where(f"NOT {in_core}"), grade, core_sums
            )
            is_member = f"path IS NOT NULL AND ({in_core} OR {grade} >= {min_grade})"
            group_no = expr(
                f"coalesce(group_no, IF({is_member}, {len(club_by_group)}, NULL))"
            )
            countries = materialize(countries.withColumn("group_no", group_no))
            if clubs and self._test([clubs[-1] + sums])[0].log_t > CRITICAL_T:
                sums = sums + clubs.pop()
            clubs.append(sums)
            club_by_group.append(len(clubs))
        club_stats = [
            (int(sums[0]), *result) for sums, result in zip(clubs, self._test(clubs))
        ]
        rows = (
            (group_no, club, *club_stats[club - 1])
            for group_no, club in enumerate(club_by_group)
        )
        groups = local_table(
            self.spark,
            rows,
            "group_no int, club int, n_members bigint, log_t double, speed double",
        )
        return lookup_join(countries, groups, ["group_no"], "left")

    def log_t(self, sums: str) -> str:
        """Build SQL for a struct of a group's ``log_t`` statistic and convergence ``speed``, given its sums."""
        first_period = max(1, int(TRIM_FRACTION * self.n_years)) + 1
        log_periods = np.log(np.arange(first_period, self.n_years + 1))
        x = f"(ln({first_period} + i) - {sql_double(log_periods.mean())})"
        xx = sql_double(len(log_periods) * log_periods.var())
        relative_variance = f"greatest(sums[0] * sums[{self.n_years} + t] / pow(sums[t], 2) - 1, {sql_double(_VARIANCE_EPSILON)})"
        bindings = {
            "sums": sums,
            "spread": f"transform(sequence({first_period}, {self.n_years}), t -> {relative_variance})",
            "y": f"transform(spread, (value, i) -> -ln(value) - 2 * ln(ln({first_period} + i)))",
            "mean_y": f"{_array_sum_sql('y')} / {len(log_periods)}",
            "slope": f"{_array_sum_sql(f'transform(y, (value, i) -> value * {x})')} / {xx}",
            "errors": f"transform(y, (value, i) -> value - mean_y - slope * {x})",
            # Identical paths have already converged, so their speed is zero.
            "speed": f"IF(array_max(spread) <= {sql_double(_VARIANCE_EPSILON)}, 0D, slope / 2)",
        }
        # Use the Newey-West variance with one lag, since the residuals of a smooth series are autocorrelated.
        residual_products = _array_sum_sql(
            "transform(errors, (error, i) -> error * (error + coalesce(get(errors, i - 1), 0D)))"
        )
        statistic = f"2 * speed / sqrt(greatest({residual_products} / {len(log_periods) - 2}, 1e-18) / {xx})"
        result = f"named_struct('log_t', {statistic}, 'speed', speed)"
        for name, value in reversed(bindings.items()):
            result = f"transform(array({value}), {name} -> {result})[0]"
        return result

    def _find_core(self, unassigned: DataFrame) -> tuple[str, np.ndarray] | None:
        """Find the first adjacent pair that converges and extend it in rank order to maximise the log-t statistic.

        Each added country must also pass individually against the members before it, so that a large core cannot
        mask its divergence. Returns a SQL predicate for the core's countries and its sums, or None if no pair converges.
        """
        exploded = unassigned.selectExpr("rank", "posexplode(own) AS (place, own)")
        scanned = PrefixScan(
            ["place"], ["rank"], sums=["own"], previous=["own", "rank"]
        ).by_slices(exploded)
        sum_columns = ("own", "own_before", "own_previous")
        ordered = sort_array(collect_list(struct("place", *sum_columns)))
        prefix_sums = materialize(
            scanned.groupBy("rank", "rank_previous").agg(
                *(ordered[name].alias(name) for name in sum_columns)
            )
        )

        converges = (
            f"{self.log_t(_add_arrays_sql('own_previous', 'own'))}.log_t > {CRITICAL_T}"
        )
        seed_pair = (
            prefix_sums.where(f"rank_previous IS NOT NULL AND {converges}")
            .orderBy("rank")
            .first()
        )
        if seed_pair is None:
            return None
        core = _add_arrays_sql(
            "own_before",
            _array_literal_sql(
                np.subtract(seed_pair.own_previous, seed_pair.own_before)
            ),
        )
        candidate_t, group_t = (
            f"{self.log_t(sums)}.log_t"
            for sums in (_core_with_candidate_sql(core), _add_arrays_sql(core, "own"))
        )
        failures = prefix_sums.where(
            f"IF(rank > {seed_pair.rank}, {candidate_t} < 0 OR {group_t} <= {CRITICAL_T}, false)"
        )
        if failure := failures.select("rank").orderBy("rank").first():
            prefix_sums = prefix_sums.where(f"rank < {failure.rank}")
        cores = prefix_sums.where(f"rank >= {seed_pair.rank}").selectExpr(
            f"{group_t} AS log_t", "rank", _add_arrays_sql(core, "own")
        )
        _, last_rank, sums = cores.orderBy(desc("log_t"), "rank").first()
        return f"(rank BETWEEN {seed_pair.rank_previous} AND {last_rank})", np.array(
            sums
        )

    def _admit(
        self, candidates: DataFrame, grade: str, core_sums: np.ndarray
    ) -> tuple[int | str, np.ndarray]:
        """Return the lowest grade cutoff at which the core and the admitted candidates converge, and their sums."""
        graded = with_column_evaluated_once(candidates, "grade", expr(grade)).where(
            "grade >= 0"
        )
        exploded = graded.selectExpr("grade", "posexplode(own) AS (place, own)")
        by_grade = exploded.groupBy("grade", "place").sum("own").collect()
        grades = ["NULL", *sorted({row.grade for row in by_grade}, reverse=True)]
        grade_sums = np.reshape(
            [total for *_, total in sorted(by_grade)], (-1, len(core_sums))
        )[::-1]
        sums = np.cumsum([core_sums, *grade_sums], axis=0)
        cutoff_index = max(
            (
                index
                for index, club in enumerate(self._test(sums))
                if club.log_t > CRITICAL_T
            ),
            default=0,
        )
        return grades[cutoff_index], sums[cutoff_index]

    def _test(self, groups: Iterable[np.ndarray]) -> list[Row]:
        sums_df = local_table(
            self.spark, ([list(sums)] for sums in groups), "own array<double>"
        )
        return [result for result, in sums_df.selectExpr(self.log_t("own")).collect()]


def _array_literal_sql(values: np.ndarray) -> str:
    return f"array({', '.join(map(sql_double, values))})"


def _add_arrays_sql(left: str, right: str) -> str:
    return f"zip_with({left}, {right}, (a, b) -> a + b)"


def _core_with_candidate_sql(core: str) -> str:
    """Build SQL for the combined sums of a candidate country and a core reweighted to count as two countries.

    Reweighting preserves the core's mean and variance. At full weight, a large core would mask any single
    country's divergence.
    """
    return f"transform(array({core}), core -> zip_with(own, core, (a, b) -> a + 2 * b / core[0]))[0]"


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0D, (total, value) -> total + value)"
