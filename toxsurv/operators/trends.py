"""Trend jobs: annual case counts, growth metrics, strata, rankings and segmented regression.

The heavy step is always one scan of the visits with a partial aggregate to (class, year) or
(stratum, year); everything after that works on a grid bounded by the class lists and the calendar.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxsurv.functions.cleaning import round_half_even
from toxsurv.operators.grids import growth, month_fill, rank_within, zero_fill

DEFAULT_LAST_N_YEARS = 3
BREAK_MONTH = "2020-03-01"


def _case_rows(enriched: DataFrame, class_col: str, flag_col: str) -> DataFrame:
    return enriched.filter(F.col(flag_col) & F.col("year").isNotNull() & F.col(class_col).isNotNull())


# What the trends and strata tell visits apart by, besides the dimensions of the strata.
TREND_LABELS = ["year", "is_admitted", "is_intoxication", "drug_class", "is_mental_health", "mental_health_class"]


def visit_groups(enriched: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Enriched visits with the same labels (and ``by`` columns) as one row, ``n_visits`` saying how many they are.

    Analyses that take ``weight="n_visits"`` give the same results from these few rows as from the visits.
    """
    return enriched.groupBy(*TREND_LABELS, *by).agg(F.count(F.lit(1)).alias("n_visits"))


def _visits(weight: str | None, where: F.Column | None = None) -> F.Column:
    """The number of visits, or of those that meet ``where``: a row is one visit, or as many as its ``weight`` says."""
    if weight is None:
        return F.count(F.lit(1)) if where is None else F.count_if(where)
    n = F.col(weight)
    return F.coalesce(F.sum(n if where is None else F.when(where, n)), F.lit(0))


def visit_class_year_counts(enriched: DataFrame) -> DataFrame:
    """One aggregate of the visits shared by the poisoning and the mental-health analyses.

    Per (year, drug class, mental-health class): poisoning cases, admitted poisoning cases and mental-health
    visits. Its size is bounded by the class lists and the calendar; ``visit_trend_annual`` turns it into
    the annual tables of all three analyses in one pass over the visits.
    """
    cases, mh = F.col("is_intoxication"), F.col("is_mental_health")
    kept = enriched.filter(F.col("year").isNotNull() & (cases | mh))
    return kept.groupBy("year", "drug_class", "mental_health_class").agg(
        F.count_if(cases).alias("_cases"), F.count_if(cases & F.col("is_admitted")).alias("_admitted"),
        F.count_if(mh).alias("_mh"))


def annual_counts(enriched: DataFrame, class_col: str = "drug_class", flag_col: str = "is_intoxication",
                  admitted_only: bool = False, weight: str | None = None) -> DataFrame:
    """Cases per class and year, zero-filled over the classes and years that have any case."""
    kept = _case_rows(enriched, class_col, flag_col)
    if admitted_only:
        kept = kept.filter(F.col("is_admitted"))
    counts = kept.groupBy(class_col, "year").agg(_visits(weight).alias("n_cases"))
    return zero_fill(counts, [class_col], "year", "n_cases")


# The visit trend analyses: (analysis, scope, class column, its count in ``visit_class_year_counts``).
VISIT_TRENDS = [
    ("poisoning", "all", "drug_class", "_cases"),
    ("poisoning", "admitted", "drug_class", "_admitted"),
    ("mental_health", "all", "mental_health_class", "_mh"),
]


def visit_trend_annual(enriched: DataFrame) -> DataFrame:
    """Annual counts of every visit trend analysis from one read of the visits.

    Columns analysis, scope, class, year, n_cases. Each (analysis, scope) is zero-filled over its own
    classes and years, as if computed separately.
    """
    counts = visit_class_year_counts(enriched)
    rows = F.explode(F.array(*[
        F.struct(F.lit(a).alias("analysis"), F.lit(sc).alias("scope"), F.col(c).alias("class"), F.col(n).alias("n"))
        for a, sc, c, n in VISIT_TRENDS]))
    long = counts.select("year", rows.alias("_r")).select("_r.*", "year")
    summed = long.groupBy("analysis", "scope", "class", "year").agg(
        F.sum(F.when(F.col("class").isNotNull(), F.col("n"))).alias("n_cases")).filter(F.col("n_cases") > 0)
    return zero_fill(summed, ["analysis", "scope", "class"], "year", "n_cases", within=["analysis", "scope"])


def visit_trend_metrics(enriched: DataFrame, n_years: int = DEFAULT_LAST_N_YEARS) -> DataFrame:
    """Unrounded trend metrics of every visit analysis, keyed by (analysis, scope, class)."""
    return trend_metrics(visit_trend_annual(enriched), "class", n_years, group_cols=["analysis", "scope"])


def scoped_annual_counts(enriched: DataFrame, class_col: str = "drug_class",
                         flag_col: str = "is_intoxication", weight: str | None = None) -> DataFrame:
    """Annual counts for scope ``all`` and scope ``admitted`` from a single aggregate.

    Each scope is zero-filled over its own classes and years, as if computed separately.
    """
    kept = _case_rows(enriched, class_col, flag_col)
    counts = kept.groupBy(class_col, "year").agg(
        _visits(weight).alias("all"), _visits(weight, F.col("is_admitted")).alias("admitted")
    )
    long = counts.unpivot([class_col, "year"], ["all", "admitted"], "scope", "n_cases").filter(F.col("n_cases") > 0)
    return zero_fill(long, ["scope", class_col], "year", "n_cases", within=["scope"])


def trend_metrics(annual: DataFrame, class_col: str = "drug_class", n_years: int = DEFAULT_LAST_N_YEARS,
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """Per class over the last ``n_years`` years of a zero-filled annual table.

    total and mean over kept years (zeros count); year-on-year growth, null after a zero year; its mean over
    defined values (null if none, 0 with one year); compound annual growth, 0 when the first count is 0 or
    fewer than two years are kept.
    """
    part = [*group_cols, class_col]
    newest_first = Window.partitionBy(*part).orderBy(F.desc("year"))
    oldest_first = Window.partitionBy(*part).orderBy("year")
    kept = (annual.withColumn("_r", F.row_number().over(newest_first)).filter(F.col("_r") <= n_years)
            .withColumn("_prev", F.lag("n_cases").over(oldest_first)))
    kept = kept.withColumn("_yoy", growth(F.col("n_cases"), F.col("_prev")))
    agg = kept.groupBy(*part).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("n_years"),
        F.sum("n_cases").cast("long").alias("total_cases"),
        F.min_by("n_cases", "year").alias("_first"),
        F.max_by("n_cases", "year").alias("_last"),
        F.array_sort(F.collect_list(F.when(F.col("_prev").isNotNull(), F.struct("year", "_yoy")))).alias("_yoys"),
        F.avg("_yoy").alias("_mean_yoy"),
    )
    k = F.col("n_years")
    cagr = F.when((k < 2) | (F.col("_first") == 0), F.lit(0.0)).otherwise(
        (F.pow(F.col("_last") / F.col("_first"), F.lit(1.0) / (k - 1)) - 1) * 100
    )
    return agg.select(
        *part, "first_year", "last_year", "n_years", "total_cases",
        (F.col("total_cases") / k).alias("mean_cases"),
        F.transform("_yoys", lambda x: x["_yoy"]).alias("yoy_growth"),
        F.when(k == 1, F.lit(0.0)).otherwise(F.col("_mean_yoy")).alias("mean_yoy_growth"),
        cagr.alias("cagr"),
    )


def trend_summary(metrics: DataFrame, class_col: str = "drug_class", group_cols: Sequence[str] = ()) -> DataFrame:
    """Metrics rounded half-to-even to 1 decimal, ranked by unrounded mean growth within each group."""
    ranked = rank_within(metrics, group_cols, "mean_yoy_growth", class_col)
    return ranked.select(
        *group_cols, class_col, "total_cases",
        round_half_even("mean_cases", 1).alias("mean_cases"),
        round_half_even("mean_yoy_growth", 1).alias("mean_yoy_growth"),
        round_half_even("cagr", 1).alias("cagr"),
        F.col("rank").cast("int").alias("rank"),
    )


def poisoning_trend_metrics(enriched: DataFrame, n_years: int = DEFAULT_LAST_N_YEARS,
                            weight: str | None = None) -> DataFrame:
    """Unrounded trend metrics by detailed drug class for scopes ``all`` and ``admitted``."""
    annual = scoped_annual_counts(enriched, weight=weight)
    return trend_metrics(annual, "drug_class", n_years, group_cols=["scope"])


def mental_health_trend_metrics(enriched: DataFrame, n_years: int = DEFAULT_LAST_N_YEARS,
                                weight: str | None = None) -> DataFrame:
    annual = annual_counts(enriched, "mental_health_class", "is_mental_health", weight=weight)
    return trend_metrics(annual, "mental_health_class", n_years).withColumn("scope", F.lit("all"))


def poisoning_trends(enriched: DataFrame, n_years: int = DEFAULT_LAST_N_YEARS, weight: str | None = None) -> DataFrame:
    return trend_summary(poisoning_trend_metrics(enriched, n_years, weight), "drug_class", ["scope"])


def mental_health_trends(enriched: DataFrame, n_years: int = DEFAULT_LAST_N_YEARS,
                         weight: str | None = None) -> DataFrame:
    return trend_summary(mental_health_trend_metrics(enriched, n_years, weight), "mental_health_class", ["scope"])


def class_year_matrix(annual: DataFrame, class_col: str, group_cols: Sequence[str] = (),
                      years: Sequence[int] | None = None) -> DataFrame:
    """Wide form of an annual table: one row per class, one column per year (``years`` when known)."""
    grouped = annual.groupBy(*group_cols, class_col)
    wide = grouped.pivot("year", list(years)) if years is not None else grouped.pivot("year")
    return wide.agg(F.first("n_cases")).orderBy(*group_cols, class_col)


# ---- strata ---------------------------------------------------------------------------------------------

def stratum_year_counts(labelled: DataFrame, dimensions: Mapping[str, str],
                        flag_col: str = "is_intoxication", weight: str | None = None) -> DataFrame:
    """Cases per (dimension, stratum, year) from one partial aggregate over all dimension columns.

    Rows with a null year are kept (with 0 cases) so that every stratum seen among the visits is listed.
    """
    dim_cols = list(dimensions.values())
    case = F.col(flag_col) & F.col("year").isNotNull()
    pre = labelled.groupBy(*dim_cols, "year").agg(_visits(weight, case).alias("n_cases"))
    stacked = pre.select(
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("stratum"))
            for name, c in dimensions.items()
        ])).alias("_d"), "year", "n_cases",
    ).select("_d.dimension", "_d.stratum", "year", "n_cases").filter(F.col("stratum").isNotNull())
    return stacked.groupBy("dimension", "stratum", "year").agg(F.sum("n_cases").cast("long").alias("n_cases"))


def stratified_trends(stratum_counts: DataFrame, n_years: int = DEFAULT_LAST_N_YEARS,
                      only_with_cases: bool = False) -> DataFrame:
    """Per stratum over its own last ``n_years`` years with cases (gaps allowed, no zero-filling).

    A stratum without cases has 0 years and cases, null mean and growth 0, unless ``only_with_cases``.
    One pass over the counts: case years are ranked within the stratum among all its rows, the growth
    is taken between consecutive kept years, and strata without cases come out of the same aggregate.
    """
    part = ["dimension", "stratum"]
    is_case_year = F.col("year").isNotNull() & (F.col("n_cases") > 0)
    newest_cases_first = Window.partitionBy(*part).orderBy(is_case_year.desc(), F.desc("year"))
    rows = stratum_counts.withColumn("_kept", is_case_year & (F.row_number().over(newest_cases_first) <= n_years))
    rows = rows.withColumn("_prev", F.lag("n_cases").over(Window.partitionBy(*part, "_kept").orderBy("year")))
    kept = F.col("_kept")
    metrics = rows.groupBy(*part).agg(
        F.count_if(kept).cast("int").alias("n_years"),
        F.coalesce(F.sum(F.when(kept, F.col("n_cases"))), F.lit(0)).cast("long").alias("total_cases"),
        F.avg(F.when(kept, growth(F.col("n_cases"), F.col("_prev")))).alias("_mean_yoy"),
    )
    if only_with_cases:
        metrics = metrics.filter(F.col("n_years") > 0)
    return metrics.select(
        *part, "n_years", "total_cases",
        F.when(F.col("n_years") > 0, F.col("total_cases") / F.col("n_years")).alias("mean_cases"),
        F.when(F.col("n_years") <= 1, F.lit(0.0)).otherwise(F.coalesce("_mean_yoy", F.lit(0.0))).alias("mean_yoy_growth"),
    )


def stratum_annual_series(stratum_counts: DataFrame) -> DataFrame:
    """Cases per stratum and year, only years in which the stratum has cases."""
    return stratum_counts.filter(F.col("year").isNotNull() & (F.col("n_cases") > 0)).select(
        "dimension", "stratum", F.col("year").cast("int").alias("year"), "n_cases"
    )


def facility_heterogeneity(facility_trends: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Spread of facility growth (each rounded to 1 decimal): population SD and range; needs 2 facilities."""
    g = round_half_even("mean_yoy_growth", 1)
    agg = facility_trends.agg(
        F.count(F.lit(1)).alias("n_facilities"), F.stddev_pop(g).alias("_sd"), (F.max(g) - F.min(g)).alias("_range")
    )
    enough = F.col("n_facilities") >= 2
    return agg.select(
        "n_facilities",
        F.when(enough, F.col("_sd")).alias("sd_growth"),
        F.when(enough, F.col("_range")).alias("range_growth"),
        F.coalesce(enough & (F.col("_sd") > threshold), F.lit(False)).alias("is_substantial"),
    )


# ---- rankings -------------------------------------------------------------------------------------------

# Growth in percent above which a class counts as a growth driver, per analysis.
GROWTH_THRESHOLDS = {"poisoning": 10.0, "mental_health": 5.0}


def growth_drivers(metrics: DataFrame, thresholds: Mapping[str, float] = GROWTH_THRESHOLDS) -> DataFrame:
    """Per analysis: high growth (above its threshold) or high volume (above its 75th percentile of total cases).

    ``metrics`` has analysis, class, total_cases and mean_yoy_growth, one row per class of each analysis.
    """
    w = Window.partitionBy("analysis")
    threshold = F.try_element_at(F.create_map(*[F.lit(x) for kv in thresholds.items() for x in kv]), F.col("analysis"))
    return metrics.select(
        "analysis", "class", "total_cases", "mean_yoy_growth",
        F.coalesce(F.col("mean_yoy_growth") > threshold, F.lit(False)).alias("is_high_growth"),
        (F.col("total_cases") > F.percentile("total_cases", 0.75).over(w)).alias("is_high_volume"),
        F.percentile("total_cases", 0.5).over(w).alias("median_volume"),
    )


def top_volume_series(annual: DataFrame, class_col: str = "drug_class", top_n: int = 8) -> DataFrame:
    """Annual rows of the ``top_n`` classes with most cases over all years, with the class rank.

    The class totals and their ranking are windows over the annual table itself (classes by years), so
    the visits are read once.
    """
    with_total = annual.withColumn("_total", F.sum("n_cases").over(Window.partitionBy(class_col)))
    ranked = with_total.withColumn(
        "rank", F.dense_rank().over(Window.orderBy(F.desc_nulls_last("_total"), F.asc(class_col))))
    return ranked.filter(F.col("rank") <= top_n).select(
        class_col, F.col("year").cast("int").alias("year"), "n_cases", F.col("rank").cast("int").alias("rank")
    )


RANKED_METRICS = ["total_cases", "mean_cases", "mean_yoy_growth", "cagr"]


def trend_rankings(metrics: DataFrame, class_col: str = "drug_class") -> DataFrame:
    """Every class ranked under each trend metric: 1 for the highest value, nulls last, ties by name."""
    values = metrics.select(class_col, *[F.col(m).cast("double").alias(m) for m in RANKED_METRICS])
    ranked = rank_within(values.unpivot([class_col], RANKED_METRICS, "metric", "value"), ["metric"], "value", class_col)
    return ranked.select("metric", class_col, "value", F.col("rank").cast("int").alias("rank"))


def facility_month_cases(enriched: DataFrame) -> DataFrame:
    """Poisoning cases per facility and month (first day as ``_m``), without the months that have none."""
    kept = enriched.filter(F.col("is_intoxication") & F.col("year").isNotNull() & F.col("month").isNotNull()
                           & F.col("facility_id").isNotNull())
    return kept.groupBy("facility_id", F.make_date("year", "month", F.lit(1)).alias("_m")).agg(F.count(F.lit(1)).alias("n_cases"))


def facility_alerts(enriched: DataFrame) -> DataFrame:
    """Facilities and months with more poisoning cases than the months before lead one to expect."""
    return alerts_from_counts(facility_month_cases(enriched))


def alerts_from_counts(counts: DataFrame, months: int = 12, deviations: float = 3.0) -> DataFrame:
    """The alerts for the ``facility_month_cases`` of a whole table.

    The limit is the mean of the preceding ``months`` plus ``deviations`` times their population standard deviation. The
    first ``months`` of the whole range have no limit and raise no alert.
    """
    in_order = Window.partitionBy("facility_id").orderBy("_m")
    before = in_order.rowsBetween(-months, -1)
    rows = month_fill(counts, ["facility_id"], "_m", "n_cases").withColumns({
        "_known": F.row_number().over(in_order) > months,
        "_mean": F.avg("n_cases").over(before), "_sd": F.stddev_pop("n_cases").over(before)})
    limit = F.when(F.col("_known"), F.col("_mean") + deviations * F.col("_sd"))
    # A count equal to the limit is no alert, whatever the rounding of the deviation.
    return rows.select("facility_id", F.date_format("_m", "yyyyMM").alias("year_month"), "n_cases",
                       F.when(F.col("_known"), F.col("_mean")).alias("expected"), limit.alias("upper_limit"),
                       F.coalesce(F.col("n_cases") - limit > 0.001, F.lit(False)).alias("is_alert"))


def growth_band(c: str = "mean_yoy_growth") -> F.Column:
    g = F.col(c)
    return F.when(g > 10, F.lit("above_10")).when(g < 0, F.lit("below_0")).otherwise(F.lit("between"))


def growth_comparison(scoped_metrics: DataFrame, class_col: str = "drug_class", top_n: int = 10) -> DataFrame:
    ranked = rank_within(scoped_metrics, ["scope"], "mean_yoy_growth", class_col).filter(F.col("rank") <= top_n)
    return ranked.select("scope", class_col, F.col("rank").cast("int").alias("rank"), "mean_yoy_growth",
                         "total_cases", growth_band().alias("band"))


def fastest_growing(candidates: DataFrame) -> DataFrame:
    """The top row per analysis by unrounded mean growth, nulls last, ties by name."""
    ranked = rank_within(candidates, ["analysis"], "mean_yoy_growth", "name").filter(F.col("rank") == 1)
    return ranked.select("analysis", "name", "mean_yoy_growth", "total_cases")


def case_comorbidity(enriched: DataFrame) -> DataFrame:
    """Mental-health classes among poisoning cases per year, zero-filled over classes and years present."""
    kept = enriched.filter(F.col("is_intoxication") & F.col("is_mental_health") & F.col("year").isNotNull()
                           & F.col("mental_health_class").isNotNull())
    counts = kept.groupBy("mental_health_class", "year").agg(F.count(F.lit(1)).alias("n_cases"))
    return zero_fill(counts, ["mental_health_class"], "year", "n_cases").select(
        "mental_health_class", F.col("year").cast("int").alias("year"), "n_cases")


def monthly_cases(enriched: DataFrame, class_col: str = "drug_class") -> DataFrame:
    """Poisoning cases ``n`` per class and month ``m``, zero-filled from the first to the last month with any case."""
    kept = enriched.filter(F.col("is_intoxication") & F.col("year").isNotNull() & F.col("month").isNotNull()
                           & F.col(class_col).isNotNull())
    counts = kept.groupBy(class_col, F.make_date("year", "month", F.lit(1)).alias("m")).agg(
        F.count(F.lit(1)).alias("n"))
    return month_fill(counts, [class_col], "m", "n")


def interrupted_trend(enriched: DataFrame, break_month: str = BREAK_MONTH, class_col: str = "drug_class") -> DataFrame:
    """Segmented least squares of monthly cases per class before and from the break month.

    Months run from the first to the last month with any case, zero-filled per class, t = 0, 1, ...
    """
    filled = monthly_cases(enriched, class_col)
    brk = F.to_date(F.lit(break_month))
    filled = filled.withColumns({
        "t": F.months_between("m", "_first").cast("int").cast("double"),
        "t0": F.months_between(brk, "_first").cast("int").cast("double"),
        "post": F.col("m") >= brk,
        "y": F.col("n").cast("double"),
    })
    pre, post = ~F.col("post"), F.col("post")

    def seg(cond, fn):
        return fn(F.when(cond, F.col("y")), F.when(cond, F.col("t")))

    agg = filled.groupBy(class_col).agg(
        F.count_if(pre).cast("int").alias("n_months_pre"),
        F.count_if(post).cast("int").alias("n_months_post"),
        seg(pre, F.regr_intercept).alias("_pi"), seg(pre, F.regr_slope).alias("_ps"),
        seg(post, F.regr_intercept).alias("_qi"), seg(post, F.regr_slope).alias("_qs"),
        F.first("t0").alias("_t0"),
    )
    ok_pre, ok_post = F.col("n_months_pre") >= 2, F.col("n_months_post") >= 2
    pi, ps = F.when(ok_pre, F.col("_pi")), F.when(ok_pre, F.col("_ps"))
    qi, qs = F.when(ok_post, F.col("_qi")), F.when(ok_post, F.col("_qs"))
    t0 = F.col("_t0")
    return agg.select(
        class_col, "n_months_pre", "n_months_post",
        pi.alias("pre_intercept"), ps.alias("pre_slope"), qi.alias("post_intercept"), qs.alias("post_slope"),
        ((qi + qs * t0) - (pi + ps * t0)).alias("level_change"), (qs - ps).alias("slope_change"),
    )


NO_INTENT = "Not recorded"


def intent_annual_counts(basic_cases: DataFrame) -> DataFrame:
    """Basic poisoning cases per intent and year, zero-filled, with each intent's share of the year's cases.

    ICD-9 cases and ICD-10 codes without a readable intent count as ``Not recorded``.
    """
    kept = basic_cases.filter(F.col("is_intoxication") & F.col("year").isNotNull()).withColumn(
        "intent", F.coalesce(F.col("intent"), F.lit(NO_INTENT)))
    counts = kept.groupBy("intent", "year").agg(F.count(F.lit(1)).alias("n_cases"))
    filled = zero_fill(counts, ["intent"], "year", "n_cases")
    year_total = F.sum("n_cases").over(Window.partitionBy("year"))
    return filled.select("intent", F.col("year").cast("int").alias("year"), "n_cases",
                         F.try_divide(F.col("n_cases") * F.lit(100.0), year_total).alias("pct_of_year"))
