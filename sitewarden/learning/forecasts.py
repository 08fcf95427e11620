"""Incident forecasts per industry and per site for the months starting at a cutoff.

Both forecasts are top-down. Seasonality and trend are only clear in the overall total, so that is
forecast first and then allocated. Training uses every incident before the cutoff, including
duplicates. Actual counts are returned alongside the forecasts for comparison, but no data from the
cutoff onward is used in training.
"""

from __future__ import annotations

import math
from datetime import date
from statistics import fmean

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden import tallies
from sitewarden.functions.dates import (
    month_number_to_date,
    month_number,
    date_to_month_number,
)
from sitewarden.functions.ratios import ratio_or_zero
from sitewarden.learning.priors import (
    TYPICAL_DEFICIENT_SHARE,
    TYPICAL_FAILED_SHARE,
    softened,
    steadied,
)
from sitewarden.model import Model
from sitewarden.operators.frames import explode_rows
from sitewarden.operators.relationships import with_dimensions
from sitewarden.operators.rollup import Tally, roll_up, with_totals
from sitewarden.operators.salting import salted_join
from sitewarden.schema import (
    CUSTOMERS,
    EQUIPMENT,
    INCIDENTS,
    INSPECTIONS,
    SITES,
    Attribute,
)
from sitewarden.sources.workspace import materialize

HORIZON_MONTHS = 6

# Exponential decay factor applied to a past incident's weight for each year of age.
_YEARLY_DECAY = 0.7

# Shrinkage of each month's count towards the monthly mean of its year.
_SEASON_SHRINKAGE = 0.1

# Prior strength, in incidents, of the regression estimate against an industry's or site's history.
_INDUSTRY_PRIOR = 20
_SITE_PRIOR = 3

# Above roughly this many incidents the regression label is log-scaled, so that an outlier site
# cannot skew the baseline for the others. The site's own estimate uses its untransformed count.
_BASELINE_INCIDENTS_SCALE = 24


def forecast_monthly_totals(monthly_df: DataFrame, cutoff: date) -> dict[int, float]:
    """Forecast the total for each month in the horizon from `incident_count` by `month` number.

    Each forecast is a weighted average of the same month in all prior years, scaled by damped
    growth. A year gets less weight the older it is and the fewer incidents it has relative to the
    latest year. Only one total per calendar month is collected to the driver.
    """
    start = date_to_month_number(cutoff)
    history_df = (
        monthly_df.where(F.col("month") < start)
        .groupBy("month")
        .agg(F.sum("incident_count"))
    )
    observed = dict(history_df.collect())
    totals = {
        m: observed.get(m, 0) for m in range(min(observed, default=start - 1), start)
    }
    years = [
        range(first, first + 12) for first in range(start - 12, min(totals) - 12, -12)
    ]
    levels = [
        fmean(totals[month] for month in year if month in totals) for year in years
    ]
    weights = [
        _YEARLY_DECAY**age * (level + 0.1) / (level + levels[0] + 0.2)
        for age, level in enumerate(levels)
    ]
    growth = _estimate_yearly_growth(totals, start)

    def forecast_from_year(age: int, step: int) -> float:
        count = totals.get(years[age][step], levels[age])
        damped_years = (1 - _YEARLY_DECAY ** (age + 1)) / (1 - _YEARLY_DECAY)
        return (
            count + _SEASON_SHRINKAGE * (levels[age] - count)
        ) * growth**damped_years

    return {
        start
        + step: sum(w * forecast_from_year(age, step) for age, w in enumerate(weights))
        / sum(weights)
        for step in range(HORIZON_MONTHS)
    }


def _estimate_yearly_growth(totals: dict[int, int], start: int) -> float:
    """Estimate the year-over-year growth factor, shrinking steeper changes further towards 1.

    A tenfold change is far more often the start or end of data collection than a real trend.
    """
    weights = {
        m: _YEARLY_DECAY ** ((start - m) / 12) for m in totals if m - 12 in totals
    }
    # Add a pseudocount of 10 to both totals so that a few incidents are not mistaken for growth.
    current, previous = (
        10 + sum(w * totals[m - lag] for m, w in weights.items()) for lag in (0, 12)
    )
    log_growth = math.log(current / previous)
    return math.exp(log_growth * math.exp(-(log_growth**2)))


def _recency_weight(month: Column, start: int) -> Column:
    """Return the decay weight: 1 for the month before `start`, and 0 from `start` onward."""
    return F.when(
        month < start, F.pow(_YEARLY_DECAY, (start - 1 - month) / 12)
    ).otherwise(0)


def forecast_by_industry(model: Model, cutoff: date) -> DataFrame:
    """Allocate each month's forecast to industries by recency-weighted share of past incidents."""
    monthly_df = materialize(_monthly_incidents(model, CUSTOMERS["industry"]))
    forecasts = forecast_monthly_totals(monthly_df, cutoff)
    start = date_to_month_number(cutoff)

    def sum_incidents(month: int) -> Column:
        return F.sum(
            F.when(F.col("month") == month, F.col("incident_count")).otherwise(0)
        )

    weighted_sum = F.sum(
        F.col("incident_count") * _recency_weight(F.col("month"), start)
    )
    industries_df = monthly_df.groupBy("industry").agg(
        F.min("month").alias("first_month"),
        ratio_or_zero(
            weighted_sum, F.lit(monthly_df.agg(weighted_sum).first()[0] or 0)
        ).alias("share"),
        *[sum_incidents(month).alias(f"actual_{month}") for month in forecasts],
    )
    rows = [
        {
            "incident_month": F.lit(f"{month_number_to_date(month):%Y-%m}"),
            "actual_incidents": F.col(f"actual_{month}"),
            "forecast_incidents": F.col("share") * total,
        }
        for month, total in forecasts.items()
    ]
    return industries_df.where(F.col("first_month") < start).select(
        "industry", explode_rows(*rows)
    )


def forecast_by_site(model: Model, cutoff: date) -> DataFrame:
    """Allocate the six-month forecast to all sites in proportion to their estimated incident rates.

    A Poisson regression on site size and inspection results, adjusted for industry, gives each
    site a baseline. The baseline is then updated with the site's own incident history, which gets
    more weight the more history there is (the gamma-Poisson credibility estimate).
    """
    sites_df = _with_baseline_incidents(_build_site_features(model, cutoff))
    adjustment = (F.sum("label") + _INDUSTRY_PRIOR) / (
        F.sum("typical") + _INDUSTRY_PRIOR
    )
    industries_df = materialize(
        sites_df.groupBy("industry").agg(adjustment.alias("adjustment"))
    )
    baseline = F.col("typical") * F.col("adjustment")
    rate = baseline * (_SITE_PRIOR + F.col("past_incidents")) / (_SITE_PRIOR + baseline)
    rates_df = materialize(
        salted_join(sites_df, industries_df, ["industry"], match_nulls=True).select(
            "site_id", "actual_incidents", rate.alias("rate")
        )
    )

    forecasts = forecast_monthly_totals(
        _monthly_incidents(model, SITES["province"]), cutoff
    )
    # Keep the total positive: incidents are still possible even if none have been recorded.
    total = max(sum(forecasts.values()), 0.5)
    expected = F.col("rate") * total / (rates_df.agg(F.sum("rate")).first()[0] or 1.0)
    return rates_df.select(
        "site_id", "actual_incidents", expected.alias("expected_incidents")
    )


def _monthly_incidents(model: Model, by: Attribute) -> DataFrame:
    month = Attribute(INCIDENTS, "month", month_number("incident_date"))
    return roll_up(model, [tallies.INCIDENT_COUNT], [month, by])


def _build_site_features(model: Model, cutoff: date) -> DataFrame:
    """Return each site's industry, pre-cutoff counts and actual incidents within the horizon."""
    start = date_to_month_number(cutoff)
    month = month_number("incident_date")
    model = model.where(EQUIPMENT, F.col("install_date") < month_number_to_date(start))
    model = model.where(
        INSPECTIONS, F.col("inspection_date") < month_number_to_date(start)
    )
    is_in_horizon = month.between(start, start + HORIZON_MONTHS - 1)
    site_tallies = [
        tallies.ITEM_COUNT,
        tallies.INSPECTION_COUNT,
        tallies.DEFICIENT_COUNT,
        tallies.FAILURE_COUNT,
        Tally(
            "past_incidents",
            INCIDENTS,
            lambda: F.ceil(1000 * _recency_weight(month, start)),
        ),
        Tally("actual_incidents", INCIDENTS, lambda: is_in_horizon),
    ]
    model = model.replace(sites=with_dimensions(model, SITES, [CUSTOMERS["industry"]]))
    # Tallies are integers, so the weights were summed in thousandths.
    past_incidents = F.col("past_incidents") / 1000
    sites_df = with_totals(model, SITES, site_tallies).withColumn(
        "past_incidents", past_incidents
    )
    return materialize(
        sites_df.select("site_id", "industry", *[t.name for t in site_tallies])
    )


def _with_baseline_incidents(sites_df: DataFrame) -> DataFrame:
    """Fit the Poisson regression, adding its `label` and its prediction column, `typical`."""
    num_inspections = F.col("inspection_count")
    features = F.array(
        F.log1p("total_equipment"),
        steadied(
            F.col("deficient_inspections"),
            num_inspections,
            TYPICAL_DEFICIENT_SHARE,
            weight=10,
        ),
        steadied(
            F.col("failed_inspections"),
            num_inspections,
            TYPICAL_FAILED_SHARE,
            weight=10,
        ),
    )
    label = softened(F.col("past_incidents"), _BASELINE_INCIDENTS_SCALE)
    sites_df = sites_df.withColumns(
        {"features": array_to_vector(features), "label": label}
    )
    if not sites_df.agg(F.variance("label")).first()[0]:
        return sites_df.withColumn("typical", F.lit(1.0))
    regression = GeneralizedLinearRegression(
        family="poisson", predictionCol="typical", regParam=1e-3, tol=1e-2
    )
    return regression.fit(sites_df).transform(sites_df)
