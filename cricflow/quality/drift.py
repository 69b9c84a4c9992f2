"""Feature drift detection using the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cricflow.functions.numeric import safe_divide
from cricflow.operators.ordered import running_totals
from cricflow.session import checkpoint

MONITORED_FEATURES = (
    "current_score",
    "current_wickets",
    "current_run_rate",
    "momentum_score",
    "target",
)
RECENT_DAYS = 365
RETRAIN_PSI_THRESHOLD = 0.2

_BINS = 10
_MIN_BIN_FRACTION = 0.0001


def compute_psi(df: DataFrame, features: Sequence[str], is_recent: Column) -> DataFrame:
    """Compute each feature's PSI for recent rows, using all other rows as the baseline.

    Bins are exact baseline deciles. A value's bin follows from the fraction of baseline rows below
    it, so a cumulative count over the distinct values assigns bins without computing bin edges.
    """
    values = df.select(
        is_recent.alias("is_recent"), *[F.col(f).cast("double") for f in features]
    )
    value_counts = checkpoint(
        values.unpivot("is_recent", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.count_if(~F.col("is_recent")).alias("baseline"),
            F.count_if("is_recent").alias("recent"),
        )
    )
    sample_sizes = value_counts.groupBy("feature").agg(
        F.sum("baseline").alias("baseline_rows"), F.sum("recent").alias("recent_rows")
    )
    count_below = F.col("up_to") - F.col("baseline")
    decile = F.least(
        F.floor(count_below * _BINS / F.col("baseline_rows")), F.lit(_BINS - 1)
    )

    def bin_fraction(sample: str) -> Column:
        return F.greatest(
            safe_divide(F.sum(sample), f"{sample}_rows"), F.lit(_MIN_BIN_FRACTION)
        )

    p, q = F.col("p"), F.col("q")
    return (
        running_totals(
            value_counts, ["value"], {"up_to": F.col("baseline")}, ["feature"]
        )
        # Safe to broadcast: one row per feature.
        .join(F.broadcast(sample_sizes.filter(F.col("baseline_rows") > 0)), "feature")
        .groupBy(*sample_sizes.columns, decile)
        .agg(bin_fraction("recent").alias("p"), bin_fraction("baseline").alias("q"))
        .groupBy(*sample_sizes.columns)
        .agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
        .withColumn("retrain", F.col("psi") > RETRAIN_PSI_THRESHOLD)
    )


def compute_feature_drift(features: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute the PSI of ``MONITORED_FEATURES`` for the latest year of matches vs. earlier ones."""
    match_dates = matches.filter(F.isnotnull("match_date")).select(
        "match_id", "match_date"
    )
    dated_features = checkpoint(
        features.join(match_dates, "match_id").select("match_date", *MONITORED_FEATURES)
    )
    latest_date = dated_features.agg(F.max("match_date")).scalar()
    is_recent = F.datediff(latest_date, "match_date") < RECENT_DAYS
    return compute_psi(dated_features, MONITORED_FEATURES, is_recent)
