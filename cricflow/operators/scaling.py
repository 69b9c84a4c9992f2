"""Z-score standardisation using the population standard deviation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """The mean and standard deviation of each feature; constant features have a deviation of 0."""

    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> "Scaling":
        """Compute the mean and standard deviation of all features in one pass."""
        # Floating-point error can give a constant a tiny deviation, so compare min and max instead.
        stat_exprs = [
            F.struct(
                F.avg(name).alias("mean"),
                F.when(F.min(name) < F.max(name), F.stddev_pop(name)).alias(
                    "deviation"
                ),
            ).alias(name)
            for name in feature_cols
        ]
        stats = df.agg(*stat_exprs).first()
        return cls(
            means={name: stats[name].mean or 0.0 for name in feature_cols},
            deviations={name: stats[name].deviation or 0.0 for name in feature_cols},
        )

    def z_score(self, feature: str) -> Column:
        """Return the feature's z-score, or 0 if the feature is constant."""
        stddev = self.deviations[feature]
        return (F.col(feature) - self.means[feature]) / stddev if stddev else F.lit(0.0)
