"""Shared training settings and helpers for reproducible model fitting."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cricflow.functions.numeric import is_finite
from cricflow.models import boosting
from cricflow.session import checkpoint, run_in_parallel

SEED = 42

# Training is iterative, so use few tasks for small inputs and cap the task size for large ones.
_SMALL_TASK_ROWS = 20_000
_SMALL_TASKS = 8
_LARGE_TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Settings:
    """Tree ensemble hyperparameters and the shared random seed.

    With ``cross_validate``, the retraining job also runs 5-fold cross-validation on the win model.
    """

    trees: int = 200
    depth: int = 6
    learning_rate: float = 0.1
    subsample: float = 0.8
    seed: int = SEED
    cross_validate: bool = True

    def boosting(self, **overrides) -> dict:
        """Return the settings as parameters for Spark's gradient-boosted tree estimators."""
        return {
            "maxIter": self.trees,
            "maxDepth": self.depth,
            "stepSize": self.learning_rate,
            "subsamplingRate": self.subsample,
            "seed": self.seed,
            **overrides,
        }


def clean_training_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing null or NaN, and replace infinite values with 0."""
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    finite_exprs = {
        name: F.when(is_finite(name), F.col(name)).otherwise(0.0)
        for name in double_cols
    }
    return df.dropna().withColumns(finite_exprs)


def build_assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    """Build an assembler for the ``features`` vector column that Spark's estimators read."""
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features")


def build_training_set(
    df: DataFrame, keys: Sequence[str], feature_cols: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Checkpoint the feature vectors and ``extra_cols``, partitioned and sorted by ``keys``.

    Estimators sample per partition, so reproducible models need the same partitioning and row
    order regardless of the cluster or the input file layout.
    """
    row_count = df.count()
    small_input_partitions = min(math.ceil(row_count / _SMALL_TASK_ROWS), _SMALL_TASKS)
    num_partitions = max(
        small_input_partitions, math.ceil(row_count / _LARGE_TASK_ROWS), 1
    )
    partitioned_df = df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    return checkpoint(
        build_assembler(feature_cols)
        .transform(partitioned_df)
        .select("features", *extra_cols)
    )


def fit_estimators(
    df: DataFrame,
    keys: Sequence[str],
    feature_cols: Sequence[str],
    estimators: Sequence[Estimator],
) -> PipelineModel:
    """Fit estimators in parallel on the same data and combine them into one ``PipelineModel``.

    Tree splits depend only on order, so features are not scaled. Boosters share data passes.
    """
    boosters = [
        estimator for estimator in estimators if isinstance(estimator, boosting.Booster)
    ]
    other_estimators = [
        estimator for estimator in estimators if estimator not in boosters
    ]

    def fit_estimator(estimator: Estimator) -> Model:
        return estimator.fit(
            build_training_set(df, keys, feature_cols, estimator.getLabelCol())
        )

    boosted_models, *other_models = run_in_parallel(
        df.sparkSession,
        lambda: boosting.fit(df, keys, feature_cols, boosters) if boosters else [],
        *[partial(fit_estimator, estimator) for estimator in other_estimators],
    )
    models = dict(zip([*boosters, *other_estimators], [*boosted_models, *other_models]))
    return PipelineModel(
        [
            build_assembler(feature_cols),
            *[models[estimator] for estimator in estimators],
        ]
    )
