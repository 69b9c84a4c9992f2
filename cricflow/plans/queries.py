"""Trial runs of the scheduled jobs on a data directory, each into a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from cricflow.models.training import Settings
from cricflow.plans.daily import daily_refresh
from cricflow.plans.feature_store import build_features
from cricflow.plans.load import load_warehouse
from cricflow.plans.weekly import weekly_retrain
from cricflow.session import new_scratch_path


def batch_etl_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and return row counts and control totals for its ten tables."""
    return load_warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"))


def feature_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, write its features and return a summary of the three feature sets."""
    return build_features(spark, _loaded_warehouse(spark, data_dir))


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh and return each stage's result, even if the quality gate fails."""
    return daily_refresh(
        spark, data_dir, new_scratch_path(spark, "warehouse"), enforce=False
    )


def weekly_retrain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse, retrain its models without cross-validation, and return their results."""
    return weekly_retrain(
        spark, _loaded_warehouse(spark, data_dir), Settings(cross_validate=False)
    )


def _loaded_warehouse(spark: SparkSession, data_dir: str) -> str:
    warehouse_dir = new_scratch_path(spark, "warehouse")
    load_warehouse(spark, data_dir, warehouse_dir)
    return warehouse_dir
