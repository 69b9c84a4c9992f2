"""The daily refresh: load, features, quality gate."""

from pyspark.sql import DataFrame, SparkSession

from cricflow.plans.feature_store import build_features
from cricflow.plans.load import load_warehouse
from cricflow.plans.runs import JobRun
from cricflow.quality.checks import check_warehouse, enforce_gate
from cricflow.sources.batch import create_small_df
from cricflow.sources.store import TableStore


def daily_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str, enforce: bool = True
) -> DataFrame:
    """Run the three stages in order, resuming an interrupted run; return one row per stage.

    ``amount`` is the number of rows written, or of checks passed for the quality gate. A failed
    gate still finishes the run, so the next run reloads; it then raises if ``enforce`` is set.
    """

    def run_load() -> dict:
        table_stats = load_warehouse(spark, source_dir, warehouse_dir).collect()
        return {"amount": sum(table.row_count for table in table_stats), "failures": 0}

    def run_feature_build() -> dict:
        summary = build_features(spark, warehouse_dir)
        row_counts = dict(summary.select("feature_set", "row_count").collect())
        return {
            "amount": row_counts["match_features"] + row_counts["player_features"],
            "failures": 0,
        }

    def run_quality_gate() -> dict:
        report = check_warehouse(TableStore(spark, warehouse_dir))
        return {"amount": report["passed"], "failures": report["failed"]}

    run = JobRun(spark, warehouse_dir, "daily")
    stages = {
        "load": run_load,
        "features": run_feature_build,
        "quality_gate": run_quality_gate,
    }
    results = {name: run.stage(name, stage_fn) for name, stage_fn in stages.items()}
    run.finish()

    if enforce:
        enforce_gate(results["quality_gate"]["failures"])
    rows = [
        (position, name, "failed" if result["failures"] else "ok", result["amount"])
        for position, (name, result) in enumerate(results.items(), start=1)
    ]
    return create_small_df(
        spark, rows, "position int, stage string, status string, amount bigint"
    )
