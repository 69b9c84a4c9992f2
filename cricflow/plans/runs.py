"""Track a job's completed stages so that an interrupted run resumes instead of restarting."""

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession

from cricflow.sources import files

log = logging.getLogger(__name__)


class JobRun:
    """Resumes the job's latest run if it is unfinished, and otherwise starts a new one."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self._spark = spark
        runs_dir = f"{folder}/runs/{job}"
        latest_id = max(map(int, files.list_names(spark, runs_dir)), default=0)
        should_resume = latest_id > 0 and not files.exists(
            spark, f"{runs_dir}/{latest_id:06d}/finished"
        )
        self.id = f"{latest_id if should_resume else latest_id + 1:06d}"
        self._folder = f"{runs_dir}/{self.id}"

    def stage(self, name: str, stage_fn: Callable[[], dict]) -> dict:
        """Return the stage's saved result, or run it with one retry and save the result."""
        result_path = f"{self._folder}/{name}.json"
        if files.exists(self._spark, result_path):
            log.info("Stage %s of run %s is already done", name, self.id)
            return files.read_json(self._spark, result_path)
        try:
            result = stage_fn()
        except Exception:
            log.warning("Stage %s failed; trying once more", name, exc_info=True)
            result = stage_fn()
        files.write_json(self._spark, result_path, result)
        return result

    def finish(self) -> None:
        """Mark the run as finished, so the next run starts from the first stage."""
        files.touch(self._spark, f"{self._folder}/finished")
