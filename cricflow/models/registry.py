"""Model registry that stores trained model versions and tracks which are in production."""

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from cricflow.sources import files
from cricflow.sources.store import TableStore

WIN_MODEL = "win_predictor"
SCORE_MODEL = "score_regressor"
STYLE_MODEL = "player_clusters"


class MissingModelError(LookupError):
    """Raised when no trained model exists at the requested location."""


class ModelFolder(TableStore):
    """Storage for one model version and its reports.

    The ``metrics`` report is written last and acts as the training run's completion marker. Its
    ``rows`` value is 0 if there was too little data to fit a model.
    """

    @property
    def has_model(self) -> bool:
        """Whether a completed training run produced a model."""
        return self.has_report("metrics") and self.read_report("metrics")["rows"] > 0

    def save_model(self, model: PipelineModel) -> None:
        """Save the fitted pipeline, including its preprocessing stages."""
        model.write().overwrite().save(f"{self.folder}/model")

    def require_model(self) -> None:
        """Raise ``MissingModelError`` if there is no trained model."""
        if not self.has_model:
            raise MissingModelError(f"No trained model in {self.folder}")

    def load_model(self) -> PipelineModel:
        """Load the saved model."""
        self.require_model()
        return PipelineModel.load(f"{self.folder}/model")


class ModelRegistry:
    """Registry of the model versions stored under ``<warehouse>/models``."""

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self._spark = spark
        self._folder = f"{warehouse_dir}/models"

    def version(self, name: str, version: str) -> ModelFolder:
        """Return the folder for a model version, which may not exist yet."""
        return ModelFolder(self._spark, f"{self._folder}/{name}/versions/{version}")

    def stages(self, name: str) -> dict:
        """Return the ``production`` version, if any, and ``archived`` versions, oldest first."""
        return self._promotions(name).latest({"production": None, "archived": []})

    def promote(self, name: str, version: str) -> None:
        """Atomically promote a version to production and archive the previous one."""
        stages = self.stages(name)
        if stages["production"] != version:
            archived = stages["archived"] + (
                [stages["production"]] if stages["production"] else []
            )
            self._promotions(name).append({"production": version, "archived": archived})

    def production(self, name: str) -> ModelFolder:
        """Return the current production version."""
        version = self.stages(name)["production"]
        if version is None:
            raise MissingModelError(f"No version of {name} has been promoted")
        return self.version(name, version)

    def latest(self, name: str) -> ModelFolder:
        """Return the latest version with a trained model, for models that need no promotion."""
        for version in reversed(
            files.list_names(self._spark, f"{self._folder}/{name}/versions")
        ):
            if self.version(name, version).has_model:
                return self.version(name, version)
        raise MissingModelError(f"No version of {name} has been trained")

    def serving(self, name: str) -> ModelFolder:
        """Return the serving version: production for the win model, otherwise the latest."""
        return self.production(name) if name == WIN_MODEL else self.latest(name)

    def _promotions(self, name: str) -> files.Journal:
        return files.Journal(self._spark, f"{self._folder}/{name}/promotions")
