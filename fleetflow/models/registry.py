"""Model registry for saving fitted models as numbered versions and loading them for scoring."""

from typing import Any

from fleetflow.models.base import Model
from fleetflow.models.demand import AdditiveModel, SeasonalModel
from fleetflow.models.durations import DurationModel
from fleetflow.models.outside import OnnxPredictor, PickledPredictor, PipelinePredictor
from fleetflow.models.recent_demand import RecentDemandModel
from fleetflow.models.shortage import ShortageModel
from fleetflow.sources.warehouse import Warehouse

ROUTE_DEMAND_MODEL = "route_demand"

_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        AdditiveModel,
        SeasonalModel,
        RecentDemandModel,
        PickledPredictor,
        OnnxPredictor,
        PipelinePredictor,
        DurationModel,
        ShortageModel,
    )
}


class ModelStore:
    """Versioned warehouse storage for one named model. Earlier versions remain loadable."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self._versions = warehouse.versioned(f"models/{name}")

    def save(self, model: Model, **notes: Any) -> int:
        """Publish ``model`` as the next version, with ``notes`` as provenance metadata."""
        latest = self._versions.latest()
        subfolder = self._versions.new_subfolder()
        model.write(self._versions.path(subfolder))
        record = {"kind": type(model).__name__, "folder": subfolder, "notes": notes}
        return self._versions.publish(record, after=latest).number

    def latest_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return self._versions.latest().number

    def load(self, version_number: int | None = None) -> Model:
        """Load a version (default: latest). Raise ``LookupError`` if unknown or uncommitted."""
        version = (
            self._versions.latest()
            if version_number is None
            else self._versions.get(version_number)
        )
        if not version.record:
            raise LookupError(f"No model has been saved in {self._versions.location}")
        model_dir = self._versions.path(version.record["folder"])
        return _MODEL_CLASSES[version.record["kind"]].read(
            self._versions.spark, model_dir
        )

    def notes(self) -> dict[str, Any]:
        """Return the latest version's metadata, or an empty dict if there is none."""
        return self._versions.latest().record.get("notes", {})
