"""Model registry. Each training run adds an immutable version under ``<warehouse>/models/<name>/``."""

import json
import logging

from pyspark.ml import PipelineModel

from pulseloom.sources.paths import SharedPath, unique_name
from pulseloom.warehouse import Warehouse

log = logging.getLogger(__name__)


def save_model(
    warehouse: Warehouse, name: str, model: PipelineModel, metrics: dict
) -> None:
    """Save a new model version with its held-out metrics, and log the metrics."""
    version_path = warehouse.root / f"models/{name}/{unique_name()}"
    model.save(str(version_path / "model"))
    (version_path / "quality.json").write_text(json.dumps(metrics))
    (version_path / "COMPLETE").touch()
    log.info("Saved %s. On held-out subjects: %s", version_path, metrics)


def _list_complete_versions(warehouse: Warehouse, name: str) -> list[SharedPath]:
    return [
        path
        for path in (warehouse.root / f"models/{name}").children()
        if (path / "COMPLETE").exists()
    ]


def has_model(warehouse: Warehouse, name: str) -> bool:
    """Return whether the model has at least one complete version."""
    return bool(_list_complete_versions(warehouse, name))


def _latest_version_path(warehouse: Warehouse, name: str) -> SharedPath:
    if versions := _list_complete_versions(warehouse, name):
        return versions[-1]
    raise FileNotFoundError(f"No model {name} has been saved in {warehouse.root}.")


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest complete version of the model."""
    return PipelineModel.load(str(_latest_version_path(warehouse, name) / "model"))


def load_metrics(warehouse: Warehouse, name: str) -> dict:
    """Load the held-out metrics of the latest complete version."""
    return json.loads(
        (_latest_version_path(warehouse, name) / "quality.json").read_text()
    )
