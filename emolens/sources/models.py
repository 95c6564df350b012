"""Model artifacts: one folder holding featurizer and classifier together."""

from __future__ import annotations

from pyspark.ml import PipelineModel

_MISSING = ("does not exist", "PATH_NOT_FOUND", "InvalidInputException", "FileNotFoundException")


def save_model(model: PipelineModel, path: str) -> None:
    """Save the whole pipeline as one artifact, replacing whatever was at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline."""
    return PipelineModel.load(path)


def try_load_model(path: str) -> PipelineModel | None:
    """The model at ``path``, or None when nothing is saved there."""
    try:
        return PipelineModel.load(path)
    except Exception as err:
        if any(marker in str(err) for marker in _MISSING):
            return None
        raise
