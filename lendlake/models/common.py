"""Helpers for persisting trained models and their evaluation metrics in an output folder."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer

from lendlake.sources.outputs import OutputFolder

log = logging.getLogger(__name__)


def build_constant_model(**outputs: float) -> PipelineModel:
    """Build a model that returns constant outputs, as a fallback when there is too little training data."""
    columns = ", ".join(f"double({value}) AS {name}" for name, value in outputs.items())
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__")]
    )


def publish_model(
    output: OutputFolder,
    name: str,
    metrics: Mapping[str, float | None],
    model: PipelineModel | None = None,
) -> None:
    """Log the metrics, store them in the ``<name>:metrics`` mark, and save ``model``, if given, as the current version."""
    log.info("%s: %s", name, dict(metrics))
    with output.step() as step:
        step.marks[f"{name}:metrics"] = dict(metrics)
        if model is not None:
            model_dir = f"_models/{name}-{uuid4().hex[:8]}"
            model.save(f"{output.root}/{model_dir}")
            step.marks[f"{name}:model"] = model_dir


def load_model(output: OutputFolder, name: str) -> PipelineModel:
    """Load the latest model published under ``name``."""
    model_dir = output.marks[f"{name}:model"]
    return PipelineModel.load(f"{output.root}/{model_dir}")
