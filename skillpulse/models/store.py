"""Persist fitted models and evaluation metrics to the warehouse in the same transaction as their predictions."""

import logging
from uuid import uuid4

from pyspark.ml import PipelineModel

from skillpulse.sources.warehouse import Snapshot, Transaction

log = logging.getLogger(__name__)


def save_model(
    transaction: Transaction, name: str, model: PipelineModel, **metadata
) -> None:
    """Write a model to a new directory. It replaces the previous model of that name when the transaction commits."""
    model_dir = f"_models/{name}/{uuid4().hex}"
    model.save(str(transaction.root / model_dir))
    transaction.record(f"model/{name}", folder=model_dir, **metadata)


def model_facts(tables: Snapshot, name: str) -> dict:
    """Return the metadata saved with a model."""
    if f"model/{name}" not in tables.notes:
        raise FileNotFoundError(f"The warehouse {tables.root} has no model {name}.")
    return tables.notes[f"model/{name}"]


def load_model(tables: Snapshot, name: str) -> PipelineModel:
    """Load a saved model by name."""
    return PipelineModel.load(str(tables.root / model_facts(tables, name)["folder"]))


def report_quality(
    transaction: Transaction,
    name: str,
    metric: str,
    value: float | None,
    baseline: float | None,
) -> None:
    """Record and log an evaluation metric and its naive baseline. Either is None if nothing could be scored."""
    transaction.record(
        f"quality/{name}", measure=metric, value=value, baseline=baseline
    )
    log.info("%s: %s is %s, against a baseline of %s.", name, metric, value, baseline)
