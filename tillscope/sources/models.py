"""Model persistence. Each save adds a version; loading returns the latest committed version."""

import uuid
from dataclasses import asdict
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from tillscope.operators.scaling import Scaling
from tillscope.operators.segment_model import SegmentModel
from tillscope.sources.files import CommitLog


def save_segment_model(spark: SparkSession, model: SegmentModel, path: str) -> None:
    """Save the model's scaling parameters and cluster centres as JSON."""
    CommitLog(spark, path).add(serialize_segment_model(model))


def load_segment_model(spark: SparkSession, path: str) -> SegmentModel:
    """Load the latest model saved by :func:`save_segment_model`."""
    return deserialize_segment_model(_read_latest_record(spark, path))


def serialize_segment_model(model: SegmentModel) -> dict[str, Any]:
    """Convert the model to a JSON-compatible dict."""
    return {"scaling": asdict(model.scaling), "centres": sorted(model.centres.items())}


def deserialize_segment_model(record: dict[str, Any]) -> SegmentModel:
    """Rebuild a model from the output of :func:`serialize_segment_model`."""
    return SegmentModel(Scaling(**record["scaling"]), dict(record["centres"]))


def save_pipeline(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save an MLlib model."""
    folder = uuid.uuid4().hex
    model.save(f"{path}/{folder}")
    CommitLog(spark, path).add({"folder": folder})


def load_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest model saved by :func:`save_pipeline`."""
    return PipelineModel.load(f"{path}/{_read_latest_record(spark, path)['folder']}")


def _read_latest_record(spark: SparkSession, path: str) -> dict[str, Any]:
    _, record = CommitLog(spark, path).latest()
    if record is None:
        raise FileNotFoundError(f"no model has been saved at {path}")
    return record
