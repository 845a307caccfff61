"""The model in service, and its replacement by a better one.

A service location keeps every model that was ever put in service under ``versions``.
The small file ``in_service.json`` names the present one and is replaced in one step, so
a reader loads either the old model or the new one, never a part of both.
"""

from __future__ import annotations

import json
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from barforge.operators import forest as fo
from barforge.plans.training import fit_and_save, holdout_rows
from barforge.storage import path_exists, read_text_file, replace_text_file


def _in_service(spark: SparkSession, service: str) -> dict | None:
    path = f"{service}/in_service.json"
    return json.loads(read_text_file(spark, path)) if path_exists(spark, path) else None


def load_model(spark: SparkSession, service: str) -> PipelineModel:
    """The model in service."""
    entry = _in_service(spark, service)
    if entry is None:
        raise FileNotFoundError(f"no model in service at {service}")
    return PipelineModel.load(f"{service}/{entry['model']}")


def _fit_version(spark: SparkSession, service: str, gold: DataFrame) -> tuple[PipelineModel, dict]:
    version = f"versions/{uuid.uuid4().hex[:12]}"
    model, summary = fit_and_save(spark, gold, f"{service}/{version}")
    return model, {"model": version, "train_rows": summary["train_rows"]}


def _put_in_service(spark: SparkSession, service: str, entry: dict) -> None:
    replace_text_file(spark, f"{service}/in_service.json", json.dumps(entry))


def start_service(spark: SparkSession, service: str, gold: DataFrame) -> None:
    """Fit the forest on ``gold`` and put it in service, whatever served before."""
    _put_in_service(spark, service, _fit_version(spark, service, gold)[1])


def promote(spark: SparkSession, service: str, gold: DataFrame) -> DataFrame:
    """Fit a candidate on ``gold`` and put it in service if it beats the present model.

    Both score the test rows of ``gold``.  The split follows a bar's identity, so neither
    was trained on them.  Returns one row per model with its errors; ``chosen`` marks the
    one in service afterwards.  A tie keeps the present model, and without one the
    candidate is chosen.
    """
    present = _in_service(spark, service)
    models = {"in_service": (load_model(spark, service), present)} if present else {}
    models["candidate"] = _fit_version(spark, service, gold)
    test = holdout_rows(gold).checkpoint(eager=True)
    errors = {role: fo.error_measures(fo.actual_vs_predicted(model, test)).first() for role, (model, _) in models.items()}
    # The present model comes first, so that it keeps its place in a tie.
    chosen = min(errors, key=lambda role: errors[role]["mean_absolute_error"])
    if chosen == "candidate":
        _put_in_service(spark, service, models[chosen][1])
    rows = [(role, models[role][1]["train_rows"], *errors[role], role == chosen) for role in models]
    return spark.createDataFrame(
        rows,
        "role string, train_rows bigint, test_rows bigint, mean_absolute_error double, mean_squared_error double, chosen boolean",
    )
