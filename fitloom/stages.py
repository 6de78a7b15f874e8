"""Spark ML estimator and model base classes for the library's pipeline stages, with model persistence."""

import base64
import dataclasses
import importlib
import itertools
import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame

from fitloom.errors import InputError
from fitloom.sources.tables import small_table

ROW_KEY = "row_id"


@dataclass(eq=False)
class Step(Estimator):
    """Base class for estimators. ``fit`` runs Spark jobs and returns a ``Fitted`` model."""

    def __post_init__(self):
        Estimator.__init__(self)


@dataclass(eq=False)
class Fitted(Model, MLWritable, MLReadable):
    """Base class for fitted models. ``transform`` is lazy, and only the dataclass fields are persisted."""

    drops_rows: ClassVar[bool] = False

    def __post_init__(self):
        Model.__init__(self)

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


@dataclass(eq=False)
class Chain(Fitted):
    """A pipeline of fitted stages, applied in order and saved as a single JSON document."""

    stages: list[Fitted]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for stage in self.stages:
            dataset = stage.transform(dataset)
        return dataset

    def keeping_rows(self) -> "Chain":
        """Return the chain without row-dropping stages, so every test or inference row gets a result."""
        return Chain([stage for stage in self.stages if not stage.drops_rows])


def fit_stage(stage: Step | Fitted, df: DataFrame) -> Fitted:
    return stage.fit(df) if isinstance(stage, Step) else stage


def fit_chain(
    stages: Sequence[Step | Fitted], df: DataFrame
) -> tuple[Chain, DataFrame]:
    """Fit each stage on the previous stage's output; return the fitted chain and the transformed DataFrame."""
    fitted_stages = []
    for stage in stages:
        fitted_stages.append(fit_stage(stage, df))
        df = fitted_stages[-1].transform(df)
    return Chain(fitted_stages), df


def _to_json(value: Any, save_table: Callable[[DataFrame], str]) -> Any:
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: _to_json(getattr(value, field.name), save_table)
            for field in dataclasses.fields(value)
        }
        return {
            "class": f"{type(value).__module__}.{type(value).__name__}",
            "fields": fields,
        }
    if isinstance(value, DataFrame):
        return {"table": save_table(value)}
    if isinstance(value, np.ndarray):
        return {
            "array": base64.b64encode(value.tobytes()).decode(),
            "dtype": value.dtype.str,
            "shape": value.shape,
        }
    if isinstance(value, dict):
        return {
            "entries": {
                name: _to_json(entry, save_table) for name, entry in value.items()
            }
        }
    if isinstance(value, (list, tuple)):
        return [_to_json(entry, save_table) for entry in value]
    return value.item() if isinstance(value, np.generic) else value


def _from_json(value: Any, load_table: Callable[[str], DataFrame]) -> Any:
    if isinstance(value, list):
        return [_from_json(entry, load_table) for entry in value]
    if not isinstance(value, dict):
        return value
    if "table" in value:
        return load_table(value["table"])
    if "array" in value:
        return np.frombuffer(base64.b64decode(value["array"]), value["dtype"]).reshape(
            value["shape"]
        )
    if "entries" in value:
        return {
            name: _from_json(entry, load_table)
            for name, entry in value["entries"].items()
        }
    module, _, class_name = value["class"].rpartition(".")
    cls = (
        getattr(importlib.import_module(module), class_name)
        if module.startswith("fitloom.")
        else None
    )
    if not dataclasses.is_dataclass(cls):
        raise InputError(f"{value['class']} is not a stage of this library")
    return cls(
        **{
            field: _from_json(entry, load_table)
            for field, entry in value["fields"].items()
        }
    )


class _Writer(MLWriter):
    def __init__(self, stage: Fitted):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        table_ids = itertools.count()

        def save_table(df: DataFrame) -> str:
            name = f"table-{next(table_ids)}"
            df.write.parquet(f"{path}/{name}")
            return name

        metadata_json = json.dumps(_to_json(self.stage, save_table), default=str)
        small_table(self.sparkSession, [(metadata_json,)], "value STRING").write.text(
            f"{path}/metadata"
        )


class _Reader(MLReader):
    def load(self, path: str) -> Fitted:
        spark = self.sparkSession
        (metadata_json,) = spark.read.text(f"{path}/metadata").first()
        return _from_json(
            json.loads(metadata_json), lambda name: spark.read.parquet(f"{path}/{name}")
        )
