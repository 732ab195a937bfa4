"""Base classes and persistence for transformers and estimators.

Each stage is a dataclass whose fields hold its parameters and fitted state: plain values,
`Lookup` tables and nested stages. All stages are compatible with `pyspark.ml.Pipeline`.
"""

import json
import pkgutil
from collections.abc import Sequence
from dataclasses import dataclass, fields
from typing import Any, dataclass_transform

from pyspark.ml import Estimator, Transformer
from pyspark.ml.param import Params
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from muster.concurrency import map_concurrently
from muster.operators.joins import Lookup


@dataclass_transform(eq_default=False)
class _Stage(Params, MLReadable, MLWritable):
    def __init_subclass__(cls, **kwargs):
        super().__init_subclass__(**kwargs)
        dataclass(cls, eq=False)

    def __post_init__(self):
        Params.__init__(self)

    def write(self) -> MLWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StageReader(cls)


class Step(_Stage, Transformer):
    """Base class for transformers, which preserve all rows and never read the label."""


class Learner(_Stage, Estimator):
    """Base class for estimators. `fit` returns the fitted transformer."""


class Chain(Step):
    """Applies fitted transformers in order. Unlike `PipelineModel`, it saves them in one pass."""

    steps: Sequence[Transformer]

    def steps_of(self, step_type: type[Transformer]) -> list:
        """Return the steps of the given type, e.g. to inspect their fitted state."""
        return [step for step in self.steps if isinstance(step, step_type)]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for step in self.steps:
            dataset = step.transform(dataset)
        return dataset


class _StageWriter(MLWriter):
    """Saves a stage as one JSON metadata file, plus Parquet tables and native MLlib models."""

    def __init__(self, stage: _Stage):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        artifacts: list[DataFrame | MLWritable] = []
        metadata_json = json.dumps(_serialise_value(self._stage, artifacts))

        def write_artifact(index: int) -> None:
            write = (
                artifacts[index].write.parquet
                if isinstance(artifacts[index], DataFrame)
                else artifacts[index].save
            )
            write(f"{path}/part_{index}")

        map_concurrently(spark, write_artifact, range(len(artifacts)))
        spark.range(0, 1, numPartitions=1).select(lit(metadata_json)).write.text(
            f"{path}/metadata"
        )


def _serialise_value(value: Any, artifacts: list[DataFrame | MLWritable]) -> Any:
    """Make a value JSON-serialisable. Tables and models go in `artifacts`, referenced by index."""
    if isinstance(value, _Stage):
        return {
            "class": f"{type(value).__module__}.{type(value).__name__}",
            "uid": value.uid,
            "fields": {
                f.name: _serialise_value(getattr(value, f.name), artifacts)
                for f in fields(value)
            },
        }
    if isinstance(value, Lookup):
        artifacts.append(value.table)
        return {
            "table": len(artifacts) - 1,
            "keys": value.keys,
            "size": [value.n_rows, value.n_bytes],
        }
    if isinstance(value, MLWritable):
        artifacts.append(value)
        return {"model": len(artifacts) - 1}
    if isinstance(value, dict):
        return {"items": _serialise_value(list(value.items()), artifacts)}
    if isinstance(value, (list, tuple)):
        return [_serialise_value(item, artifacts) for item in value]
    return value


class _StageReader(MLReader):
    def __init__(self, stage_class: type[_Stage]):
        super().__init__()
        self._stage_class = stage_class

    def load(self, path: str) -> _Stage:
        stage = self._restore(
            DefaultParamsReader.loadMetadata(path, self.sparkSession), path
        )
        if not isinstance(stage, self._stage_class):
            raise TypeError(
                f"{path} does not hold a saved {self._stage_class.__name__}."
            )
        return stage

    def _restore(self, serialised: Any, path: str) -> Any:
        spark = self.sparkSession
        match serialised:
            case {"class": class_name, "uid": uid, "fields": values}:
                stage = _stage_class(class_name)(
                    **{name: self._restore(values[name], path) for name in values}
                )
                stage.uid = uid
                return stage
            case {"table": index, "keys": keys, "size": size}:
                return Lookup(spark.read.parquet(f"{path}/part_{index}"), keys, *size)
            case {"model": index}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/part_{index}", spark
                )
            case {"items": items}:
                return dict(self._restore(items, path))
            case list():
                return [self._restore(item, path) for item in serialised]
        return serialised


def _stage_class(name: str) -> type[_Stage]:
    resolved = pkgutil.resolve_name(name)
    if not (isinstance(resolved, type) and issubclass(resolved, _Stage)):
        raise TypeError(f"{name} is not a stage.")
    return resolved
