"""Save and load trained models as JSON so they can be reused across crawls.

A model is a dataclass of arrays, strings, numbers and nested dataclasses. Unlike a pickle, the
file contains no executable code, so it is safe to load from shared storage.
"""

from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_args, get_origin

import numpy as np
from pyspark.sql import SparkSession

from understudy.sources.files import Files

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a ``LanguageModel``, a ``PiiModel`` or a ``ToxicityModel`` to a new file."""
    Files(spark).write_json(path, {type(model).__name__: _plain(model)})


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a saved model, which gives the same predictions as the original.

    Raises ``ValueError`` if the file contains a different model type.
    """
    payload = Files(spark).read_json(path)
    if model_class.__name__ not in payload:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return _deserialize(model_class, payload[model_class.__name__])


def _plain(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _plain(getattr(value, field.name)) for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {
            "type": value.dtype.name,
            "shape": value.shape,
            "values": value.ravel().tolist(),
        }
    if isinstance(value, frozenset):
        return sorted(value)
    if isinstance(value, tuple):
        return list(map(_plain, value))
    return value.item() if isinstance(value, np.generic) else value


def _deserialize(cls: Any, payload: Any) -> Any:
    if is_dataclass(cls):
        return cls(
            *(_deserialize(field.type, payload[field.name]) for field in fields(cls))
        )
    if cls is np.ndarray:
        return np.array(payload["values"], payload["type"]).reshape(payload["shape"])
    if get_origin(cls) is tuple:
        return tuple(_deserialize(get_args(cls)[0], element) for element in payload)
    return (get_origin(cls) or cls)(payload)
