"""Save and load fitted text models, so a model can be fitted once and used to score many corpora.

A model is a dataclass of arrays, serialized as a single NumPy archive. Loading never executes stored code.
"""

import io
from collections.abc import Iterator, Mapping
from dataclasses import fields, is_dataclass

import numpy as np

from flowsieve.sources.store import Store


def _flatten_model(model, prefix: str = "") -> Iterator[tuple[str, object]]:
    for name, value in vars(model).items():
        yield from (
            _flatten_model(value, f"{prefix}{name}.")
            if is_dataclass(value)
            else [(prefix + name, value)]
        )


def _unflatten_model[Model](
    model_cls: type[Model], arrays: Mapping[str, np.ndarray], prefix: str = ""
) -> Model:
    def load_field(name: str, field_type: type):
        if is_dataclass(field_type):
            return _unflatten_model(field_type, arrays, f"{name}.")
        return arrays[name] if field_type is np.ndarray else arrays[name].tolist()

    return model_cls(
        *(load_field(prefix + field.name, field.type) for field in fields(model_cls))
    )


def publish_model(store: Store, name: str, model) -> None:
    archive = io.BytesIO()
    np.savez_compressed(archive, **dict(_flatten_model(model)))
    with store.publishing(name) as version_dir:
        (version_dir / f"{type(model).__name__}.npz").create(archive.getvalue())


def load_model[Model](store: Store, name: str, model_cls: type[Model]) -> Model:
    path = store.current(name) / f"{model_cls.__name__}.npz"
    if not path.exists():
        raise FileNotFoundError(
            f"What was published as '{name}' is no {model_cls.__name__}."
        )
    return _unflatten_model(model_cls, np.load(io.BytesIO(path.read())))
