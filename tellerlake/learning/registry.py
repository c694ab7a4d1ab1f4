"""Save and load MLlib models in the warehouse. As with tables, a version is published only once fully written."""

from __future__ import annotations

from typing import TypeVar
from uuid import uuid4

from pyspark.ml.util import MLReadable, MLWritable

from tellerlake.sources.tables import Manifest
from tellerlake.sources.warehouse import MODELS, Warehouse

M = TypeVar("M", bound=MLReadable)


def save_model(warehouse: Warehouse, name: str, model: MLWritable) -> None:
    """Save ``model`` and publish it as the latest version of ``name``."""
    table = warehouse.table(MODELS, name)
    version_dir = uuid4().hex[:16]
    model.save((table.folder / version_dir).path)
    table.publish(Manifest(folders=[version_dir]))


def load_model(warehouse: Warehouse, name: str, model_cls: type[M]) -> M:
    """Load the latest version of the named model."""
    table = warehouse.table(MODELS, name)
    if not table.exists():
        raise FileNotFoundError(f"no model has been stored at {table.folder.path}")
    (version_dir,) = table.latest().contents.folders
    return model_cls.load((table.folder / version_dir).path)
