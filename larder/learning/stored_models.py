"""Persist models to Parquet without pickling: their NumPy arrays, plus the node table for a stored forest."""

import io
from hashlib import sha256

import numpy as np

from larder.errors import InputError
from larder.learning.forest_models import StoredForest, read_grouped_nodes, read_nodes
from larder.learning.training_set import Model
from larder.sources.folders import Folder
from larder.sources.small_tables import create_local_df

_ARRAYS = "parameters.parquet"
_NODES = "nodes.parquet"
_SCHEMA = "part int, npz binary"
_CHUNK_BYTES = 1 << 20


def save_model(model: Model, folder: Folder) -> str:
    """Save a model and return the checksum required by ``load_model``."""
    arrays, archive = vars(model), io.BytesIO()
    if isinstance(model, StoredForest):
        source = Folder(folder.spark, model.location)
        if source.qualified_path() != folder.child(_NODES).qualified_path():
            folder.write_parquet(
                _NODES, read_grouped_nodes(folder.spark, model), partition_by=["group"]
            )
        arrays = {name: arrays[name] for name in ("quantiles", "gains", "classes")}
    np.savez(archive, allow_pickle=False, **arrays)
    payload = archive.getvalue()
    chunks = enumerate(
        payload[start : start + _CHUNK_BYTES]
        for start in range(0, len(payload), _CHUNK_BYTES)
    )
    folder.write_parquet(_ARRAYS, create_local_df(folder.spark, chunks, _SCHEMA))
    return _compute_checksum(type(model), payload, folder)


def load_model(model_class: type, folder: Folder, checksum: str) -> Model:
    """Load a model, raising ``InputError`` on a checksum mismatch."""
    chunks_df = folder.spark.read.schema(_SCHEMA).parquet(folder.path_of(_ARRAYS))
    payload = b"".join(chunks_df.toArrow().sort_by("part")["npz"].to_pylist())
    if _compute_checksum(model_class, payload, folder) != checksum:
        raise InputError(f"the classifier in {folder.path} was only partly saved")
    arrays = np.load(io.BytesIO(payload))
    return (
        StoredForest.at(folder.child(_NODES), **arrays)
        if model_class is StoredForest
        else model_class(**arrays)
    )


def _compute_checksum(model_class: type, payload: bytes, folder: Folder) -> str:
    if model_class is StoredForest:
        payload += str(
            read_nodes(folder.child(_NODES))
            .selectExpr("bit_xor(xxhash64(*))")
            .first()[0]
        ).encode()
    return sha256(payload).hexdigest()
