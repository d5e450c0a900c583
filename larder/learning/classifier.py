"""A fitted classifier bundled with its preprocessing, with scoring and persistence."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    element_at,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from larder.errors import InputError
from larder.functions.sql import literal, rows_of
from larder.learning.boosting import BoostedTrees
from larder.learning.forest_models import Forest, StoredForest
from larder.learning.logistic import LinearModel
from larder.learning.network import Network
from larder.learning.passes import numpy_to_arrow_lists, arrow_to_numpy, buffer_batches
from larder.learning.stored_models import load_model, save_model
from larder.learning.svm import KernelMachine
from larder.learning.training_set import Model
from larder.learning.trees import Trees
from larder.operators.features import Scaler
from larder.operators.splits import Stratification
from larder.sources.folders import Folder

METADATA_FILE = "classifier.json"

_MODEL_TYPES = {
    model_cls.__name__: model_cls
    for model_cls in (
        BoostedTrees,
        Forest,
        StoredForest,
        KernelMachine,
        LinearModel,
        Network,
    )
}

# Rows to buffer per scan of a stored forest, to amortise the cost of reading it.
_ROWS_PER_FOREST_READ = 500_000

# Floating-point error in matrix products can vary with a row's position in its batch; rounding masks the difference.
PROBABILITY_DECIMALS = 9


@dataclass(frozen=True)
class Classifier:
    """A fitted model with its scaler, ordered features, class labels and the data split used for training."""

    name: str
    description: str
    scaler: Scaler
    classes: list[int]
    split: Stratification
    model: Model

    def probabilities(self) -> Column:
        """Return an array column of probabilities in ``classes`` order. Rows must have no missing features."""
        return _predict_probabilities(self.model, expr(self.scaler.point()))

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct of ``predicted_cluster`` and its probability, ``confidence``. Ties go to the lowest class."""
        probabilities = self.probabilities()
        max_prob = array_max(probabilities)
        prediction = element_at(
            lit(self.classes), array_position(probabilities, max_prob).cast("int")
        ).cast("int")
        confidence = least(greatest(max_prob, lit(1 / len(self.classes))), lit(1.0))
        return df.withColumn(
            output_col,
            struct(
                prediction.alias("predicted_cluster"), confidence.alias("confidence")
            ),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_cluster`` and ``confidence`` to a batch or streaming DataFrame with no missing features."""
        scored_df = self.with_prediction(df, "_prediction").drop(
            "predicted_cluster", "confidence"
        )
        return scored_df.selectExpr("* EXCEPT (_prediction)", "_prediction.*")

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of total split gain: 0 if there are no splits, empty for non-tree models."""
        if not isinstance(self.model, Trees | StoredForest):
            return {}
        return dict(
            zip(
                self.scaler.features,
                (self.model.gains / (self.model.gains.sum() or 1)).tolist(),
            )
        )

    def save(self, folder: Folder) -> None:
        """Write the model arrays as Parquet, then the metadata as JSON, including the arrays' checksum."""
        checksum = save_model(self.model, folder)
        metadata = {
            "name": self.name,
            "description": self.description,
            "model_type": type(self.model).__name__,
            "saved_at": datetime.now(UTC).isoformat(timespec="seconds"),
            "parameters_sha256": checksum,
            "classes": self.classes,
            "scaler": asdict(self.scaler),
            "split": asdict(self.split),
        }
        folder.write_text(
            METADATA_FILE, json.dumps(metadata, indent=2, ensure_ascii=False)
        )

    @staticmethod
    def is_saved(folder: Folder) -> bool:
        """Return whether the folder contains a saved classifier."""
        return folder.has(METADATA_FILE)

    @classmethod
    def load(cls, folder: Folder) -> Classifier:
        """Load a classifier from a folder written by ``save``."""
        if not cls.is_saved(folder):
            raise InputError(f"there is no saved classifier in {folder.path}")
        metadata = json.loads(folder.read_text(METADATA_FILE))
        model = load_model(
            _MODEL_TYPES[metadata["model_type"]], folder, metadata["parameters_sha256"]
        )
        split = Stratification(**metadata["split"])
        return cls(
            metadata["name"],
            metadata["description"],
            Scaler(**metadata["scaler"]),
            metadata["classes"],
            split,
            model,
        )


def predict_all(classifiers: Sequence[Classifier], df: DataFrame) -> DataFrame:
    """Score with multiple classifiers in a single scan, returning one row per input row and ``model_name``."""
    classifier_by_col = {
        f"_prediction_{index}": classifier
        for index, classifier in enumerate(classifiers)
    }
    for column, classifier in classifier_by_col.items():
        df = classifier.with_prediction(df, column)
    unpivot_expr = rows_of(
        {"model_name": literal(clf.name), "_prediction": column}
        for column, clf in classifier_by_col.items()
    )
    unpivoted_df = df.selectExpr(
        f"* EXCEPT ({', '.join(classifier_by_col)})", unpivot_expr
    )
    return unpivoted_df.selectExpr("* EXCEPT (_prediction)", "_prediction.*")


def _predict_probabilities(model: Model, features: Column) -> Column:
    def predict_batch(points: pa.Array) -> pa.Array:
        return numpy_to_arrow_lists(
            model.probabilities(arrow_to_numpy(points))
            .astype(np.float64)
            .round(PROBABILITY_DECIMALS)
        )

    def predict_buffered(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buffered in buffer_batches(batches, _ROWS_PER_FOREST_READ):
            yield predict_batch(pa.concat_arrays(buffered))

    return arrow_udf(
        predict_buffered if isinstance(model, StoredForest) else predict_batch,
        "array<double>",
    )(features)
