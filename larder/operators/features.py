"""Select feature columns, filter out incomplete rows and standardise features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from larder.errors import InputError
from larder.functions.numbers import all_finite, stable_stddev, stable_mean
from larder.functions.sql import literal, aliased_columns, quoted
from larder.sources.schemas import FEATURE_COLUMNS, ID_COLUMNS, LABEL_COLUMN

# Numeric columns that hold ids, the label or plot coordinates.
NON_FEATURE_COLUMNS = (*ID_COLUMNS, LABEL_COLUMN, "pca_1", "pca_2")


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the numeric column names in schema order, excluding ``NON_FEATURE_COLUMNS``."""
    numeric_columns = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    features = [name for name in numeric_columns if name not in NON_FEATURE_COLUMNS]
    if not features:
        raise InputError("the table has no feature column")
    return features


def filter_complete_foods(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return the rows whose features are all finite."""
    return df.where(all_finite(features))


def filter_labelled_foods(
    df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Return the rows that have finite features and a class label."""
    return filter_complete_foods(df, features).where(f"{LABEL_COLUMN} IS NOT NULL")


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with each feature's mean and population standard deviation (1 if zero) over ``fitted_rows`` rows.

    The statistics are inlined as literals in a projection, so scaling needs no join or shuffle.
    """

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]
    fitted_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS) -> Scaler:
        """Fit the scaler in one pass. Expects rows whose features are all finite."""
        columns = [f"double({quoted(name)})" for name in features]
        means = (f"coalesce({stable_mean(column)}, 0)" for column in columns)
        scales = (
            f"coalesce(nullif({stable_stddev(column, 'stddev_pop')}, 0), 1)"
            for column in columns
        )
        stats = df.selectExpr(
            f"array({', '.join(means)})", f"array({', '.join(scales)})", "count(*)"
        ).first()
        return cls(list(features), *stats)

    def scaled(self) -> dict[str, str]:
        """Return the SQL expression for each standardised feature, keyed by ``z_<feature>``."""
        return {
            f"z_{name}": f"({quoted(name)} - {literal(mean)}) / {literal(scale)}"
            for name, mean, scale in zip(self.features, self.means, self.scales)
        }

    def point(self) -> str:
        """Return a SQL array expression for the standardised feature vector, in ``features`` order."""
        return f"array({', '.join(self.scaled().values())})"

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns followed by the standardised features."""
        return df.select(*keep, *aliased_columns(**self.scaled()))

    def overall_moments(self, df: DataFrame) -> DataFrame:
        """Compute the mean and standard deviation across all scaled values (about 0 and 1 on the fitted data)."""
        return df.selectExpr(f"explode({self.point()}) AS z").selectExpr(
            "avg(z) AS mean", "stddev_pop(z) AS std"
        )
