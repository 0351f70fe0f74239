"""Build Spark ML feature vectors from column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"

# Hash buckets per category. About one category in this many collides, regardless of cardinality.
SLOTS_PER_CATEGORY = 128


def _finite_or_zero(column: Column) -> Column:
    value = column.cast("double")
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)


@dataclass(frozen=True, eq=False)
class FeatureSet:
    """Named numeric and categorical feature expressions.

    Null and non-finite numeric values are replaced with 0, and categories are hashed into
    ``category_slots`` buckets, so null inputs and unseen categories need no special handling.
    """

    numbers: Mapping[str, Column]
    categories: Mapping[str, Column]
    category_slots: int = SLOTS_PER_CATEGORY

    def sized_for(self, df: DataFrame) -> FeatureSet:
        """Return a copy with the hash bucket count scaled to the category cardinality of ``df``."""
        counts = df.agg(*map(F.approx_count_distinct, self.categories.values())).first()
        return replace(self, category_slots=SLOTS_PER_CATEGORY * max(sum(counts), 1))

    def of_width(self, feature_count: int) -> FeatureSet:
        """Return a copy whose hash bucket count matches a model with ``feature_count`` features."""
        return replace(self, category_slots=feature_count - len(self.numbers))

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column."""
        numeric_cols = {
            f"_number_{name}": _finite_or_zero(value)
            for name, value in self.numbers.items()
        }
        categorical_cols = {
            f"_is_{name}": value.cast("string")
            for name, value in self.categories.items()
        }
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=self.category_slots,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_hashed"], outputCol=FEATURES
        )
        features_df = assembler.transform(
            hasher.transform(df.withColumns(numeric_cols | categorical_cols))
        )
        return features_df.drop(*numeric_cols, *categorical_cols, "_hashed")
