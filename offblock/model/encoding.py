"""Encode flights as numeric arrays matching MLlib's `OneHotEncoder` and `VectorAssembler`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr

from offblock.functions.columns import all_of
from offblock.functions.flights import has_all_features
from offblock.model.categories import CategoryIndex, index_column
from offblock.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def with_one_hot(flights: DataFrame, index: CategoryIndex) -> DataFrame:
    """Add the four one-hot `<feature>_enc` arrays, dropping flights with unknown categories."""
    columns = {
        f"{feature}_enc": _one_hot(index, feature) for feature in CATEGORICAL_FEATURES
    }
    return _encode_flights(flights, index, columns)


def with_feature_array(flights: DataFrame, index: CategoryIndex) -> DataFrame:
    """Return encodable flights with `features`: one-hot slots, then unscaled numeric features."""
    one_hot_arrays = (_one_hot(index, feature) for feature in CATEGORICAL_FEATURES)
    features = concat(*one_hot_arrays, array(*NUMERIC_FEATURES).cast("array<double>"))
    return _encode_flights(
        flights.where(has_all_features()), index, {"features": features}
    )


def _encode_flights(
    flights: DataFrame, index: CategoryIndex, columns: dict[str, Column]
) -> DataFrame:
    indexed_df = index.attach(flights).where(
        all_of(map(index.knows, CATEGORICAL_FEATURES))
    )
    return indexed_df.withColumns(columns).drop(
        *map(index_column, CATEGORICAL_FEATURES)
    )


def _one_hot(index: CategoryIndex, feature: str) -> Column:
    """One-hot encode a feature. The last category is dropped, so it encodes as all zeros."""
    width = max(index.sizes[feature] - 1, 0)
    full_array = (
        f"array_insert(array_repeat(0D, {width}), {index_column(feature)} + 1, 1D)"
    )
    return expr(f"slice({full_array}, 1, {width})")
