"""Model persistence as four small Parquet tables readable by any SQL tool, or an MLlib pipeline.

`saved_tree` has one row per node, `saved_categories` one per known category, and `saved_trials`
one per cross-validated depth. `saved_features` stores the feature order. Each save publishes a new
`version=N` directory and loading uses the latest, so jobs never read a partially written model
and older versions remain available.
"""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from offblock.actions import run_concurrently
from offblock.model.categories import Categories
from offblock.model.limits import collect_model_rows
from offblock.model.mllib_import import is_mllib_model, load_mllib_model
from offblock.model.scoring import DEPTH_TRIAL_SCHEMA, DelayModel, DepthTrial
from offblock.model.tree import NODE_SCHEMA, Node, Split, Tree
from offblock.schemas import FEATURES, INT, TEXT, build_schema
from offblock.sources.folders import StagingDir, entries, exists
from offblock.sources.tables import create_small_dataframe, table_path

_CATEGORY_SCHEMA = build_schema(feature=TEXT, category=TEXT, category_index=INT)
_FEATURE_SCHEMA = build_schema(position=INT, feature=TEXT)


def save_model(spark: SparkSession, model: DelayModel, path: str) -> str:
    """Save `model` as the latest version under `path` and return the version directory."""
    category_rows = [
        (feature, category, index)
        for feature, values in model.categories.values.items()
        for index, category in enumerate(values)
    ]
    tables = {
        "saved_tree": model.tree.node_table(spark),
        "saved_categories": create_small_dataframe(
            spark, category_rows, _CATEGORY_SCHEMA
        ),
        "saved_features": create_small_dataframe(
            spark, enumerate(FEATURES), _FEATURE_SCHEMA
        ),
        "saved_trials": create_small_dataframe(spark, model.trials, DEPTH_TRIAL_SCHEMA),
    }
    with StagingDir(spark, path) as staging_dir:

        def write_table(name: str, df: DataFrame) -> None:
            df.coalesce(1).write.parquet(table_path(staging_dir.path, name))

        run_concurrently(
            spark, [partial(write_table, *table) for table in tables.items()]
        )
        return _publish_version(spark, staging_dir, path)


def save_pipeline(spark: SparkSession, pipeline: PipelineModel, path: str) -> str:
    """Save a new version in MLlib format and return its directory for `PipelineModel.load`."""
    with StagingDir(spark, path) as staging_dir:
        pipeline.write().session(spark).save(staging_dir.path)
        return _publish_version(spark, staging_dir, path)


def load_model(spark: SparkSession, path: str) -> DelayModel:
    """Load the latest model version in either format, or `path` itself if it is unversioned."""
    folder = _resolve_model_dir(spark, path)
    if is_mllib_model(spark, folder):
        return load_mllib_model(spark, folder)
    readers = (_read_tree, _read_categories, _read_trials, _validate_features)
    *components, _ = run_concurrently(
        spark, [partial(reader, spark, folder) for reader in readers]
    )
    return DelayModel(*components)


def load_categories(spark: SparkSession, path: str) -> Categories:
    """Load only the categories of the model that `load_model` would return."""
    folder = _resolve_model_dir(spark, path)
    if is_mllib_model(spark, folder):
        return load_mllib_model(spark, folder).categories
    return _read_categories(spark, folder)


def _publish_version(spark: SparkSession, staging_dir: StagingDir, path: str) -> str:
    version = _get_latest_version(spark, path) + 1
    while not staging_dir.publish(f"version={version}"):
        version += 1
    return staging_dir.path


def _resolve_model_dir(spark: SparkSession, path: str) -> str:
    version = _get_latest_version(spark, path)
    return f"{path}/version={version}" if version else path


def _get_latest_version(spark: SparkSession, path: str) -> int:
    version_dirs = entries(spark, path, "version=*")
    return max((int(name.removeprefix("version=")) for name in version_dirs), default=0)


def _read_tree(spark: SparkSession, folder: str) -> Tree:
    rows = _read_rows(spark, table_path(folder, "saved_tree"), NODE_SCHEMA)
    rows.sort(key=lambda row: row.node_path)
    return Tree({row.node_path: _row_to_node(row) for row in rows})


def _read_categories(spark: SparkSession, folder: str) -> Categories:
    rows = _read_rows(spark, table_path(folder, "saved_categories"), _CATEGORY_SCHEMA)
    rows.sort(key=lambda row: (row.category_index or 0, row.category))
    return Categories.from_pairs((row.feature, row.category) for row in rows)


def _read_trials(spark: SparkSession, folder: str) -> tuple[DepthTrial, ...]:
    path = table_path(folder, "saved_trials")
    rows = _read_rows(spark, path, DEPTH_TRIAL_SCHEMA) if exists(spark, path) else []
    return tuple(sorted(DepthTrial(*row) for row in rows))


def _validate_features(spark: SparkSession, folder: str) -> None:
    """Raise if the saved features differ from `FEATURES`. A missing table is assumed to match."""
    path = table_path(folder, "saved_features")
    if exists(spark, path):
        feature_rows = sorted(_read_rows(spark, path, _FEATURE_SCHEMA))
        if tuple(row.feature for row in feature_rows) != FEATURES:
            raise ValueError(f"the model in {folder} was trained on other features")


def _read_rows(spark: SparkSession, path: str, schema: StructType) -> list[Row]:
    return collect_model_rows(
        spark.read.schema(schema).parquet(path), f"rows in {path}"
    )


def _row_to_node(row: Row) -> Node:
    split = None
    if row.feature is not None:
        categories = (row.categories or ()) if row.category is None else (row.category,)
        split = Split(row.feature, tuple(categories), row.threshold)
    return Node(
        split,
        row.prediction,
        row.delay_share,
        row.flights or 0,
        row.delayed_flights or 0,
    )
