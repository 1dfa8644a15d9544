"""Import delay models saved by MLlib as a `CrossValidatorModel` or a `PipelineModel`.

The pipeline must index the four categorical features, may one-hot encode them, and must assemble
them with numeric features for a decision tree. Once loaded, it scores like any other model.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoderModel,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType

from offblock.model.categories import Categories
from offblock.model.learner import FeatureSlot, read_splits
from offblock.model.limits import collect_model_rows
from offblock.model.scoring import DelayModel, DepthTrial
from offblock.model.tree import ROOT, Node, Tree
from offblock.schemas import (
    CATEGORICAL_FEATURES,
    DOUBLE,
    INT,
    NUMERIC_FEATURES,
    build_schema,
)
from offblock.sources.folders import exists

# The required columns of MLlib's node table. `impurityStats` is the training weight of each class.
_SAVED_NODE_SCHEMA = build_schema(
    id=INT, prediction=DOUBLE, impurityStats=ArrayType(DOUBLE)
)


def is_mllib_model(spark: SparkSession, path: str) -> bool:
    """Return whether the directory was written by MLlib."""
    return exists(spark, f"{path}/metadata")


def load_mllib_model(spark: SparkSession, path: str) -> DelayModel:
    """Load the pipeline at `path`, or the best model if it holds a `CrossValidatorModel`."""
    if exists(spark, f"{path}/bestModel"):
        cv_model = CrossValidatorModel.read().session(spark).load(path)
        model = _convert_pipeline(spark, cv_model.bestModel, f"{path}/bestModel")
        return replace(
            model,
            trials=_extract_depth_trials(cv_model, model.tree.nodes[ROOT].flights),
        )
    return _convert_pipeline(
        spark, PipelineModel.read().session(spark).load(path), path
    )


def _extract_depth_trials(
    cv_model: CrossValidatorModel, num_flights: int
) -> tuple[DepthTrial, ...]:
    """Return the trials if cross-validation tuned only `maxDepth` on accuracy, otherwise `()`."""
    grid = [
        {p.name: v for p, v in params.items()}
        for params in cv_model.getEstimatorParamMaps()
    ]
    uses_accuracy = cv_model.getEvaluator().getMetricName() == "accuracy"
    if not uses_accuracy or any(params.keys() != {"maxDepth"} for params in grid):
        return ()
    best_depth = cv_model.bestModel.stages[-1].getMaxDepth()
    means = sorted(
        zip((params["maxDepth"] for params in grid), cv_model.avgMetrics, strict=True)
    )
    return tuple(
        DepthTrial(depth, mean, depth == best_depth, None, num_flights)
        for depth, mean in means
    )


def _convert_pipeline(
    spark: SparkSession, pipeline: PipelineModel, path: str
) -> DelayModel:
    """Convert a pipeline loaded from `path` to a `DelayModel`."""
    *encoders, tree_model = pipeline.stages
    if (
        not isinstance(tree_model, DecisionTreeClassificationModel)
        or tree_model.numClasses != 2
    ):
        raise ValueError(
            f"the pipeline in {path} does not end in a tree of two classes"
        )
    if tree_model.isSet("thresholds"):
        raise ValueError(f"the tree in {path} has class thresholds")
    categories, column_slots = _trace_column_lineage(encoders)
    slots = column_slots.get(tree_model.getFeaturesCol(), [])
    if len(slots) != tree_model.numFeatures:
        raise ValueError(f"the tree in {path} was trained on other features")

    splits = read_splits(tree_model, slots, categories)
    nodes_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
        f"{path}/stages/*_{tree_model.uid}/data"
    )
    rows = sorted(collect_model_rows(nodes_df, f"nodes in {path}"))
    nodes = {}
    for node_path, (_, prediction, weights) in zip(splits, rows, strict=True):
        flights, delayed = sum(weights), weights[1]
        counts = (round(flights), round(delayed))
        nodes[node_path] = Node(
            splits[node_path], prediction, delayed / flights, *counts
        )
    return DelayModel(Tree(dict(sorted(nodes.items()))), categories)


def _trace_column_lineage(
    stages: Iterable[Transformer],
) -> tuple[Categories, dict[str, list[FeatureSlot]]]:
    """Return the stages' category vocabularies and the feature slots of each output column."""
    vocabularies: dict[str, tuple[str, ...]] = {}
    column_slots = {name: [FeatureSlot(name)] for name in NUMERIC_FEATURES}
    for stage in stages:
        if isinstance(stage, StringIndexerModel):
            for (source, target), labels in zip(
                _get_input_output_columns(stage), stage.labelsArray, strict=True
            ):
                vocabularies[source.lower()] = tuple(labels)
                column_slots[target] = [FeatureSlot(source.lower())]
        elif isinstance(stage, OneHotEncoderModel):
            for (source, target), size in zip(
                _get_input_output_columns(stage), stage.categorySizes, strict=True
            ):
                width = (
                    size + (stage.getHandleInvalid() == "keep") - stage.getDropLast()
                )
                column_slots[target] = [
                    FeatureSlot(feature, category)
                    for feature, _ in column_slots.get(source, [])
                    for category in vocabularies.get(feature, ())[:width]
                ]
        elif isinstance(stage, VectorAssembler):
            input_slots = (column_slots.get(name, []) for name in stage.getInputCols())
            column_slots[stage.getOutputCol()] = [
                slot for slots in input_slots for slot in slots
            ]
        elif not isinstance(stage, Bucketizer):
            raise ValueError(
                f"a delay model cannot have a {type(stage).__name__} stage"
            )
    if sorted(vocabularies) != sorted(CATEGORICAL_FEATURES):
        raise ValueError(
            f"the pipeline indexes {sorted(vocabularies)}, not {sorted(CATEGORICAL_FEATURES)}"
        )
    return Categories(vocabularies), column_slots


def _get_input_output_columns(
    stage: StringIndexerModel | OneHotEncoderModel,
) -> list[tuple[str, str]]:
    """Return the stage's `(input, output)` column name pairs."""
    if stage.isSet("inputCols"):
        return list(zip(stage.getInputCols(), stage.getOutputCols(), strict=True))
    return [(stage.getInputCol(), stage.getOutputCol())]
