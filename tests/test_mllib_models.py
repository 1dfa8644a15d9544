"""Tests for loading pipelines trained and saved directly with MLlib."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from offblock.model.scoring import score_in_detail
from offblock.model.store import load_categories, load_model, save_model
from tests.helpers import NUMERIC_COLUMNS, make_df, random_flights

CATEGORICAL_COLUMNS = ["carrier", "origin", "dest", "dofW"]
INDEXED, ENCODED = (
    [name + suffix for name in CATEGORICAL_COLUMNS] for suffix in ("Indexed", "Enc")
)


@pytest.fixture(scope="module")
def flights(spark):
    return (
        make_df(spark, random_flights(1500))
        .withColumnRenamed("dofw", "dofW")
        .coalesce(1)
    )


def build_pipeline(encoders, feature_cols, classifier):
    labeler = Bucketizer(
        splits=[0, 40, float("inf")], inputCol="depdelay", outputCol="label"
    )
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    return Pipeline(stages=[*encoders, labeler, assembler, classifier])


def assert_scores_match_mllib(mllib_model, model, flights_df):
    expected = {row["_id"]: row for row in mllib_model.transform(flights_df).collect()}
    scored_rows = score_in_detail(flights_df, model).collect()
    assert len(scored_rows) == len(expected)
    assert {row.prediction for row in scored_rows} == {0.0, 1.0}
    for row in scored_rows:
        assert row.prediction == expected[row["_id"]].prediction
        assert row.delay_share == pytest.approx(expected[row["_id"]].probability[1])


def test_cross_validated_pipeline_predictions_match_mllib(spark, flights, tmp_path):
    encoders = [
        *(
            StringIndexer(inputCol=c, outputCol=f"{c}Indexed").fit(flights)
            for c in CATEGORICAL_COLUMNS
        ),
        *(
            OneHotEncoder(inputCol=f"{c}Indexed", outputCol=f"{c}Enc")
            for c in CATEGORICAL_COLUMNS
        ),
    ]
    tree = DecisionTreeClassifier(maxBins=7000, seed=1)
    cv_model = CrossValidator(
        estimator=build_pipeline(
            encoders, [*reversed(ENCODED), *NUMERIC_COLUMNS], tree
        ),
        estimatorParamMaps=ParamGridBuilder().addGrid(tree.maxDepth, [6]).build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        numFolds=2,
        seed=1,
    ).fit(flights)
    cv_model.save(str(tmp_path / "mllib"))

    model = load_model(spark, str(tmp_path / "mllib"))
    assert_scores_match_mllib(cv_model, model, flights)
    assert model.trials == ((6, cv_model.avgMetrics[0], True, None, 1500),)
    assert load_categories(spark, str(tmp_path / "mllib")) == model.categories
    save_model(spark, model, str(tmp_path / "tables"))
    assert load_model(spark, str(tmp_path / "tables")) == model


def test_pipeline_predictions_match_mllib_without_one_hot_encoding(
    spark, flights, tmp_path
):
    indexer = StringIndexer(
        inputCols=CATEGORICAL_COLUMNS, outputCols=INDEXED, handleInvalid="keep"
    )
    tree = DecisionTreeClassifier(maxDepth=6, seed=1)
    pipeline_model = build_pipeline([indexer], ["crsdephour", *INDEXED], tree).fit(
        flights
    )
    pipeline_model.save(str(tmp_path / "mllib"))
    assert_scores_match_mllib(
        pipeline_model, load_model(spark, str(tmp_path / "mllib")), flights
    )


@pytest.mark.parametrize(
    ("indexed", "numbers", "classifier", "complaint"),
    [
        (4, ["dist"], LogisticRegression, "does not end in a tree"),
        (4, ["arrdelay"], DecisionTreeClassifier, "other features"),
        (3, ["dist"], DecisionTreeClassifier, "the pipeline indexes"),
    ],
)
def test_load_model_rejects_unsupported_pipelines(
    spark, flights, tmp_path, indexed, numbers, classifier, complaint
):
    indexer = StringIndexer(
        inputCols=CATEGORICAL_COLUMNS[:indexed], outputCols=INDEXED[:indexed]
    )
    pipeline_model = build_pipeline(
        [indexer], INDEXED[:indexed] + numbers, classifier()
    ).fit(flights)
    pipeline_model.save(str(tmp_path / "mllib"))
    with pytest.raises(ValueError, match=complaint):
        load_model(spark, str(tmp_path / "mllib"))
