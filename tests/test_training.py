"""Test model training against an exhaustive split search and MLlib's CrossValidator."""

import math
from collections import Counter
from datetime import date

import pandas as pd
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder

from offblock.functions.draws import uniform, with_row_key
from offblock.functions.flights import delay_class
from offblock.jobs.modelling import train_from_csv, train_from_files
from offblock.model import examples
from offblock.model.learner import TreeLearner
from offblock.model.scoring import score, score_in_detail
from offblock.model.store import load_model
from offblock.model.training import TreeSettings, grow, train
from offblock.operators.sampling import balanced_sample
from offblock.plans.new_model import grow_delay_tree, readable_delay_tree
from offblock.plans.sampling import balanced_training_sample
from offblock.schemas import LINE_SCHEMA
from tests.data_folders import CSV_HEADER
from tests.helpers import (
    CATEGORY_COLUMNS,
    NUMERIC_COLUMNS,
    as_json,
    csv_line,
    collect_as_dicts,
    flight,
    make_df,
    line_rows,
    random_flights,
    read_table_rows,
    session_settings,
    usable,
    write_text_file,
    write_parquet,
)


def label_flights(rows):
    flights = pd.DataFrame(usable(rows))
    return flights.assign(delayed=flights.depdelay >= 40, dofw=flights.dofw.astype(str))


def route_flights_to_nodes(nodes, flights, path="T"):
    """Yield each node's path and the flights routed to that node."""
    yield path, flights
    node = nodes[path]
    if node["feature"] is not None:
        values = flights[node["feature"]]
        if node["threshold"] is not None:
            left_mask = values <= node["threshold"]
        else:
            left_mask = values.isin(node.get("categories") or [node["category"]])
        yield from route_flights_to_nodes(nodes, flights[left_mask], path + "L")
        yield from route_flights_to_nodes(nodes, flights[~left_mask], path + "R")


def compute_weighted_gini(num_flights, num_delayed):
    """Return the Gini impurity multiplied by the number of flights."""
    return (
        2 * num_delayed * (num_flights - num_delayed) / num_flights
        if num_flights
        else 0.0
    )


def gain(parent, left):
    right = (parent[0] - left[0], parent[1] - left[1])
    return (
        compute_weighted_gini(*parent)
        - compute_weighted_gini(*left)
        - compute_weighted_gini(*right)
    )


def compute_best_gain(flights, dropped_categories):
    parent_counts = (len(flights), flights.delayed.sum())
    gains = [0.0]
    for feature in CATEGORY_COLUMNS + NUMERIC_COLUMNS:
        split_counts = flights.groupby(feature).delayed.agg(["size", "sum"])
        if feature in NUMERIC_COLUMNS:
            split_counts = split_counts.cumsum()
        else:
            split_counts = split_counts.drop(
                dropped_categories[feature], errors="ignore"
            )
        gains += [
            gain(parent_counts, left_counts) for left_counts in split_counts.to_numpy()
        ]
    return max(gains)


def get_least_frequent_value(rows, feature):
    counts = Counter(str(row[feature]) for row in rows if row[feature] is not None)
    return max(counts, key=lambda value: (-counts[value], value))


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_every_split_maximizes_gini_gain(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = read_table_rows(tables_dir, "train_flights")
    dropped_categories = {
        feature: get_least_frequent_value(rows, feature) for feature in CATEGORY_COLUMNS
    }
    nodes = {
        row["node_path"]: row
        for row in collect_as_dicts(grow_delay_tree(spark, tables_dir))
    }
    counts = {
        path: (node["flights"], node["delayed_flights"]) for path, node in nodes.items()
    }
    flights_by_node = dict(route_flights_to_nodes(nodes, label_flights(rows)))

    assert flights_by_node.keys() == nodes.keys()
    assert max(map(len, nodes)) == 7
    for path, flights in flights_by_node.items():
        assert counts[path] == (len(flights), flights.delayed.sum())
        assert nodes[path]["prediction"] == float(flights.delayed.mean() > 0.5)
        if nodes[path]["feature"] is not None:
            actual_gain = gain(counts[path], counts[path + "L"])
            assert actual_gain == pytest.approx(
                compute_best_gain(flights, dropped_categories)
            )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_readable_tree_counts_all_flights_but_predicts_from_sample(
    spark, request, folder
):
    tables_dir = request.getfixturevalue(folder)
    nodes = {
        row["node_path"]: row
        for row in collect_as_dicts(readable_delay_tree(spark, tables_dir))
    }
    assert any(len(node["categories"] or ()) > 1 for node in nodes.values())
    for path, flights in route_flights_to_nodes(
        nodes, label_flights(read_table_rows(tables_dir, "train_flights"))
    ):
        assert nodes[path]["flights"] == len(flights)
        assert nodes[path]["delayed_flights"] == flights.delayed.sum()
    for path, flights in route_flights_to_nodes(
        nodes,
        label_flights(collect_as_dicts(balanced_training_sample(spark, tables_dir))),
    ):
        assert nodes[path]["prediction"] == float(flights.delayed.mean() > 0.5)


def test_training_matches_mllib_cross_validator_on_same_folds(spark):
    df = with_row_key(make_df(spark, random_flights(4000)))
    settings = TreeSettings(depths=(1, 2, 6))
    result = train(df, settings)

    fold = (uniform(settings.seed, "fold") * 3).cast("int")
    sample_df = balanced_sample(df).withColumns({"label": delay_class(), "fold": fold})
    learner = TreeLearner(
        result.model.categories, False, settings.max_bins, settings.seed
    )
    features_df = learner.vectorize(sample_df, "_id", "fold")
    classifier = DecisionTreeClassifier(maxBins=7000)
    cv_model = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(classifier.maxDepth, settings.depths)
        .build(),
        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
        foldCol="fold",
        parallelism=3,
    ).fit(features_df)
    best_model = cv_model.bestModel

    assert list(result.mean_accuracy.values()) == pytest.approx(cv_model.avgMetrics)
    assert result.depth == best_model.getMaxDepth() == 2
    tree = result.model.tree
    assert {
        path: node.split for path, node in tree.nodes.items()
    } == learner.read_splits(best_model)

    predictions = {r["_id"]: r for r in score_in_detail(df, result.model).collect()}
    for row in best_model.transform(features_df).collect():
        assert predictions[row["_id"]].prediction == row.prediction
        assert predictions[row["_id"]].delay_share == pytest.approx(row.probability[1])

    expected_importances = Counter()
    for slot, weight in zip(
        learner.slots, best_model.featureImportances.toArray(), strict=True
    ):
        expected_importances[slot.feature] += weight
    importances = {
        row.feature: row.importance for row in tree.importance_table(spark).collect()
    }
    assert importances == pytest.approx(dict(expected_importances))


@pytest.mark.parametrize("category_sets", [False, True])
def test_pruned_tree_matches_tree_trained_to_same_depth(spark, category_sets):
    df = make_df(spark, random_flights(1500))
    trees = {
        depth: grow(df, TreeSettings(depths=(depth,), category_sets=category_sets)).tree
        for depth in (4, 5, 6)
    }
    assert {depth: trees[6].cut(depth) for depth in trees} == trees
    assert trees[4] != trees[6]


def test_large_deep_tree_has_correct_node_counts(spark):
    rows = random_flights(3000)
    tree = grow(make_df(spark, rows), TreeSettings(depths=(12,))).tree
    nodes = {row["node_path"]: row for row in collect_as_dicts(tree.node_table(spark))}
    assert len(nodes) > 255 and max(map(len, nodes)) == 13
    for path, flights in route_flights_to_nodes(nodes, label_flights(rows)):
        assert nodes[path]["flights"] == len(flights)


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    df = make_df(spark, random_flights(1000)).selectExpr(
        "*", "xxhash64(_id) AS row_key"
    )
    single_task_result = train(df)
    monkeypatch.setattr(examples, "MAX_SLOTS_PER_TASK", 500)
    assert train(df.repartition(7)) == single_task_result


@pytest.mark.parametrize("form", ["CSV file", "table of CSV lines", "JSON file"])
def test_model_is_independent_of_input_split_size(spark, tmp_path, form):
    flights = random_flights(1500) + [flight()] * 300
    lines = [CSV_HEADER] + [
        csv_line(
            origin=f["origin"],
            crs_dep_time=int(f["crsdeptime"]),
            dep_delay_new=f["depdelay"],
        )
        for f in flights
    ]
    if form == "table of CSV lines":
        rows = line_rows("a", lines)
        path = write_parquet(
            tmp_path / "a.parquet", rows, LINE_SCHEMA, row_group_size=100
        )
    else:
        file_lines = lines if form == "CSV file" else map(as_json, flights)
        path = write_text_file(tmp_path / "a.txt", file_lines)

    models = []
    for split_size in ("128m", "9k"):
        model_path = str(tmp_path / split_size / "model")
        settings = TreeSettings(depths=(2, 3))
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            if form == "JSON file":
                train_from_files(
                    spark, path, path, model_path, f"{model_path}-reports", settings
                )
            else:
                train_from_csv(
                    spark, path, date(2023, 3, 1), model_path, settings=settings
                )
        models.append(load_model(spark, model_path))
    assert models[0] == models[1]


def test_training_reads_each_flight_once(spark):
    df = make_df(spark, random_flights(300))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    assert (
        train(df.mapInArrow(count_rows, df.schema)).usable_flights
        == rows_read.value
        == 300
    )


def test_accuracy_tie_selects_smallest_depth(spark):
    flights = [flight(crsdephour=h, depdelay=60.0 * (h > 17)) for h in (8, 20)] * 200
    result = train(make_df(spark, flights), TreeSettings(depths=(6, 5, 4)))
    assert result.mean_accuracy == {4: 1.0, 5: 1.0, 6: 1.0}
    assert result.depth == 4


@pytest.mark.parametrize("category_sets", [False, True])
@pytest.mark.parametrize("delayed_flights", [0, 1, 2])
def test_training_handles_fewer_flights_than_categories(
    spark, category_sets, delayed_flights
):
    delays = [50.0 if n < delayed_flights else None for n in range(9)]
    df = make_df(
        spark, [flight(origin=f"A{n}", depdelay=d) for n, d in enumerate(delays)]
    )
    model = train(df, TreeSettings(category_sets=category_sets)).model
    predictions = [row.prediction for row in score(df, model).collect()]
    assert predictions == [float(delayed_flights > 0)] * 9


def test_training_treats_infinite_features_as_extreme_values(spark):
    delays = {-math.inf: 60.0, 500.0: 0.0, math.inf: 60.0}
    df = make_df(
        spark, [flight(dist=miles, depdelay=delay) for miles, delay in delays.items()]
    )
    assert [row.prediction for row in score(df, grow(df)).collect()] == [1.0, 0.0, 1.0]


def test_settings_reject_fewer_than_two_folds():
    with pytest.raises(ValueError, match="two folds"):
        TreeSettings(folds=1)


def test_settings_reject_depth_above_mllib_limit():
    with pytest.raises(ValueError, match="between 0 and 30"):
        TreeSettings(depths=(6, 31))
