"""Delay model training: balance the classes, cross-validate tree depth, and fit the full sample."""

import logging
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass
from statistics import fmean

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from offblock.functions.draws import uniform, with_row_key
from offblock.model.categories import Categories
from offblock.model.examples import TrainingSet, condensed
from offblock.model.learner import TreeLearner
from offblock.model.scoring import DelayModel, DepthTrial
from offblock.model.tree import ROOT
from offblock.operators.sampling import ON_TIME_FRACTION, SEED, is_in_balanced_sample

log = logging.getLogger(__name__)

# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# Name of the sample weight for the tree trained with no fold held out.
_FULL_SAMPLE = "whole"


@dataclass(frozen=True)
class TreeSettings:
    """Training hyperparameters. `category_sets` allows multiple categories per split."""

    depths: tuple[int, ...] = (4, 5, 6)
    folds: int = 3
    max_bins: int = 7000
    on_time_share: float = ON_TIME_FRACTION
    seed: int = SEED
    category_sets: bool = False

    def __post_init__(self) -> None:
        if not self.depths or self.folds < 2:
            raise ValueError("cross-validation needs at least one depth and two folds")
        if not all(0 <= depth <= MAX_DEPTH for depth in self.depths):
            raise ValueError(
                f"depths must lie between 0 and {MAX_DEPTH}: {self.depths}"
            )

    def learner(self, categories: Categories) -> TreeLearner:
        """Create a `TreeLearner` for `categories` using these settings."""
        return TreeLearner(categories, self.category_sets, self.max_bins, self.seed)


DEFAULT_SETTINGS = TreeSettings()


@dataclass(frozen=True)
class TrainingResult:
    """A trained model, its selected max depth, and the mean validation accuracy per depth."""

    model: DelayModel
    depth: int
    mean_accuracy: Mapping[int, float | None]
    usable_flights: int


def train(
    flights: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> TrainingResult:
    """Fit a tree on a balanced sample of usable flights, selecting depth by cross-validation.

    Categories are collected from all `flights` before filtering or sampling. Ties go to the smaller
    depth. If no flights are usable, the tree is a single node that predicts on time.
    """
    with _sample_with_fold_weights(flights, settings) as training_set:
        return _cross_validate(training_set, settings.depths)


def train_pipeline(
    flights: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS
) -> PipelineModel:
    """Train as in `train`, but return a plain MLlib pipeline for use without this library.

    Empty codes are treated as null because MLlib does not allow empty attribute names.
    """
    with _sample_with_fold_weights(flights.replace("", None), settings) as training_set:
        return training_set.fit_pipeline(
            _FULL_SAMPLE, _cross_validate(training_set, settings.depths).depth
        )


def grow(flights: DataFrame, settings: TreeSettings = DEFAULT_SETTINGS) -> DelayModel:
    """Fit one tree at the largest depth on all usable flights, without sampling or validation."""
    include_all = lit(True)
    with condensed(
        flights, include_all, {_FULL_SAMPLE: include_all}, settings.learner
    ) as training_set:
        tree = training_set.fit_all(max(settings.depths))[_FULL_SAMPLE].tree
        return DelayModel(tree, training_set.learner.categories)


def _sample_with_fold_weights(
    flights: DataFrame, settings: TreeSettings
) -> AbstractContextManager[TrainingSet]:
    """Build the balanced sample, with one weight for the full sample and one per held-out fold."""
    in_sample = is_in_balanced_sample(settings.on_time_share, settings.seed)
    fold = floor(uniform(settings.seed, "fold") * settings.folds)
    folds_df = with_row_key(flights).withColumn("fold", fold)
    fold_masks = {f"without_fold_{n}": col("fold") != n for n in range(settings.folds)}
    return condensed(
        folds_df, in_sample, {_FULL_SAMPLE: lit(True), **fold_masks}, settings.learner
    )


def _cross_validate(
    training_set: TrainingSet, depths: tuple[int, ...]
) -> TrainingResult:
    """Cross-validate like MLlib's `CrossValidator`, but reuse one fit per fold for all depths.

    Trees are grown greedily, so a shallower tree is a truncation of the deepest one. The
    full-sample tree is likewise fit alongside the folds and then pruned to the selected depth.
    """
    fits = training_set.fit_all(max(depths))
    fold_fits = [fit for fit in fits.values() if fit.held_out]
    mean_accuracy = {
        depth: fmean(fit.accuracy(depth) for fit in fold_fits) if fold_fits else None
        for depth in sorted(depths)
    }
    best_depth = max(mean_accuracy, key=lambda depth: mean_accuracy[depth] or 0.0)
    log.info("chose depth %d by mean held-out accuracy: %s", best_depth, mean_accuracy)
    tree = fits[_FULL_SAMPLE].tree.cut(best_depth)
    counts = (training_set.usable_flights, tree.nodes[ROOT].flights)
    trials = (
        DepthTrial(depth, mean, depth == best_depth, *counts)
        for depth, mean in mean_accuracy.items()
    )
    model = DelayModel(tree, training_set.learner.categories, tuple(trials))
    return TrainingResult(model, best_depth, mean_accuracy, training_set.usable_flights)
