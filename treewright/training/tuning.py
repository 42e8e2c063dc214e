"""Cross-validation and grid search, with preprocessing and bins refitted inside every fold."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from itertools import product
from operator import attrgetter
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, posexplode

from treewright.functions.values import column, require_columns
from treewright.operators.encoding import FeatureSpec, fit_fold_encodings
from treewright.operators.evaluation import binned_roc_auc, roc_auc
from treewright.operators.scoring import Scorer
from treewright.sources.tables import create_small_dataframe
from treewright.training.boosting import boost, prepare_problem
from treewright.training.fitted import BoostedModel
from treewright.training.learners import GradientBoosting, Learner
from treewright.workspace import run_concurrently


class Trial(NamedTuple):
    """A candidate learner and its ROC AUC on each held-out fold."""

    learner: Learner
    fold_aucs: list[float]

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)


def grid(base: Learner, **choices: Sequence) -> list[Learner]:
    """Return a copy of ``base`` for each combination of ``choices``. The last hyperparameter varies fastest."""
    combinations = (dict(zip(choices, values)) for values in product(*choices.values()))
    return [
        base.from_parameters(asdict(base) | combination) for combination in combinations
    ]


# Number of ROC curve bins that the built-in searches use to compare candidates.
SEARCH_BINS = 1_000
DEFAULT_CHOICES = {
    "max_depth": (4, 6, 8),
    "n_trees": (50, 100),
    "step_size": (0.05, 0.1),
}
DEFAULT_GRID = tuple(grid(GradientBoosting(), **DEFAULT_CHOICES))


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest mean AUC, choosing the first on ties."""
    return max(trials, key=lambda trial: trial.mean_auc)


def build_trial_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, numbered from 1, with its main hyperparameters, AUCs and an ``is_best`` flag."""
    best_trial = select_best_trial(trials)
    get_params = attrgetter("max_depth", "n_trees", "step_size")
    return create_small_dataframe(
        spark,
        (
            (
                candidate_no,
                *get_params(trial.learner),
                trial.fold_aucs,
                trial.mean_auc,
                trial is best_trial,
            )
            for candidate_no, trial in enumerate(trials, start=1)
        ),
        "candidate_no int, max_depth int, n_trees int, step_size double, "
        "fold_aucs array<double>, mean_auc double, is_best boolean",
    )


def train_per_fold(
    df: DataFrame, spec: FeatureSpec, learners: Sequence[Learner], n_folds: int
) -> dict[tuple[int, Learner], BoostedModel]:
    """Train a model for each ``fold`` value and learner, holding that fold out of preprocessing and training."""
    require_columns(df, [spec.label, "fold"], "cross-validation")
    encodings = fit_fold_encodings(df, spec, n_folds)
    learners_by_binning = defaultdict(list)
    for learner in learners:
        learners_by_binning[
            type(learner),
            learner.max_bins,
            learner.weight_column,
            learner.positive_weight,
        ].append(learner)
    tasks = list(product(range(n_folds), learners_by_binning.values()))
    problems = run_concurrently(
        df.sparkSession,
        lambda fold, group: prepare_problem(
            df.filter(col("fold") != fold), encodings[fold], group
        ),
        tasks,
    )
    return {
        (fold, learner): model
        for (fold, group), models in zip(tasks, boost(problems))
        for learner, model in zip(group, models)
    }


def predict_out_of_fold(
    df: DataFrame, spec: FeatureSpec, learner: Learner, n_folds: int = 3
) -> DataFrame:
    """Score each row with the model that was trained without its ``fold``."""
    models = train_per_fold(df, spec, [learner], n_folds)
    prediction_dfs = (
        models[fold, learner].transform(df.filter(col("fold") == fold))
        for fold in range(n_folds)
    )
    return reduce(DataFrame.union, prediction_dfs)


def cross_validate(
    df: DataFrame,
    spec: FeatureSpec,
    candidates: Sequence[Learner] = DEFAULT_GRID,
    n_folds: int = 3,
    n_bins: int | None = None,
) -> list[Trial]:
    """Evaluate each candidate's ROC AUC on each ``fold``. Raise ``ValueError`` if a fold is missing a class.

    AUCs are exact by default. With ``n_bins``, they are accurate to within ``2 / n_bins`` and computing them only
    shuffles counts. Candidates that differ only in ``n_trees`` share one training run, since the smaller ensembles
    are prefixes of the largest.
    """
    _require_both_classes(df, spec.label, n_folds)
    indices_by_params = defaultdict(list)
    for index, candidate in enumerate(candidates):
        indices_by_params[replace(candidate, n_trees=1)].append(index)
    candidate_groups = {
        max(
            (candidates[i] for i in indices), key=lambda learner: learner.n_trees
        ): indices
        for indices in indices_by_params.values()
    }
    models = train_per_fold(df, spec, list(candidate_groups), n_folds)

    def compute_validation_margins(fold: int) -> DataFrame:
        margins = (
            Scorer(models[fold, largest_learner].ensemble).staged_margins(
                [candidates[i].n_trees for i in indices]
            )
            for largest_learner, indices in candidate_groups.items()
        )
        encoded_df = models[fold, next(iter(candidate_groups))].encoding.transform(
            df.filter(col("fold") == fold)
        )
        return encoded_df.select(
            "fold",
            column(spec.label),
            posexplode(concat(*margins)).alias("place", "margin"),
        )

    scored_df = reduce(DataFrame.union, map(compute_validation_margins, range(n_folds)))
    candidate_indices = [
        index for indices in candidate_groups.values() for index in indices
    ]
    compute_auc = partial(binned_roc_auc, n_bins=n_bins) if n_bins else roc_auc
    auc_rows = compute_auc(
        scored_df, "margin", spec.label, by=["fold", "place"]
    ).collect()
    auc_by_candidate_fold = {
        (candidate_indices[row.place], row.fold): row.auc for row in auc_rows
    }
    return [
        Trial(
            candidate, [auc_by_candidate_fold[index, fold] for fold in range(n_folds)]
        )
        for index, candidate in enumerate(candidates)
    ]


def _require_both_classes(df: DataFrame, label_col: str, n_folds: int) -> None:
    require_columns(df, [label_col, "fold"], "cross-validation")
    valid_df = df.filter(
        col("fold").between(0, n_folds - 1) & column(label_col).isin(0, 1)
    )
    n_classes_by_fold = Counter(
        row.fold
        for row in valid_df.select("fold", column(label_col)).distinct().collect()
    )
    if invalid_folds := [
        str(fold) for fold in range(n_folds) if n_classes_by_fold[fold] < 2
    ]:
        raise ValueError(
            f"these folds lack one of the two classes: {', '.join(invalid_folds)}"
        )
