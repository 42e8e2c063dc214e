"""The boosting loop. Each pass is one Spark job that grows the current tree of every active model by one level.

Models share passes, so a full cross-validation grid needs no more jobs than its deepest model alone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from treewright.functions.values import require_columns
from treewright.operators.encoding import Encoding, FeatureSpec, fit_encoding
from treewright.training.binning import Binning, find_thresholds
from treewright.training.block_tasks import (
    FieldGroups,
    ModelKey,
    add_histograms,
    group_fields,
    sum_histograms,
)
from treewright.training.blocks import BlockCache, CellTable
from treewright.training.fitted import BoostedModel
from treewright.training.growth import TreeGrower, StopRule
from treewright.training.learners import Learner
from treewright.training.wide import boost_wide

# Tasks apply pending trees on the fly until a model has this many; then the cached log-odds are updated.
# A tree counts once per mask word, i.e. once per 64 leaves.
TREES_PER_UPDATE = 5
# Histogram memory budget per task. Models are batched to fit; one that exceeds it alone falls back to boost_wide.
MAX_HISTOGRAM_BYTES = 128 * 2**20
# Field group lookup tables must fit in the CPU cache, and are only worthwhile with enough cells per code.
MAX_JOINT_CODES = 4_096
CELLS_PER_CODE = 500


class TrainingProblem(NamedTuple):
    """A cell table, its binning and the learners to train on it."""

    table: CellTable
    binning: Binning
    learners: Sequence[Learner]


def train(df: DataFrame, spec: FeatureSpec, learner: Learner) -> BoostedModel:
    """Fit the feature encoding and then the trees on rows labelled 0 or 1."""
    require_columns(df, [spec.label], "training")
    return train_encoded(df, fit_encoding(df, spec), learner)


def train_encoded(df: DataFrame, encoding: Encoding, learner: Learner) -> BoostedModel:
    """Fit the trees on raw rows labelled 0 or 1, using an already fitted encoding."""
    return boost([prepare_problem(df, encoding, [learner])])[0][0]


def prepare_problem(
    df: DataFrame,
    encoding: Encoding,
    learners: Sequence[Learner],
    thresholds: Mapping[str, Sequence[float]] | None = None,
) -> TrainingProblem:
    """Aggregate raw rows into cells, after which ``df`` is not read again.

    All learners must have the same type, ``max_bins`` and weighting.
    """
    require_columns(df, filter(None, [learners[0].weight_column]), "weighted training")
    binning = Binning(
        encoding, thresholds or find_thresholds(df, encoding, learners[0]), learners[0]
    )
    return TrainingProblem(binning.cells(df), binning, learners)


def boost(
    problems: Sequence[TrainingProblem], should_stop: StopRule | None = None
) -> list[list[BoostedModel]]:
    """Train a model for every learner of every problem. Models whose histograms fit in a task share passes."""
    initial_log_odds = [
        [
            learner.starting_log_odds(table.n_positive, table.n_rows)
            for learner in learners
        ]
        for table, _, learners in problems
    ]
    growers = {
        (table_no, model_no): TreeGrower(problem.binning, learner, should_stop)
        for table_no, problem in enumerate(problems)
        for model_no, learner in enumerate(problem.learners)
        if _estimate_histogram_bytes(problem.binning, learner) <= MAX_HISTOGRAM_BYTES
    }
    if growers:
        joints = [_plan_field_groups(problem, growers) for problem in problems]
        with closing(
            BlockCache([problem.table for problem in problems], initial_log_odds)
        ) as blocks:
            while active := _select_grower_batch(growers):
                _grow_one_level(
                    blocks,
                    active,
                    {key for key, grower in growers.items() if grower.is_done},
                    joints,
                )

    def build_model(table_no: int, model_no: int) -> BoostedModel:
        table, binning, learners = problems[table_no]
        learner = learners[model_no]
        base_margin = initial_log_odds[table_no][model_no]
        grower = growers.get((table_no, model_no))
        trees = (
            grower.trees
            if grower
            else boost_wide(table, binning, learner, base_margin, should_stop)
        )
        return BoostedModel.of(binning.encoding, learner, trees, base_margin)

    return [
        [build_model(table_no, i) for i in range(len(margins))]
        for table_no, margins in enumerate(initial_log_odds)
    ]


def _plan_field_groups(
    problem: TrainingProblem, growers: Mapping[ModelKey, TreeGrower]
) -> FieldGroups:
    """Group the problem's fields, limiting group size by the cell count and the histogram memory budget."""
    bytes_per_code = sum(
        _estimate_histogram_bytes(grower.binning, grower.learner)
        // grower.binning.n_slots
        for grower in growers.values()
    )
    code_budget = MAX_HISTOGRAM_BYTES // (
        bytes_per_code * len(problem.binning.spec.fields)
    )
    max_codes = min(
        MAX_JOINT_CODES, problem.table.n_cells // CELLS_PER_CODE, code_budget
    )
    return group_fields(problem.binning.bounds, max_codes)


def _grow_one_level(
    blocks: BlockCache,
    growers: Mapping[ModelKey, TreeGrower],
    finished_models: set[ModelKey],
    joints: Sequence[FieldGroups],
) -> None:
    if any(grower.n_unstored >= TREES_PER_UPDATE for grower in growers.values()):
        blocks.add_leaves(
            {key: grower.hand_over_leaves() for key, grower in growers.items()},
            finished_models,
            joints,
        )
    requests = {key: grower.request() for key, grower in growers.items()}
    n_bytes = sum(
        16 * n_nodes * len(masks) for masks, n_nodes, _, _ in requests.values()
    )
    histograms = blocks.aggregate(
        partial(sum_histograms, requests=requests, joints=joints),
        add_histograms,
        n_bytes,
    )
    for key, grower in growers.items():
        grower.advance(histograms[key])


def _estimate_histogram_bytes(binning: Binning, learner: Learner) -> int:
    """Estimate a model's peak memory per pass: per slot, two doubles for half of a level's nodes, plus tree masks."""
    return binning.n_slots * (
        16 * 2 ** max(learner.max_depth - 2, 0) + 8 * TREES_PER_UPDATE
    )


def _select_grower_batch(
    growers: Mapping[ModelKey, TreeGrower],
) -> dict[ModelKey, TreeGrower]:
    """Greedily select unfinished growers that fit within the histogram memory budget."""
    active, budget = {}, MAX_HISTOGRAM_BYTES
    for key, grower in growers.items():
        required_bytes = _estimate_histogram_bytes(grower.binning, grower.learner)
        if not grower.is_done and required_bytes <= budget:
            active[key], budget = grower, budget - required_bytes
    return active
