"""Boosting with early stopping based on validation loss."""

from __future__ import annotations

import logging
import operator
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from treewright.operators.encoding import Encoding
from treewright.training.binning import SplitCandidate
from treewright.training.block_tasks import add_tree, sum_losses
from treewright.training.blocks import BlockCache
from treewright.training.boosting import boost, prepare_problem
from treewright.training.fitted import BoostedModel
from treewright.training.learners import Learner

log = logging.getLogger(__name__)


class EarlyStoppingResult(NamedTuple):
    """The model from the last round, and the mean logistic loss on the validation set after each round."""

    last_model: BoostedModel
    losses: Sequence[float]

    @property
    def best_round(self) -> int:
        """The 1-based round with the lowest loss. Ties resolve to the earliest round."""
        return _find_best_round(self.losses)

    @property
    def best_model(self) -> BoostedModel:
        """The model truncated to the best round."""
        return self.last_model.first(self.best_round)


def train_with_early_stopping(
    train_df: DataFrame,
    validation_df: DataFrame,
    encoding: Encoding,
    learner: Learner,
    patience: int = 10,
) -> EarlyStoppingResult:
    """Train until validation loss has not improved for ``patience`` rounds or ``learner.n_trees`` is reached.

    The validation set only determines the number of rounds. It is aggregated into cells like the training set,
    and each round adds one pass over those cells. Raises ``ValueError`` if it is empty.
    """
    problem = prepare_problem(train_df, encoding, [learner])
    base_margin = learner.starting_log_odds(
        problem.table.n_positive, problem.table.n_rows
    )
    if validation_df.isEmpty():
        raise ValueError("early stopping needs validation rows")
    validation_table = problem.binning.cells(validation_df)
    losses = []

    with closing(BlockCache([validation_table], [[base_margin]])) as blocks:

        def compute_loss() -> float:
            return (
                blocks.aggregate(sum_losses, operator.add, 8) / validation_table.n_rows
            )

        def record_loss(loss: float) -> None:
            losses.append(loss)
            log.info("validation loss after round %d: %.6f", len(losses), loss)

        def is_finished() -> bool:
            return bool(losses) and len(losses) >= min(
                _find_best_round(losses) + patience, learner.n_trees
            )

        def should_stop(
            splits: Mapping[int, SplitCandidate], leaf_values: Mapping[int, float]
        ) -> bool:
            split_tuples = {node_id: tuple(split) for node_id, split in splits.items()}
            blocks.update(partial(add_tree, splits=split_tuples, amounts=leaf_values))
            record_loss(compute_loss())
            return is_finished()

        ((model,),) = boost([problem], should_stop)
        # Boosting also stops once a new tree would have no effect, so repeat the last loss for the remaining rounds.
        while not is_finished():
            record_loss(losses[-1] if losses else compute_loss())
    return EarlyStoppingResult(model, losses)


def _find_best_round(losses: Sequence[float]) -> int:
    return losses.index(min(losses)) + 1
