"""Boosted-tree classification on Spark: train and tune models, publish them as PMML, and score from PMML."""

from treewright.model.pmml_reader import DocumentError
from treewright.operators.encoding import Encoding, FeatureSpec, fit_encoding
from treewright.operators.evaluation import roc_auc
from treewright.operators.labels import keep_binary_labels
from treewright.operators.sampling import with_fold, with_subset
from treewright.operators.scoring import score
from treewright.session import build_session
from treewright.sources.documents import publish, read_document
from treewright.sources.tables import load_table
from treewright.training.boosting import train
from treewright.training.fitted import BoostedModel
from treewright.training.learners import GradientBoosting, NewtonBoosting
from treewright.training.searches import publish_search
from treewright.training.tuning import cross_validate, grid
from treewright.training.vector_stage import NewtonClassifier
from treewright.training.workflows import (
    stop_early_and_publish,
    train_and_publish,
    tune_and_publish,
)

__all__ = [
    "BoostedModel",
    "DocumentError",
    "Encoding",
    "FeatureSpec",
    "GradientBoosting",
    "NewtonBoosting",
    "NewtonClassifier",
    "build_session",
    "cross_validate",
    "fit_encoding",
    "grid",
    "keep_binary_labels",
    "load_table",
    "publish",
    "publish_search",
    "read_document",
    "roc_auc",
    "score",
    "stop_early_and_publish",
    "train",
    "train_and_publish",
    "tune_and_publish",
    "with_fold",
    "with_subset",
]
