"""Unoptimized reference implementations of scoring, encoding and boosting, used to validate the Spark jobs."""

import math
from collections import Counter

import numpy as np


def is_missing(value):
    return value is None or value != value


def preprocess_value(field, value):
    if not is_missing(value) and field.listed and value not in field.listed:
        value = {"asValue": field.invalid_replacement, "asMissing": None}.get(
            field.invalid_treatment, value
        )
    return field.missing_replacement if is_missing(value) else value


def evaluate_condition(condition, value):
    split_value = condition.value
    if condition.narrow:
        value = np.float32(value)
        split_value = np.float32(split_value)
    return {
        "equal": value == split_value,
        "notEqual": value != split_value,
        "lessThan": value < split_value,
        "lessOrEqual": value <= split_value,
        "greaterOrEqual": value >= split_value,
    }[condition.operator]


def walk(node, values):
    for child in node.children:
        value = values[child.condition.field]
        if value is None:
            return next(
                (walk(branch, values) for branch in node.children if branch.is_default),
                None,
            )
        if evaluate_condition(child.condition, value):
            return walk(child, values)
    return node.score


def margin(model, row):
    values = {
        field.name: preprocess_value(field, row[field.name]) for field in model.inputs
    }
    dtype = np.float32 if model.float32 else float
    total = dtype(0)
    for tree in model.trees:
        score = walk(tree.root, values)
        if score is None:
            return None
        total += dtype(tree.weight) * dtype(score)
    return float(total)


def vocabulary(values):
    counts = Counter(value for value in values if value is not None)
    return sorted(counts, key=lambda value: (-counts[value], value))


def index_categories(values, training_values):
    categories = vocabulary(training_values)
    return [
        categories.index(value) if value in categories else len(categories)
        for value in values
    ]


def impute_mean(values, training_values):
    return values.fillna(training_values.mean()).to_numpy()


def sample_columns(samples):
    """Return the sample features as (field, category, values) tuples in feature vector order."""
    numeric = {
        name: impute_mean(samples[name], samples[name]).astype(np.float32)
        for name in ("f1", "f3")
    }
    one_hot = [
        ("f2", category, (samples.f2 == category).to_numpy())
        for category in vocabulary(samples.f2)
    ]
    return [("f1", None, numeric["f1"]), *one_hot, ("f3", None, numeric["f3"])]


def best_newton_split(columns, node_mask, gradient, hessian, binned):
    """Find the best split by exhaustive search. Return (gain, field, threshold, category, left mask) or None.

    Candidate thresholds come from the whole table in binned training, and from the node's rows in exact training.
    """

    def structure_score(mask):
        return gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1)

    candidates = []
    for field, category, values in columns:
        for threshold in (
            [None]
            if values.dtype == bool
            else np.unique(values if binned else values[node_mask]).tolist()
        ):
            left_mask = values if threshold is None else values < threshold
            left = node_mask & left_mask
            right = node_mask & ~left_mask
            if min(hessian[left].sum(), hessian[right].sum()) >= 1:
                candidates.append(
                    (
                        structure_score(left)
                        + structure_score(right)
                        - structure_score(node_mask),
                        field,
                        threshold,
                        category,
                        left_mask,
                    )
                )
    best_gain = max((split[0] for split in candidates), default=0)
    return (
        next(split for split in candidates if split[0] >= best_gain * (1 - 1e-9))
        if best_gain > 1e-6
        else None
    )


def newton_leaf(node_mask, gradient, hessian):
    return float(-0.3 * gradient[node_mask].sum() / (hessian[node_mask].sum() + 1))


def newton_tree(columns, labels, probabilities, max_depth, binned):
    """Fit one tree and return its nodes as table rows, along with each training row's leaf value."""
    gradient = probabilities - labels
    hessian = probabilities * (1 - probabilities)
    nodes, leaf_values = [], np.zeros(len(labels))

    def grow(node_id, node_mask):
        split = (
            best_newton_split(columns, node_mask, gradient, hessian, binned)
            if node_id < 2**max_depth
            else None
        )
        if split is None:
            leaf_values[node_mask] = leaf_value = newton_leaf(
                node_mask, gradient, hessian
            )
            nodes.append((node_id, node_mask.sum(), None, None, None, None, leaf_value))
        else:
            gain, *condition, left_mask = split
            nodes.append((node_id, node_mask.sum(), *condition, float(gain), None))
            grow(2 * node_id, node_mask & left_mask)
            grow(2 * node_id + 1, node_mask & ~left_mask)

    grow(1, np.ones(len(labels), bool))
    return sorted(nodes), leaf_values


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def newton_boost(samples, n_trees, max_depth, binned=False):
    """Yield the tree nodes and updated per-row margins for each boosting round."""
    columns = sample_columns(samples)
    labels = samples.label.to_numpy()
    margins = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(n_trees):
        nodes, leaf_values = newton_tree(
            columns, labels, sigmoid(margins), max_depth, binned
        )
        margins = margins + leaf_values
        yield nodes, margins


def newton_probabilities(samples, test_samples, n_trees, max_depth):
    """Train on ``samples`` with ``newton_boost`` and return the predicted probability for each test sample."""
    features = test_samples.assign(
        **{
            name: impute_mean(test_samples[name], samples[name]).astype(np.float32)
            for name in ("f1", "f3")
        }
    )
    margins = np.full(
        len(test_samples), math.log(samples.label.mean() / (1 - samples.label.mean()))
    )
    for nodes, _ in newton_boost(samples, n_trees, max_depth, binned=True):
        row_node_ids = np.ones(len(test_samples), int)
        for node_id, _, field, threshold, category, _, leaf_value in nodes:
            if field is None:
                margins[row_node_ids == node_id] += leaf_value
            else:
                left_mask = (
                    features[field] == category
                    if threshold is None
                    else features[field] < threshold
                )
                row_node_ids = np.where(
                    row_node_ids == node_id, 2 * node_id + ~left_mask, row_node_ids
                )
    return sigmoid(margins)


def gradient_stumps(purchases, n_trees):
    """Fit gradient-boosted stumps, yielding (round, field, threshold, left value, right value, log loss)."""
    signs = 2.0 * purchases.label.to_numpy() - 1
    margins = np.zeros(len(purchases))
    candidates = []
    for field in ("amount", "age", "days"):
        sorted_values, values = np.sort(purchases[field].dropna()), impute_mean(
            purchases[field], purchases[field]
        )
        thresholds = [
            float(sorted_values[math.ceil(i * len(sorted_values) / 32) - 1])
            for i in range(1, 32)
        ]
        candidates += [
            (field, bound, values <= bound)
            for bound in thresholds
            if bound < values.max()
        ]
    for iteration in range(1, n_trees + 1):
        targets = (
            signs if iteration == 1 else 4 * signs / (1 + np.exp(2 * signs * margins))
        )
        squared_errors = [
            sum(targets[mask].var() * mask.sum() for mask in (left_mask, ~left_mask))
            for _, _, left_mask in candidates
        ]
        field, threshold, left_mask = candidates[np.argmin(squared_errors)]
        left = float(targets[left_mask].mean())
        right = float(targets[~left_mask].mean())
        margins = margins + (1.0 if iteration == 1 else 0.1) * np.where(
            left_mask, left, right
        )
        yield iteration, field, threshold, left, right, float(
            np.log1p(np.exp(-2 * signs * margins)).mean()
        )
