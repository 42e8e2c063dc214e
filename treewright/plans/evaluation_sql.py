"""DuckDB reference queries for the evaluation jobs."""

from __future__ import annotations

from treewright.plans.datasets import CURRENT_MODEL, PURCHASE_MODELS, SAMPLE_MODEL
from treewright.plans.datasets_sql import (
    LABELLED_PURCHASES,
    LABELLED_SAMPLES,
    PURCHASE_INPUTS,
    SAMPLE_INPUTS,
    nan_to_null,
    roc_auc_query,
    with_scored_purchases,
    with_scores,
)

_SCORED = with_scored_purchases(CURRENT_MODEL)

PREDICTION_PREVIEW = f"""
{with_scores(f"{LABELLED_PURCHASES} ORDER BY txn_id LIMIT 10", PURCHASE_INPUTS, CURRENT_MODEL)}
SELECT txn_id, label, if(margin IS NULL, NULL, [probability_0, probability_1]) AS probability, prediction
FROM scored ORDER BY txn_id
"""

EXACT_ROC_AUC = f"""{_SCORED}
SELECT count(margin) FILTER (label = 1) AS n_positive, count(margin) FILTER (label = 0) AS n_negative,
       count(*) - count(margin) AS n_unscored, (SELECT auc FROM ({roc_auc_query("scored", "margin")})) AS auc
FROM scored
"""

ROC_CURVE = f"""{_SCORED}
SELECT CAST(step AS INTEGER) AS threshold_no,
       count(*) FILTER (label = 1) AS true_positives, count(*) FILTER (label = 0) AS false_positives,
       true_positives / (SELECT nullif(count(margin), 0) FROM scored WHERE label = 1) AS tpr,
       false_positives / (SELECT nullif(count(margin), 0) FROM scored WHERE label = 0) AS fpr
FROM range(1001) steps(step) LEFT JOIN scored ON probability_1 > step / 1000 GROUP BY step
"""

AUC_BY_MERCHANT = f"""{_SCORED}
SELECT grouping_key AS merchant, n_positive, n_negative, auc
FROM ({roc_auc_query("scored", "margin", "merchant")}) WHERE grouping_key IS NOT NULL
"""

CONFUSION_SUMMARY = f"""{with_scores(LABELLED_SAMPLES, SAMPLE_INPUTS, SAMPLE_MODEL)}
SELECT label, prediction, count(*) AS n_rows, avg(CAST(probability_1 AS FLOAT)) AS mean_probability
FROM scored GROUP BY ALL
"""

FEATURE_AUCS = f"""
WITH filled AS (
    SELECT field_name, label, {nan_to_null("number")} AS known,
           coalesce(known, avg(known) OVER (PARTITION BY field_name)) AS score
    FROM ({LABELLED_PURCHASES}) UNPIVOT INCLUDE NULLS (number FOR field_name IN (amount, age, days)))
SELECT field_name, count(*) - count(known) AS n_missing, auc
FROM filled LEFT JOIN ({roc_auc_query("filled", "score", "field_name")}) ON grouping_key = field_name GROUP BY ALL
"""

AUC_BY_TREE_COUNT = f"""{_SCORED},
staged AS MATERIALIZED (
    SELECT label, coefficient, intercept, CAST(generate_subscripts(terms, 1) AS INTEGER) AS n_trees,
           unnest([list_reduce(terms[:n + 1], lambda total, term: total + term)
                   FOR n IN range(len(terms))]) AS so_far
    FROM (SELECT row_no, list(weight * score ORDER BY tree_no) AS terms FROM ends GROUP BY ALL)
    JOIN scored USING (row_no) JOIN links USING (model_name) WHERE margin IS NOT NULL)
SELECT n_trees, auc, avg(ln(1 + exp((1 - 2 * label) * (coefficient * so_far + intercept)))) AS log_loss
FROM staged JOIN ({roc_auc_query("staged", "so_far", "n_trees")}) ON grouping_key = n_trees GROUP BY ALL
"""

_ABLATED_INPUTS = f"""
SELECT original_no, blanked, label,
       if(blanked = 'merchant', NULL, merchant) AS merchant, if(blanked = 'channel', NULL, channel) AS channel,
       if(blanked = 'amount', NULL, amount) AS amount, if(blanked = 'age', NULL, age) AS age,
       if(blanked = 'days', NULL, days) AS days
FROM (SELECT *, unnest(['none', 'merchant', 'channel', 'amount', 'age', 'days']) AS blanked
      FROM (SELECT *, row_number() OVER () AS original_no FROM ({LABELLED_PURCHASES})))
"""

INPUT_ABLATION_AUCS = f"""{with_scores(_ABLATED_INPUTS, PURCHASE_INPUTS, CURRENT_MODEL)}
SELECT blanked AS field_name, count(margin) AS n_scored, count(*) FILTER (prediction <> intact) AS n_changed, auc
FROM (SELECT *, max(prediction) FILTER (blanked = 'none') OVER (PARTITION BY original_no) AS intact FROM scored)
LEFT JOIN ({roc_auc_query("scored", "margin", "blanked")}) ON grouping_key = blanked GROUP BY ALL
"""

MODEL_LEADERBOARD = f"""{with_scored_purchases(*PURCHASE_MODELS)},
common AS (SELECT * FROM scored QUALIFY count(margin) OVER (PARTITION BY row_no) = {len(PURCHASE_MODELS)})
SELECT model_name, n_scored, coalesce(n_positive + n_negative, 0) AS n_compared, auc,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM (SELECT model_name, count(margin) AS n_scored FROM scored GROUP BY ALL)
LEFT JOIN ({roc_auc_query("common", "margin", "model_name")}) ON grouping_key = model_name
"""
