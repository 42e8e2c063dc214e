"""DuckDB reference queries for the scoring jobs."""

from __future__ import annotations

from treewright.plans.datasets import (
    CODED_MODEL,
    CURRENT_MODEL,
    FIRST_SAMPLE_MODEL,
    NEXT_MODEL,
    PREVIOUS_MODEL,
    PURCHASE_MODELS,
    SAMPLE_MODEL,
)
from treewright.plans.datasets_sql import (
    PURCHASE_INPUTS,
    SAMPLE_INPUTS,
    utc_date_string,
    with_scored_requests,
    with_scores,
)
from treewright.plans.preparation_sql import DATED_MESSAGE_FIELDS

_SCORED_PROBES = with_scores("SELECT * FROM probe_samples", SAMPLE_INPUTS, SAMPLE_MODEL)

REQUEST_SCORES = f"""{with_scored_requests(CURRENT_MODEL)}
SELECT request_id, merchant, channel, amount, age, days, prediction, probability_0, probability_1 FROM scored
"""

PROBE_SCORES = f"""{_SCORED_PROBES}
SELECT probe_id, f1, f2, f3, prediction,
       CAST(probability_0 AS FLOAT) AS probability_0, CAST(probability_1 AS FLOAT) AS probability_1
FROM scored
"""

LARGE_ENSEMBLE_SCORES = f"""{with_scored_requests(NEXT_MODEL)}
SELECT request_id, margin, probability_1, prediction FROM scored
"""

CODED_SCORES = f"""{with_scored_requests(CODED_MODEL)}
SELECT request_id, probability_0, probability_1, class_index, prediction FROM scored
"""

DATED_MESSAGE_SCORES = f"""{with_scores(DATED_MESSAGE_FIELDS, PURCHASE_INPUTS, CURRENT_MODEL)}
SELECT message_id, sent_at, if(margin IS NULL, 'unscored', 'scored') AS status,
       class_index, prediction, probability_1
FROM scored WHERE scored.status = 'ok'
UNION ALL BY NAME SELECT message_id, sent_at, status FROM scored WHERE status <> 'ok'
"""

MESSAGE_SCORES = f"SELECT message_id, status, prediction, probability_1 FROM ({DATED_MESSAGE_SCORES})"

SCORES_BY_RELEASE = f"""{with_scored_requests(*PURCHASE_MODELS)}
SELECT request_id, model_name, prediction, probability_1
FROM score_requests LEFT JOIN (
    SELECT request_id, model_name, prediction, probability_1
    FROM scored JOIN model_documents USING (model_name) WHERE published_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY published_at DESC, model_name DESC) = 1
) USING (request_id)
"""

MERGED_SCORES = f"""{with_scored_requests(PREVIOUS_MODEL, CURRENT_MODEL)},
loads AS (
    SELECT *, model_name = '{CURRENT_MODEL}' AS is_second FROM scored
    WHERE purchase_id IS NOT NULL AND is_second = (
        requested_at >= (SELECT published_at FROM model_documents WHERE model_name = '{CURRENT_MODEL}')))
SELECT purchase_id, request_id, model_name, prediction, probability_1,
       CASE WHEN NOT is_second THEN 'kept'
            WHEN bool_and(is_second) OVER (PARTITION BY purchase_id) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM loads QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY requested_at DESC, request_id DESC) = 1
"""

DAILY_SCORE_SUMMARY = f"""{with_scored_requests(CURRENT_MODEL)}
SELECT {utc_date_string("requested_at")} AS request_day, count(*) AS n_rows, count(*) - count(margin) AS n_unscored,
       count(*) FILTER (class_index = 1) AS n_positive, avg(probability_1) AS mean_probability
FROM scored GROUP BY ALL
"""

PREPROCESSED_INPUTS = f"""{with_scored_requests(CURRENT_MODEL)}
SELECT request_id, treated.* EXCLUDE (row_no, model_name, narrows) FROM treated JOIN numbered USING (row_no)
"""

RULE_TREE_SCORES = f"""{with_scored_requests(PREVIOUS_MODEL)}
SELECT request_id, list(score ORDER BY tree_no) AS tree_scores, margin
FROM scored JOIN ends USING (row_no) GROUP BY ALL
"""

BINARY_TREE_LEAVES = f"""{_SCORED_PROBES},
defaults AS (
    SELECT row_no, count(*) FILTER (CASE WHEN tested = 'f2' THEN f2 IS NULL WHEN tested LIKE '%f1%' THEN f1 IS NULL
                                         WHEN tested LIKE '%f3%' THEN f3 IS NULL END) AS n_defaults
    FROM (SELECT DISTINCT row_no, tree_no, node_no FROM walks)
    JOIN nodes USING (tree_no, node_no) JOIN treated USING (row_no) GROUP BY ALL)
SELECT probe_id, list(CAST(node_id AS INTEGER) ORDER BY tree_no) AS leaf_ids,
       CAST(n_defaults AS INTEGER) AS n_defaults, CAST(margin AS FLOAT) AS margin
FROM scored JOIN ends USING (row_no) JOIN defaults USING (row_no) GROUP BY ALL
"""

_PROBES_BOTH_PRECISIONS = (
    "SELECT *, unnest([true, false]) AS in_float FROM probe_samples"
)

FLOAT32_DIFFERENCES = f"""
{with_scores(_PROBES_BOTH_PRECISIONS, SAMPLE_INPUTS, FIRST_SAMPLE_MODEL, SAMPLE_MODEL, narrows="in_float")}
SELECT model_name, probe_id, CAST(count(*) AS INTEGER) AS n_trees_differing, prediction_float, prediction_double
FROM (SELECT model_name, probe_id, tree_no, max(prediction) FILTER (in_float) AS prediction_float,
             max(prediction) FILTER (NOT in_float) AS prediction_double
      FROM scored JOIN ends USING (row_no, model_name) GROUP BY ALL HAVING min(node_no) <> max(node_no))
GROUP BY ALL
"""

NODE_VISIT_COUNTS = f"""{with_scored_requests(CURRENT_MODEL)}
SELECT CAST(tree_no AS INTEGER) AS tree_no, CAST(node_no AS INTEGER) AS node_no, score,
       count(DISTINCT row_no) AS n_entered, count(*) FILTER (trying IS NULL AND NOT is_null) AS n_ended,
       count(*) FILTER (is_null) AS n_null
FROM nodes LEFT JOIN walks USING (tree_no, node_no) GROUP BY ALL
"""
