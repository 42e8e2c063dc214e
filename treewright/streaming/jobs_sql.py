"""Batch DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from __future__ import annotations

from treewright.plans.datasets import CURRENT_MODEL
from treewright.plans.datasets_sql import (
    LABELLED_PURCHASES,
    utc_date_string,
    nan_to_null,
    utc_timestamp,
    with_scored_requests,
)
from treewright.plans.scoring_sql import DATED_MESSAGE_SCORES

_SCORED = with_scored_requests(CURRENT_MODEL)

TIMED_REQUEST_SCORES = f"""{_SCORED}
SELECT request_id, {utc_timestamp("requested_at")} AS requested_at, prediction, probability_0, probability_1 FROM scored
"""

HOURLY_PREDICTIONS = f"""{_SCORED}
SELECT date_trunc('hour', {utc_timestamp("requested_at")}) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (class_index = 1) AS n_positive, count(*) FILTER (class_index = 0) AS n_negative,
       count(*) - count(margin) AS n_unscored, avg(probability_1) AS mean_probability
FROM scored WHERE requested_at IS NOT NULL GROUP BY ALL
"""

LATEST_SCORES = f"""{_SCORED}
SELECT purchase_id, request_id, {utc_timestamp("requested_at")} AS requested_at, prediction, probability_1,
       count(*) OVER (PARTITION BY purchase_id) AS n_requests
FROM scored WHERE purchase_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY purchase_id ORDER BY requested_at DESC NULLS LAST, request_id DESC) = 1
"""

DAILY_MESSAGE_COUNTS = f"""
SELECT {utc_date_string("sent_at")} AS sent_day, status, count(*) AS n_messages,
       count(*) FILTER (class_index = 1) AS n_positive, avg(probability_1) AS mean_probability
FROM ({DATED_MESSAGE_SCORES}) GROUP BY ALL
"""

FEATURE_STATISTICS = f"""
WITH training AS (SELECT * REPLACE (CAST(label AS VARCHAR) AS label) FROM ({LABELLED_PURCHASES}))
SELECT field_name, category, count(*) AS n_rows,
       CAST(row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1 AS INTEGER)
           AS category_index,
       CAST(NULL AS DOUBLE) AS mean_value
FROM training UNPIVOT (category FOR field_name IN (label, merchant, channel)) GROUP BY field_name, category
UNION ALL
SELECT field_name, '', count({nan_to_null("number")}), NULL, avg({nan_to_null("number")})
FROM training UNPIVOT INCLUDE NULLS (number FOR field_name IN (amount, age, days)) GROUP BY field_name
"""
