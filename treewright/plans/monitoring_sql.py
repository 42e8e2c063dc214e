"""DuckDB reference queries for the monitoring jobs."""

from __future__ import annotations

from treewright.plans.datasets import CURRENT_MODEL, NEXT_MODEL
from treewright.plans.datasets_sql import (
    nan_to_null,
    utc_timestamp,
    with_documents,
    with_scored_requests,
)

UNSEEN_CATEGORIES = f"""{with_documents(CURRENT_MODEL)}
SELECT field_name, category, count(*) AS n_rows,
       min({utc_timestamp("requested_at")}) AS first_seen, max({utc_timestamp("requested_at")}) AS last_seen
FROM (FROM score_requests UNPIVOT (category FOR field_name IN (merchant, channel))) JOIN fields USING (field_name)
WHERE NOT list_contains(listed, category) GROUP BY ALL
"""

DAILY_INPUT_HEALTH = f"""{with_documents(CURRENT_MODEL)},
entries AS (
    FROM score_requests UNPIVOT INCLUDE NULLS (category FOR field_name IN (merchant, channel))
    UNION ALL BY NAME FROM score_requests UNPIVOT INCLUDE NULLS (number FOR field_name IN (amount, age, days)))
SELECT CAST({utc_timestamp("requested_at")} AS DATE) AS request_date, field_name, count(*) AS n_rows,
       count(*) - count(category) - count({nan_to_null("number")}) AS n_missing,
       count(*) FILTER (NOT list_contains(listed, category)) AS n_invalid,
       avg({nan_to_null("number")}) AS observed_mean, TRY_CAST(if_missing AS DOUBLE) AS stored_mean
FROM entries JOIN fields USING (field_name) WHERE requested_at IS NOT NULL GROUP BY ALL
"""

CHAMPION_CHALLENGER = f"""{with_scored_requests(CURRENT_MODEL, NEXT_MODEL)},
decided AS (
    SELECT row_no, model_name, probability_1,
           CASE class_index WHEN 1 THEN 'positive' WHEN 0 THEN 'negative' ELSE 'unscored' END AS decision
    FROM scored)
SELECT earlier.decision AS champion, later.decision AS challenger, count(*) AS n_rows,
       avg(abs(earlier.probability_1 - later.probability_1)) AS mean_difference,
       max(abs(earlier.probability_1 - later.probability_1)) AS max_difference
FROM decided earlier JOIN decided later USING (row_no)
WHERE earlier.model_name = '{CURRENT_MODEL}' AND later.model_name = '{NEXT_MODEL}' GROUP BY ALL
"""

TOP_REQUESTS_PER_MERCHANT = f"""{with_scored_requests(CURRENT_MODEL)}
SELECT merchant,
       CAST(row_number() OVER (PARTITION BY merchant ORDER BY margin DESC, request_id) AS INTEGER) AS rank_no,
       request_id, probability_1
FROM scored WHERE merchant IS NOT NULL AND margin IS NOT NULL QUALIFY rank_no <= 10
"""
