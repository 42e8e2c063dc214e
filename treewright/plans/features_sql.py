"""DuckDB reference queries for the feature jobs."""

from __future__ import annotations

from treewright.plans.datasets_sql import (
    LABELLED_PURCHASES,
    LABELLED_SAMPLES,
    nan_to_null,
)


def _with_statistics(training_query: str, categorical: str, numeric: str) -> str:
    return f"""
WITH training AS ({training_query}),
vocabulary AS (
    SELECT field_name, category, count(*) AS n_rows,
           CAST(row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, category) - 1 AS INTEGER)
               AS category_index
    FROM training UNPIVOT (category FOR field_name IN ({categorical})) GROUP BY field_name, category),
means AS (
    SELECT field_name, avg({nan_to_null("number")}) AS mean
    FROM training UNPIVOT (number FOR field_name IN ({numeric})) GROUP BY field_name)
"""


def _vocabulary_size(name: str) -> str:
    return f"(SELECT CAST(count(*) AS INTEGER) FROM vocabulary WHERE field_name = '{name}')"


def _index(name: str) -> str:
    lookup_query = f"SELECT category_index FROM vocabulary WHERE field_name = '{name}' AND category = {name}"
    return f"coalesce(({lookup_query}), {_vocabulary_size(name)})"


def _imputed(name: str) -> str:
    return f"coalesce({nan_to_null(name)}, (SELECT mean FROM means WHERE field_name = '{name}'))"


_PURCHASES = _with_statistics(
    LABELLED_PURCHASES, "merchant, channel", "amount, age, days"
)
_CHANNEL_OFFSET = f"({_vocabulary_size('merchant')} + 1)"
_NUMERIC_OFFSET = f"({_CHANNEL_OFFSET} + {_vocabulary_size('channel')} + 1)"

CATEGORY_VOCABULARY = f"{_PURCHASES} SELECT * FROM vocabulary"

CATEGORY_INDEXES = f"""{_PURCHASES}
SELECT request_id, merchant, channel, {_index("merchant")} AS merchant_index, {_index("channel")} AS channel_index
FROM score_requests
"""

ONE_HOT_CHANNEL = f"""{_PURCHASES}
SELECT request_id, [CAST(slot = own AS DOUBLE) FOR slot IN range(size + 1)] AS channel_keep,
       [CAST(slot = own AS DOUBLE) FOR slot IN range(size)] AS channel_drop
FROM (SELECT request_id, {_index("channel")} AS own, {_vocabulary_size("channel")} AS size FROM score_requests)
"""

IMPUTED_NUMBERS = f"""{_PURCHASES}
SELECT request_id, {_imputed("amount")} AS amount_imp, {_imputed("age")} AS age_imp, {_imputed("days")} AS days_imp
FROM score_requests
"""

ASSEMBLED_NUMBERS = """
SELECT request_id, [coalesce(number, CAST('NaN' AS DOUBLE)) FOR number IN [amount, age, days]] AS features,
       coalesce(NOT isnan(amount + age + days), false) AS is_complete
FROM score_requests
"""

FEATURE_LAYOUT = f"""{_PURCHASES}
SELECT CAST(row_number() OVER (ORDER BY list_position(['merchant', 'channel', 'amount', 'age', 'days'], field_name),
                                        category_index NULLS LAST) - 1 AS INTEGER) AS slot,
       field_name, kind, category, mean AS fill_value
FROM (SELECT *, 'category' AS kind FROM vocabulary
      UNION ALL BY NAME SELECT unnest(['merchant', 'channel']) AS field_name, 'unknown' AS kind
      UNION ALL BY NAME SELECT *, 'number' AS kind FROM means)
"""

REQUEST_FEATURE_VECTORS = f"""{_PURCHASES}
SELECT request_id, n_slots, list_where(places, [entry <> 0 FOR entry IN entries]) AS slots,
       [entry FOR entry IN entries IF entry <> 0] AS slot_values
FROM (SELECT request_id, {_NUMERIC_OFFSET} + 3 AS n_slots,
             [{_index("merchant")}, {_CHANNEL_OFFSET} + {_index("channel")},
              {_NUMERIC_OFFSET}, {_NUMERIC_OFFSET} + 1, {_NUMERIC_OFFSET} + 2] AS places,
             [1, 1, {_imputed("amount")}, {_imputed("age")}, {_imputed("days")}] AS entries
      FROM score_requests)
"""

PROBE_FEATURE_VECTORS = f"""{_with_statistics(LABELLED_SAMPLES, "f2", "f1, f3")}
SELECT probe_id, [first] || [CAST(slot = own AS DOUBLE) FOR slot IN range(size)] || [last] AS features
FROM (SELECT probe_id, {_imputed("f1")} AS first, {_index("f2")} AS own, {_vocabulary_size("f2")} AS size,
             {_imputed("f3")} AS last
      FROM probe_samples)
"""
