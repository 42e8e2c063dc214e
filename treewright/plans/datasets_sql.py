"""Shared SQL fragments for the ``*_sql`` modules, which define independent DuckDB reference queries for the jobs.

The tests compare each job with its reference query. PMML parsing and tree traversal are also done in SQL, so
the reference shares no code with the scorer.
"""

from __future__ import annotations

from collections.abc import Sequence

LABELLED_PURCHASES = """
SELECT * REPLACE (CAST(trunc(label) AS INTEGER) AS label) FROM transactions WHERE trunc(label) IN (0, 1)
"""
LABELLED_SAMPLES = "SELECT * FROM labelled_samples WHERE label IN (0, 1)"

PURCHASE_INPUTS = (("merchant", "channel"), ("amount", "age", "days"))
SAMPLE_INPUTS = (("f2",), ("f1", "f3"))

# XML escapes used in the PMML documents. The ampersand comes last to avoid double unescaping.
_ESCAPES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "''",
    "&#9;": "\t",
    "&amp;": "&",
}


def nan_to_null(col_name: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({col_name}) THEN {col_name} END"


def utc_timestamp(col_name: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({col_name}))"


def utc_date_string(col_name: str) -> str:
    """Return SQL that formats a timestamp as a UTC date string, or ``undated`` if it is null."""
    return f"coalesce(strftime({utc_timestamp(col_name)}, '%Y-%m-%d'), 'undated')"


def roc_auc_query(table: str, score_col: str, by: str = "0") -> str:
    """Build a query for the class counts and ROC AUC per ``grouping_key``, using the rank-sum formula."""
    return f"""
SELECT grouping_key, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * n_negative, 0) AS auc
FROM (SELECT {by} AS grouping_key, label,
             rank() OVER (PARTITION BY {by} ORDER BY {score_col})
                 + (count(*) OVER (PARTITION BY {by}, {score_col}) - 1) / 2 AS mid_rank
      FROM {table} WHERE {score_col} IS NOT NULL)
GROUP BY grouping_key
"""


def _attribute(tag: str, name: str) -> str:
    expr = f"""regexp_extract_all({tag}, ' {name}="([^"]*)"', 1)[1]"""
    for escape, character in _ESCAPES.items():
        expr = f"replace({expr}, '{escape}', '{character}')"
    return expr


def with_documents(*model_names: str) -> str:
    """Build the start of a WITH clause that parses PMML documents into ``fields``, ``links`` and ``nodes`` CTEs."""
    return f"""
WITH RECURSIVE
tags AS MATERIALIZED (
    SELECT *, lead(tag) OVER reading AS next_tag,
           count(*) FILTER (tag LIKE '<TreeModel%') OVER reading AS tree_no,
           count(*) FILTER (tag LIKE '<Node%') OVER reading
               - count(*) FILTER (tag LIKE '</Node%') OVER reading AS depth,
           arg_max(tag, place) FILTER (tag LIKE '<DataField %') OVER reading AS field_tag,
           arg_max(tag, place) FILTER (tag LIKE '<Segment %') OVER reading AS segment_tag
    FROM (SELECT model_name, unnest(found) AS tag, generate_subscripts(found, 1) AS place
          FROM (SELECT model_name, regexp_extract_all(pmml, '<[^<]*') AS found
                FROM model_documents WHERE model_name IN {list(model_names)}))
    WINDOW reading AS (PARTITION BY model_name ORDER BY place)),
fields AS MATERIALIZED (
    SELECT * FROM (
        SELECT model_name, {_attribute("tag", "name")} AS field_name,
               max({_attribute("tag", "missingValueReplacement")}) AS if_missing,
               max({_attribute("tag", "invalidValueReplacement")}) AS if_invalid
        FROM tags WHERE tag LIKE '<MiningField %' GROUP BY ALL)
    LEFT JOIN (
        SELECT model_name, {_attribute("field_tag", "name")} AS field_name,
               list({_attribute("tag", "value")}) AS listed
        FROM tags WHERE tag LIKE '<Value %' GROUP BY ALL) USING (model_name, field_name)),
links AS (
    SELECT model_name, bool_or(tag LIKE '%x-mathContext="float"%') AS is_float,
           max(CAST({_attribute("tag", "coefficient")} AS DOUBLE)) AS coefficient,
           max(CAST({_attribute("tag", "intercept")} AS DOUBLE))
               FILTER (tag LIKE '%targetCategory="1"%') AS intercept,
           list(split_part(tag, '>', 2) ORDER BY place) FILTER (tag LIKE '<data:output>%') AS codes
    FROM tags GROUP BY ALL),
elements AS MATERIALIZED (
    SELECT model_name, tree_no, depth,
           row_number() OVER (PARTITION BY model_name, tree_no ORDER BY place) AS node_no,
           coalesce(CAST({_attribute("segment_tag", "weight")} AS DOUBLE), 1) AS weight,
           CAST({_attribute("tag", "score")} AS DOUBLE) AS score,
           {_attribute("tag", "id")} AS node_id, {_attribute("tag", "defaultChild")} AS default_id,
           {_attribute("next_tag", "field")} AS tested, {_attribute("next_tag", "operator")} AS comparison,
           {_attribute("next_tag", "value")} AS category, TRY_CAST(category AS DOUBLE) AS threshold
    FROM tags WHERE tag LIKE '<Node%'),
nodes AS MATERIALIZED (
    SELECT node.*, node.node_id = parent.default_id AS is_default,
           CASE WHEN lead(node.depth) OVER tree > node.depth THEN node.node_no + 1 END AS first_child,
           lead(node.node_no) OVER siblings AS next_sibling
    FROM elements node ASOF LEFT JOIN elements parent
      ON node.model_name = parent.model_name AND node.tree_no = parent.tree_no
     AND node.depth = parent.depth + 1 AND node.node_no > parent.node_no
    WINDOW tree AS (PARTITION BY node.model_name, node.tree_no ORDER BY node.node_no),
           siblings AS (PARTITION BY node.model_name, node.tree_no, parent.node_no ORDER BY node.node_no))"""


def _treated(name: str, is_text: bool) -> str:
    if is_text:
        value = f"CASE WHEN NOT list_contains(listed, {name}) THEN if_invalid ELSE coalesce({name}, if_missing) END"
    else:
        value = f"coalesce({nan_to_null(name)}, TRY_CAST(if_missing AS DOUBLE))"
    return f"(SELECT {value} FROM fields WHERE model_name = links.model_name AND field_name = '{name}') AS {name}"


def with_scores(
    query: str,
    inputs: tuple[Sequence[str], Sequence[str]],
    *models: str,
    narrows: str = "true",
) -> str:
    """Build the start of a WITH clause that scores a query's rows with the named models by traversing every tree.

    Adds the CTEs ``treated`` (preprocessed inputs), ``ends`` (the final node of each traversal) and ``scored``
    (rows with model outputs). ``narrows`` is a SQL predicate selecting the rows for which ``float(x)`` fields are
    compared in float32.
    """
    categorical, numeric = inputs
    comparisons = [
        f"WHEN '{name}' THEN CAST({name} <> category AS INTEGER)"
        for name in categorical
    ]
    for name in numeric:
        cmp64 = f"sign({name} - threshold)"
        cmp32 = f"sign(CAST({name} AS FLOAT) - CAST(threshold AS FLOAT))"
        comparisons.append(
            f"WHEN '{name}' THEN {cmp64} WHEN 'float({name})' THEN if(narrows, {cmp32}, {cmp64})"
        )
    return f"""{with_documents(*models)},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM ({query})),
treated AS MATERIALIZED (
    SELECT row_no, model_name, {narrows} AS narrows,
           {", ".join(_treated(name, name in categorical) for name in (*categorical, *numeric))}
    FROM (SELECT *, unnest({list(models)}) AS model_name FROM numbered) links),
walks AS (
    SELECT row_no, model_name, tree_no, node_no, first_child AS trying, false AS is_null
    FROM treated JOIN nodes USING (model_name) WHERE node_no = 1
    UNION ALL
    SELECT row_no, model_name, tree_no, if(enters, trying, node_no),
           CASE WHEN enters THEN first_child WHEN NOT enters THEN next_sibling END, enters IS NULL
    FROM (SELECT walks.*, first_child, next_sibling, CASE tested {" ".join(comparisons)} END AS side,
                 coalesce(CASE comparison WHEN 'equal' THEN side = 0 WHEN 'notEqual' THEN side <> 0
                                          WHEN 'lessThan' THEN side < 0 WHEN 'lessOrEqual' THEN side <= 0
                                          WHEN 'greaterOrEqual' THEN side >= 0 END, is_default) AS enters
          FROM walks JOIN treated USING (row_no, model_name)
          JOIN nodes ON nodes.model_name = walks.model_name AND nodes.tree_no = walks.tree_no
                    AND nodes.node_no = walks.trying)),
ends AS MATERIALIZED (
    SELECT row_no, model_name, tree_no, node_no, node_id, is_null, weight, if(is_null, NULL, score) AS score
    FROM walks JOIN nodes USING (model_name, tree_no, node_no) WHERE trying IS NULL),
scored AS MATERIALIZED (
    SELECT numbered.*, model_name,
           if(is_float, list_reduce(CAST(terms AS FLOAT[]), lambda total, term: total + term),
              list_reduce(terms, lambda total, term: total + term)) AS margin,
           coefficient * margin + intercept AS z, CAST(z > 0 AS INTEGER) AS class_index,
           CAST(codes[class_index + 1] AS DOUBLE) AS prediction,
           1 / (1 + exp(-z)) AS probability_1, 1 - probability_1 AS probability_0
    FROM (SELECT row_no, model_name, list(weight * score ORDER BY tree_no) AS terms FROM ends GROUP BY ALL)
    JOIN numbered USING (row_no) JOIN links USING (model_name))"""


def with_scored_requests(*model_names: str) -> str:
    """Apply ``with_scores`` to all scoring requests."""
    return with_scores("SELECT * FROM score_requests", PURCHASE_INPUTS, *model_names)


def with_scored_purchases(*model_names: str) -> str:
    """Apply ``with_scores`` to the cleaned transactions."""
    return with_scores(LABELLED_PURCHASES, PURCHASE_INPUTS, *model_names)
