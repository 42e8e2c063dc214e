"""Parse and score raw JSON messages using a model's input schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from treewright.model.ensemble import Ensemble
from treewright.operators.scoring import score
from treewright.sources.messages import BAD_VALUE, MALFORMED, OK, parse_messages

SCORED = "scored"
UNSCORED = "unscored"
_OUTPUTS = ("class_index", "prediction", "probability_1")


def score_messages(
    messages: DataFrame, model: Ensemble, payload_col: str = "payload"
) -> DataFrame:
    """Append ``status``, ``class_index``, ``prediction`` and ``probability_1`` to a batch or streaming DataFrame.

    Records that match the model's input schema get status ``scored``, or ``unscored`` if the model returns null.
    Invalid records are ``malformed`` or ``bad_value``. Outputs are null unless the record is scored.
    """
    is_valid = col("status") == OK
    output_cols = {name: when(is_valid, col(name)) for name in _OUTPUTS}
    output_cols["status"] = (
        when(~is_valid, col("status"))
        .when(col("prediction").isNull(), UNSCORED)
        .otherwise(SCORED)
    )
    scored_df = score(
        parse_messages(messages, model.inputs, payload_col), model, _OUTPUTS
    )
    return scored_df.withColumns(output_cols).select(
        *messages.columns, "status", *_OUTPUTS
    )


def is_quarantined() -> Column:
    """Return a predicate for the ``score_messages`` rows that should be quarantined."""
    return col("status").isin(MALFORMED, BAD_VALUE)
