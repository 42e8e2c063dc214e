"""Diagnostics for published models on labelled data. Each diagnostic scans and scores the data once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    element_at,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from treewright.functions.values import column, log_loss, evaluate_once, nan_to_null
from treewright.model.ensemble import Ensemble
from treewright.operators.evaluation import fill_missing_groups, roc_auc
from treewright.operators.quantiles import unpivot_numeric_columns
from treewright.operators.scoring import Scorer, apply_link, log_odds
from treewright.operators.treatment import require_inputs
from treewright.sources.tables import create_small_dataframe

NO_FIELD = "none"


def single_feature_aucs(
    df: DataFrame, field_names: Sequence[str], label_col: str = "label"
) -> DataFrame:
    """Compute the ROC AUC of each mean-imputed numeric feature on its own, as a model baseline."""
    numeric_cols = {name: nan_to_null(column(name)) for name in field_names}
    means = df.agg(*map(avg, numeric_cols.values())).collect()[0]
    means_df = create_small_dataframe(
        df.sparkSession, zip(field_names, means), "field_name string, mean double"
    )
    unpivoted_df = unpivot_numeric_columns(df, numeric_cols, column(label_col)).join(
        broadcast(means_df), "field_name"
    )
    imputed_df = unpivoted_df.withColumn("filled", coalesce("value", "mean"))
    auc_df = roc_auc(
        imputed_df,
        "filled",
        label_col,
        ["field_name"],
        {"n_missing": isnull("value").cast("long")},
    )
    return fill_missing_groups(
        means_df.select("field_name"),
        auc_df.select("field_name", "n_missing", "auc"),
        ["n_missing"],
    )


def staged_margins(
    df: DataFrame, model: Ensemble, label_col: str = "label"
) -> DataFrame:
    """Return ``n_trees``, ``margin`` and ``loss`` after each tree, for every row the full model can score."""
    require_inputs(df, model)
    margins = Scorer(model).staged_margins(range(1, len(model.trees) + 1))
    return (
        df.select(column(label_col), evaluate_once(margins).alias("margins"))
        .filter(element_at("margins", -1).isNotNull())
        .select(column(label_col), posexplode("margins").alias("place", "margin"))
        .select(
            column(label_col),
            (col("place") + 1).alias("n_trees"),
            "margin",
            log_loss(column(label_col), log_odds(model, col("margin"))).alias("loss"),
        )
    )


def learning_curve(
    df: DataFrame, model: Ensemble, label_col: str = "label"
) -> DataFrame:
    """Compute ``auc`` and ``log_loss`` for the first ``n_trees`` trees, at every ensemble size."""
    auc_df = roc_auc(
        staged_margins(df, model, label_col),
        "margin",
        label_col,
        ["n_trees"],
        {"loss": col("loss")},
    )
    mean_loss = try_divide("loss", col("n_positive") + col("n_negative"))
    tree_counts_df = create_small_dataframe(
        df.sparkSession, zip(range(1, len(model.trees) + 1)), "n_trees int"
    )
    return fill_missing_groups(
        tree_counts_df, auc_df.select("n_trees", "auc", mean_loss.alias("log_loss"))
    )


def input_ablation_aucs(
    df: DataFrame, model: Ensemble, label_col: str = "label"
) -> DataFrame:
    """Compute the ROC AUC with each input set to null in turn, plus a ``none`` baseline with no ablation.

    ``n_scored`` counts the rows that still get a score, and ``n_changed`` counts those whose prediction changes.
    """
    require_inputs(df, model)
    scorer = Scorer(model)
    variants = [scorer, *map(scorer.without, model.inputs)]
    margins = array(*(variant.margin() for variant in variants))
    scored_df = df.select(
        column(label_col), evaluate_once(margins).alias("margins")
    ).select(
        column(label_col),
        col("margins")[0].alias("intact"),
        posexplode("margins").alias("variant", "margin"),
    )
    is_changed = (
        apply_link(model, col("margin"))["prediction"]
        != apply_link(model, col("intact"))["prediction"]
    )
    sum_cols = {
        "n_scored": isnotnull("margin").cast("long"),
        "n_changed": is_changed.cast("long"),
    }
    auc_df = roc_auc(scored_df, "margin", label_col, ["variant"], sum_cols)
    field_names = [NO_FIELD, *(field.name for field in model.inputs)]
    metrics_df = auc_df.select(
        lit(field_names)[col("variant")].alias("field_name"), *sum_cols, "auc"
    )
    return fill_missing_groups(
        create_small_dataframe(df.sparkSession, zip(field_names), "field_name string"),
        metrics_df,
        list(sum_cols),
    )


def leaderboard(
    df: DataFrame, models: Mapping[str, Ensemble], label_col: str = "label"
) -> DataFrame:
    """Compare models by ROC AUC on the ``n_compared`` rows they can all score, flagging the top one as ``is_best``.

    ``n_scored`` counts the rows each model can score individually. Ties are broken by ascending model name.
    """
    for model in models.values():
        require_inputs(df, model)
    margins = array(*(Scorer(model).margin() for model in models.values()))
    is_scored_by_all = sum(
        col("margins")[index] for index in range(len(models))
    ).isNotNull()
    scored_df = (
        df.select(column(label_col), evaluate_once(margins).alias("margins"))
        .select(
            column(label_col),
            is_scored_by_all.alias("is_common"),
            posexplode("margins").alias("place", "margin"),
        )
        .withColumn("compared", when(col("is_common"), col("margin")))
    )
    auc_df = roc_auc(
        scored_df,
        "compared",
        label_col,
        ["place"],
        {"n_scored": isnotnull("margin").cast("long")},
    )
    metrics_df = auc_df.select(
        lit(list(models))[col("place")].alias("model_name"),
        "n_scored",
        (col("n_positive") + col("n_negative")).alias("n_compared"),
        "auc",
    )
    model_names_df = create_small_dataframe(
        df.sparkSession, zip(models), "model_name string"
    )
    is_top_ranked = row_number().over(Window.orderBy(desc("auc"), "model_name")) == 1
    return fill_missing_groups(
        model_names_df, metrics_df, ["n_scored", "n_compared"]
    ).withColumn("is_best", is_top_ranked & isnotnull("auc"))
