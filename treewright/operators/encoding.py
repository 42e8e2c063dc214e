"""Categorical indexing and mean imputation, fitted in a single pass and immutable afterwards."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    explode,
    lit,
    try_divide,
)
from pyspark.sql.types import NumericType

from treewright.functions.values import column, nan_to_null, require_columns
from treewright.operators.vocabulary import (
    Vocabulary,
    estimate_broadcast_bytes,
    column_statistics,
)
from treewright.sources import files
from treewright.workspace import checkpoint


@dataclass(frozen=True)
class FeatureSpec:
    """Specification of a table's feature and label columns.

    ``fields`` lists the features in feature vector order, which also breaks ties between splits.
    Fields not in ``categorical`` are numeric. With ``unknown_slot``, each one-hot block ends with a slot for
    null and unseen values; otherwise they are encoded as all zeros. Numeric fields in ``unimputed`` skip imputation.
    """

    fields: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    label: str = "label"
    unknown_slot: bool = True
    unimputed: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.fields or len({*self.fields, self.label}) != len(self.fields) + 1:
            raise ValueError(
                "a feature spec needs distinct fields, none of which is the label"
            )
        if invalid_fields := (set(self.categorical) - set(self.fields)) | (
            set(self.unimputed) - set(self.numeric)
        ):
            raise ValueError(
                f"not among the fields of their kind: {', '.join(sorted(invalid_fields))}"
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.categorical)

    def encoded_name(self, name: str) -> str:
        """Return the output column name for a field's category index or imputed value."""
        return f"{name}_index" if name in self.categorical else f"{name}_imp"

    def only(self, *names: str) -> FeatureSpec:
        """Return a copy of the spec restricted to the given fields."""
        categorical = tuple(name for name in self.categorical if name in names)
        unimputed = tuple(name for name in self.unimputed if name in names)
        return FeatureSpec(names, categorical, self.label, self.unknown_slot, unimputed)

    def check(self, df: DataFrame) -> None:
        """Validate the schema, raising an error that lists missing features or numeric features of the wrong type."""
        require_columns(df, self.fields, "the feature spec")
        if non_numeric := [
            name
            for name in self.numeric
            if not isinstance(df.schema[name].dataType, NumericType)
        ]:
            raise ValueError(
                f"these features must be numeric columns: {', '.join(non_numeric)}"
            )


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing state: the cardinality of each categorical field and the mean of each numeric field.

    Cross-validation fits share a single vocabulary, so ``fit_no`` identifies the entries that belong to this
    encoding.
    """

    spec: FeatureSpec
    sizes: Mapping[str, int]
    means: Mapping[str, float]
    vocabulary: Vocabulary
    fit_no: int = 0

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``<field>_index`` and ``<field>_imp``. Null and unseen categories map to the field's cardinality."""
        return _encode(df, [self], lit(self.fit_no), self.spec)

    def impute(self, df: DataFrame) -> DataFrame:
        """Append only the ``<field>_imp`` columns, which requires no join."""
        return _encode(df, [self], lit(self.fit_no), self.spec.only(*self.spec.numeric))

    def entries(self) -> DataFrame:
        """Return this fit's vocabulary with columns ``field_name``, ``category``, ``n_rows`` and ``category_index``."""
        return self.vocabulary.table.filter(col("fit_no") == self.fit_no).drop("fit_no")

    def categories(
        self, name: str, required_indexes: Collection[int] | None = None
    ) -> dict[int, str]:
        """Return a field's index-to-category mapping, including at least ``required_indexes``.

        By default, all categories are returned and must fit within the document size limit.
        """
        if name not in self.vocabulary.large_fields:
            return dict(enumerate(self.vocabulary.listed.get((self.fit_no, name), ())))
        entries_df = self.entries().filter(col("field_name") == name)
        if required_indexes is None:
            self.require_publishable(name)
        else:
            entries_df = entries_df.filter(
                col("category_index").isin(list(required_indexes))
            )
        arrow_table = (
            entries_df.select("category_index", "category")
            .toArrow()
            .sort_by("category_index")
        )
        return dict(zip(*arrow_table.to_pydict().values()))

    def require_publishable(self, *names: str) -> None:
        """Raise an error naming the largest field if the fields' combined categories exceed the document size limit."""
        field_bytes = {name: self.vocabulary.field_bytes.get(name, 0) for name in names}
        if sum(field_bytes.values()) > files.MAX_TEXT_BYTES:
            largest_field = max(field_bytes, key=field_bytes.get)
            raise ValueError(
                f"the categories of {largest_field} do not fit a document of {files.MAX_TEXT_BYTES} bytes"
            )

    def save(self, path: str) -> None:
        """Save the encoding to a new directory. The settings file is written last and acts as the commit marker."""
        self.entries().write.parquet(f"{path}/vocabulary")
        settings = {
            "spec": asdict(self.spec),
            "sizes": dict(self.sizes),
            "means": dict(self.means),
        }
        files.write_text(
            self.vocabulary.table.sparkSession,
            f"{path}/settings.json",
            json.dumps(settings),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        """Load an encoding written by ``save``. The training data is not required."""
        settings = json.loads(files.read_text(spark, f"{path}/settings.json"))
        spec_kwargs = {
            key: tuple(value) if isinstance(value, list) else value
            for key, value in settings["spec"].items()
        }
        counts_df = spark.read.parquet(f"{path}/vocabulary").withColumn(
            "fit_no", lit(0)
        )
        return cls(
            FeatureSpec(**spec_kwargs),
            settings["sizes"],
            settings["means"],
            Vocabulary.from_counts(counts_df),
        )


def fit_encoding(df: DataFrame, spec: FeatureSpec) -> Encoding:
    """Fit vocabularies and means in a single scan. Raises an error listing imputed fields with only missing values."""
    spec.check(df)
    stats_df = column_statistics(df, spec.categorical, spec.numeric)
    return _build_encodings(stats_df.withColumn("fit_no", lit(0)), spec, 1)[0]


def fit_fold_encodings(
    df: DataFrame, spec: FeatureSpec, n_folds: int
) -> list[Encoding]:
    """Fit one encoding per ``fold`` value, using only the other folds. All are fitted in a single scan."""
    spec.check(df)
    fold_stats_df = column_statistics(df, spec.categorical, spec.numeric, ["fold"])
    other_folds = array_remove(lit(list(range(n_folds))), col("fold"))
    stats_df = (
        fold_stats_df.withColumn("fit_no", explode(other_folds))
        .groupBy("fit_no", "field_name", "category")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
    )
    return _build_encodings(stats_df, spec, n_folds)


def encode_out_of_fold(df: DataFrame, encodings: Sequence[Encoding]) -> DataFrame:
    """Encode each row with the encoding from ``fit_fold_encodings`` that held out its fold, in a single scan."""
    return _encode(df, encodings, col("fold"), encodings[0].spec)


def _build_encodings(
    stats_df: DataFrame, spec: FeatureSpec, n_fits: int
) -> list[Encoding]:
    stats_df = checkpoint(stats_df)
    field_stats_df = stats_df.groupBy("fit_no", "field_name").agg(
        count("*").alias("size"),
        estimate_broadcast_bytes().alias("n_bytes"),
        try_divide(F.sum("total"), F.sum("n_rows")).alias("mean"),
    )
    summary = field_stats_df.collect()
    sizes = {(row.fit_no, row.field_name): row.size for row in summary}
    means = {(row.fit_no, row.field_name): row.mean for row in summary}
    imputed_fields = [name for name in spec.numeric if name not in spec.unimputed]
    if empty_fields := [
        name
        for name in imputed_fields
        if any(means.get((i, name)) is None for i in range(n_fits))
    ]:
        raise ValueError(
            f"no present training value to take the mean of in: {', '.join(empty_fields)}"
        )

    field_bytes = {
        name: sum(row.n_bytes for row in summary if row.field_name == name)
        for name in spec.categorical
    }
    vocabulary = Vocabulary.from_counts(
        stats_df.filter(col("field_name").isin(list(field_bytes))), field_bytes
    )
    return [
        Encoding(
            spec,
            {name: sizes.get((fit_no, name), 0) for name in spec.categorical},
            {name: means[fit_no, name] for name in imputed_fields},
            vocabulary,
            fit_no,
        )
        for fit_no in range(n_fits)
    ]


def _encode(
    df: DataFrame, encodings: Sequence[Encoding], fit_no: Column, spec: FeatureSpec
) -> DataFrame:
    """Encode the spec's fields with the encoding selected by ``fit_no``. ``encodings`` must be consecutive fits."""
    first_encoding = encodings[0]
    encoding_index = fit_no - first_encoding.fit_no
    spec.check(df)
    for name in spec.fields:
        output_col = spec.encoded_name(name)
        if name in spec.categorical:
            df = first_encoding.vocabulary.look_up(
                df.drop(output_col), name, fit_no, output_col
            )
            value = column(output_col)
            fill_values = [encoding.sizes[name] for encoding in encodings]
        else:
            value = nan_to_null(column(name))
            fill_values = [encoding.means.get(name) for encoding in encodings]
        df = df.withColumn(
            output_col, coalesce(value, lit(fill_values)[encoding_index])
        )
    return df
