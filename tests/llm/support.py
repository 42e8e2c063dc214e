"""Test helpers for generating synthetic corpora and querying the corpus tables with DuckDB."""

import random
import zlib
from collections import Counter
from operator import itemgetter

import duckdb
import pyarrow as pa
from pyspark.sql.functions import lit

from tests.support import read_arrow
from treewright.llm.tables import SCHEMAS
from treewright.sources.tables import create_small_dataframe

# Names that collide with the operators' output or intermediate columns, or that require quoting.
CLASHING_COLUMNS = (
    "key",
    "count",
    "Score",
    "kept",
    "size",
    "label",
    "group",
    "spans",
    "host",
    "a.b",
    "odd `name`",
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung ein ber keit ü zu pf ie ach".split(),
}


def prose(seed, n_words=120, lang="en"):
    """Generate synthetic text with a long-tailed word frequency distribution, 15 words per line."""
    rng = random.Random(f"{lang}{seed}")
    syllables = SYLLABLES[lang]
    words = [
        "".join(syllables[int(digit)] for digit in str(int(2_000 ** rng.random())))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 15]) for start in range(0, n_words, 15)
    )


def create_documents_df(spark, rows):
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_small_dataframe(
        spark, [(*row, len(row[1] or "")) for row in padded], SCHEMAS["documents"]
    )


def edge_case_rows():
    """Return rows covering nulls in each column, empty and very long texts, a duplicate row and an ID collision."""
    return [
        (9001, None, "en", "web"),
        (9002, "", "en", "web"),
        (9003, " \t\r\n\x0b\x0c", "en", None),
        (9004, prose("no language"), None, None),
        (None, prose("no id"), "en", "web"),
        (None, None, None, None),
        (9005, prose("long", 60_000), "en", "web"),
        (9006, "x" * 30_000 + " \U0001f34b É", "en", "web"),
        *[(9007, prose("repeated row"), "en", "web")] * 2,
        (9008, prose("first text"), "en", "web"),
        (9008, prose("second text"), "en", "web"),
    ]


def with_clashing_columns(df):
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("theirs")))


def assert_input_preserved(input_df, result_df, *result_columns):
    """Assert that each input row appears once with only ``result_columns`` changed, and return the result rows."""
    replaced = {name.lower() for name in result_columns}
    preserved = [name for name in input_df.columns if name.lower() not in replaced]
    assert sorted(result_df.columns) == sorted([*preserved, *result_columns])
    rows = result_df.collect()
    assert Counter(map(itemgetter(*preserved), rows)) == Counter(
        map(itemgetter(*preserved), input_df.collect())
    )
    return rows


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.from_arrow(read_arrow(data_dir, name)).create(name)
        return pa.table(connection.sql(statement))
