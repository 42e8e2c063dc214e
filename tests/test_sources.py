"""Test table loading, CSV line parsing and JSON message parsing. All malformed records are synthetic."""

import math

import pytest

from tests.support import assert_same_rows
from treewright import load_table
from treewright.model.ensemble import InputField
from treewright.plans import preparation, scoring
from treewright.sources.csv_lines import parse_lines
from treewright.sources.messages import parse_messages, infer_schema
from treewright.sources.tables import create_small_dataframe

LONG_TEXT = 'x,"' * 20_000

VALID_LINES = {
    "shop,1.5": ("shop", 1.5),
    '"a,""b""",+.5e1': ('a,"b"', 5.0),
    ' "padded" ,  -2. ': (' "padded" ', -2.0),
    'in"side,"3"': ('in"side', 3.0),
    '"",""': (None, None),
    ",": (None, None),
    '"""",NaN': ('"', math.nan),
    "NaN,1e-999": ("NaN", 0.0),
    '"\U0001f34b",1': ("\U0001f34b", 1.0),
    '"' + LONG_TEXT.replace('"', '""') + '",0': (LONG_TEXT, 0.0),
}
MALFORMED_LINES = [
    "shop",
    " ",
    "a,1,",
    "a,1,2",
    '"open,1',
    '"closed"late,1',
    '"a" ,1',
    'a,"1""',
]
INVALID_NUMBERS = [
    " ",
    "nan",
    " NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x10",
    '"1,5"',
    "1_0",
    ".",
    "1e",
    "\t1",
    "1\n",
]

VALID_MESSAGES = {
    '{"shop": "a", "size": 1}': ("a", 1.0),
    ' {\n"size":"-1.5e2" ,\t"\\u0073hop":"\\u00e9\\"\\ud83c\\udf4b"} ': (
        'é"\U0001f34b',
        -150.0,
    ),
    '{"Shop": 1, "SIZE": "x", "inner": {"shop": 2}}': (None, None),
    '{"shop": null, "size": null}': (None, None),
    '{"shop": "", "size": 12345678901234567890123}': ("", 1.2345678901234568e22),
    '{"shop": "12", "size": 0.1}': ("12", 0.1),
    "{}": (None, None),
}
MALFORMED_MESSAGES = [
    *(
        None,
        "",
        " ",
        "text",
        "null",
        "1",
        '"{}"',
        "[{}]",
        '{"size": 1',
        '{"size": 1,}',
        "{'size': 1}",
    ),
    *(
        '{"size": NaN}',
        '{"size": 01}',
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        '{},"x"]',
        "{}}",
    ),
]
TYPE_MISMATCH_MESSAGES = [
    *(f'{{"shop": {value}}}' for value in ("1", "true", "[]", "{}")),
    *(
        f'{{"size": {value}}}'
        for value in ('""', '" 1"', '"NaN"', '"1e999"', '"1d"', "false", "[1]", "{}")
    ),
]


def test_parse_lines_casts_valid_lines_and_flags_invalid_ones(spark):
    expected = [(line, "ok", *values) for line, values in VALID_LINES.items()]
    expected += [(line, "bad_shape", None, None) for line in MALFORMED_LINES]
    expected += [
        (f"shop,{number}", "bad_number", None, None) for number in INVALID_NUMBERS
    ]
    skipped = [(None,), ("",), ("shop,size",)]
    lines_df = create_small_dataframe(
        spark, skipped + [row[:1] for row in expected], "line_text string"
    )
    assert_same_rows(
        parse_lines(lines_df, "shop string, size double").collect(), expected
    )


def test_parse_messages_extracts_fields_and_flags_invalid_payloads(spark):
    expected = [(payload, "ok", *values) for payload, values in VALID_MESSAGES.items()]
    expected += [(payload, "malformed", None, None) for payload in MALFORMED_MESSAGES]
    expected += [
        (payload, "bad_value", None, None) for payload in TYPE_MISMATCH_MESSAGES
    ]
    messages_df = create_small_dataframe(
        spark, [row[:1] for row in expected], "payload string"
    )
    assert (
        parse_messages(
            messages_df, [InputField("shop", "string"), InputField("size")]
        ).collect()
        == expected
    )


def test_types_are_inferred_from_all_values(spark):
    cases = {
        "whole": (["1", "-9223372036854775808", "null"], "bigint"),
        "Whole": (["9223372036854775808"], "double"),
        "with.point": (["1.0"], "double"),
        "exponent": (["1e2", "3"], "double"),
        "quoted": (['"1"', "2"], "string"),
        "": (["null"], "void"),
        "flag": (["true", "false"], "boolean"),
        "nested": (["{}", '{"a": [1.5]}'], "struct"),
        "listed": (["[]", '[{"a": 1}, 2]'], "array"),
        "mixed": (["[]", "{}"], "string"),
    }
    payloads = [
        f'{{"{key}": {value}}}'
        for key, (values, _) in cases.items()
        for value in values
    ]
    messages_df = create_small_dataframe(
        spark, zip(payloads + MALFORMED_MESSAGES), "payload string"
    )
    expected = [
        (key, dtype, len(values), values.count("null"))
        for key, (values, dtype) in cases.items()
    ]
    assert sorted(infer_schema(messages_df).collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("job", "raw", "rejected"),
    [
        (preparation.load_labelled_files, "line_text", {"bad_shape", "bad_number"}),
        (scoring.score_raw_messages, "payload", {"malformed", "bad_value"}),
    ],
)
def test_rejected_records_are_quarantined_with_raw_text(
    spark, data_dir, tmp_path, job, raw, rejected
):
    result_df = job(spark, data_dir, f"{tmp_path}/out")
    accepted = spark.read.parquet(f"{tmp_path}/out/part=accepted").toPandas()
    quarantine = spark.read.parquet(f"{tmp_path}/out/part=quarantine").toPandas()
    assert set(quarantine.status) == rejected
    assert not set(accepted.status) & rejected
    assert quarantine[raw].notna().any()
    assert len(accepted) + len(quarantine) == result_df.count()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "csv", "json"])
def test_load_table_with_declared_or_inferred_schema(spark, tmp_path, file_format):
    rows = [(1, 'a "b", c'), (None, "d")]
    path = f"{tmp_path}/table"
    source_df = create_small_dataframe(spark, rows, "size int, title string").coalesce(
        1
    )
    source_df.write.format(file_format).options(header=True, escape='"').save(path)
    loaded_df = load_table(spark, path, "size double, title string", file_format)
    assert loaded_df.dtypes == [("size", "double"), ("title", "string")]
    assert (
        loaded_df.collect()
        == load_table(spark, path, file_format=file_format).collect()
        == rows
    )


def test_load_table_raises_on_missing_declared_column(spark, small_dir):
    with pytest.raises(ValueError, match="lacks: tenure"):
        load_table(
            spark, f"{small_dir}/score_requests.parquet", "amount double, tenure double"
        )


# These records are intentionally invalid.
@pytest.mark.parametrize(
    ("file_format", "text", "named"),
    [
        ("json", '{"amount": 1.5, "age": 30}\n{broken', "MALFORMED_RECORD"),
        ("json", '{"amount": "12,5", "age": 30}', "MALFORMED_RECORD"),
        ("csv", 'amount,age\n"12,5",30', "MALFORMED_RECORD"),
        (
            "json",
            '{"Amount": 1.5, "age": 30}\n{"age": 31}',
            "every record lacks: amount",
        ),
    ],
)
def test_load_table_rejects_malformed_records_and_missing_keys(
    spark, tmp_path, file_format, text, named
):
    (tmp_path / "records").write_text(text)
    with pytest.raises(Exception, match=named):
        load_table(
            spark, str(tmp_path), "amount double, age double", file_format
        ).collect()


def test_load_table_allows_key_missing_from_some_records(spark, tmp_path):
    (tmp_path / "records").write_text('{"age": 30}\n\n{"amount": null}')
    assert load_table(
        spark, str(tmp_path), "amount double, age double", "json"
    ).collect() == [(None, 30), (None, None)]
