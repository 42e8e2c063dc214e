"""Test PII span detection against reference regexes. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest

from tests.llm import plain
from tests.llm.support import create_documents_df, assert_input_preserved
from tests.support import physical_plan, read_arrow
from treewright.llm import jobs
from treewright.llm.personal_data import find_personal_data, mask_personal_data

CARD = "4111111111111111"
FRAGMENTS = [
    CARD,
    "4111-1111 1111 1111",
    "10.0.0.1",
    "000255.256",
    "a@b.c",
    "+1 (555) 010-9999",
    "+49",
    "version ",
]
FRAGMENTS += [*"@@..  -+_%7a\n", "é", "\U0001f34b"]
MASKING_CASES = {
    "write to ann.lee@mail.example.org.": "write to <EMAIL>.",
    "\U0001f34b 192.0.2.1, not 192.0.2.256": "\U0001f34b <IP>, not 192.0.2.256",
    f"{CARD} but not 4111111111111112": "<CARD> but not 4111111111111112",
    f"two cards {CARD} 5500000000000004": "two cards <CARD_LIKE> <CARD_LIKE>",
    f"order {CARD} 7": f"order {CARD} 7",
    "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432": "<IBAN> or GB83WEST12345698765432",
    "SSN: 123-45-6789": "SSN: <SSN>",
    "part 123-45-6789": "part 123-45-6789",
    "SSN: 666-45-6789": "SSN: 666-45-6789",
    "+1 (555) 010-9999 192.0.2.1": "<PHONE_LIKE> <IP>",
    "(555) 010-9999": "<PHONE_LIKE>",
    "serial 555-010-9999": "serial 555-010-9999",
    "root@192.0.2.1!": "<EMAIL>!",
    "é" * 1_020 + "a@b.example " * 200: "é" * 1_020 + "<EMAIL> " * 200,
}


def collect_spans(spark, texts):
    return [
        row.spans
        for row in find_personal_data(
            create_documents_df(spark, enumerate(texts))
        ).collect()
    ]


def test_spans_match_reference_regexes_on_random_fragments(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(3_000)]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in jobs.COUNTED_KINDS
        ] == plain.find_pii_spans(text)


def test_masking_uses_checksums_and_context(spark):
    masked = mask_personal_data(
        create_documents_df(spark, enumerate(MASKING_CASES))
    ).collect()
    assert [row.text for row in masked] == list(MASKING_CASES.values())


def test_context_keywords_adjust_score(spark):
    texts = [
        "1.2.3.4",
        "Client 1.2.3.4",
        "1.2.3.4 is the version",
        "shipment 1.2.3.4",
        "client" + " " * 40 + "1.2.3.4",
    ]
    assert [span.score for (span,) in collect_spans(spark, texts)] == [
        0.7,
        1.0,
        0.5,
        0.7,
        0.7,
    ]


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 500_000,
        "1 " * 250_000,
        "a" * 500_000 + "@",
        "a@b" + ".c" * 200_000,
        "a@b.c " * 20_000,
    ]
    masked = mask_personal_data(create_documents_df(spark, enumerate(texts))).collect()
    assert [row.text for row in masked] == [*texts[:3], "<EMAIL>", "<EMAIL> " * 20_000]


def test_job_counts_and_hashes_spans(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_arrow(small_dir, "documents").to_pylist()
    }
    for row in jobs.personal_data_spans(spark, small_dir).collect():
        spans = plain.find_pii_spans(texts.pop(row.doc_id))
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in jobs.COUNTED_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not texts


def test_edge_case_rows_without_pii_are_unchanged(odd_documents):
    assert all(
        row.spans == []
        for row in assert_input_preserved(
            odd_documents, find_personal_data(odd_documents), "spans"
        )
    )
    assert_input_preserved(odd_documents, mask_personal_data(odd_documents))


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_operator_avoids_shuffles_and_python_udfs_and_handles_empty_input(
    spark, small_dir, operator, capsys
):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    plan = physical_plan(operator(docs), capsys)
    assert "Exchange" not in plan and "Python" not in plan
    assert operator(docs.limit(0)).collect() == []
