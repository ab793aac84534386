"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from tests.llm.support import EDGE_CASE_TEXTS, write_corpus, table
from tests.support import assert_rows_equal
from tillhouse.llm.credentials import scan_secrets
from tillhouse.llm.queries import secret_findings

BASE_DETECTORS = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]


def find_base_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(BASE_DETECTORS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_base_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(5)
    fragments = (
        "token|API_key|paſſword|Secret|=|: |\"|'| |🙂|\n|AKIA|ABCDEF12".split("|")
        + ["0123456789abcdef"] * 2
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)),
    ]
    texts.append("é " * 1_000_000 + "passwd = 'k3J9x0Qm7w'")
    rows = [*enumerate(texts), (None, "token=a1b2c3d4e5"), (None, "token=a1b2c3d4e5")]
    result = secret_findings(spark, write_corpus(tmp_path, documents=rows)).toArrow()
    expected = []
    for doc_id, text in rows:
        spans = find_base_spans(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_DETECTORS
        ]
        expected.append(
            (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest())
        )
    assert_rows_equal(result.select(range(5)), expected)
    text_by_id = dict(rows)
    assert all(
        set(find_base_spans(text_by_id[row["doc_id"]])) <= set(row["spans"].split(","))
        for row in result.to_pylist()
    )


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_text = "token = Zx81Kq0Lm2Vb and ghp_a1B2c3D4e5F6g7H8i9J0kLmN"
    live_text = "secret: P0o9I8u7Y6t5 and https://me:q1W2e3R4t5@host/"
    rows = [(i, example_text, None, f"owner{i}") for i in range(3)] + [
        (i, live_text, None, "alone") for i in range(3, 23)
    ]
    rows += [rows[3], (30, "password=your_password1", None, None)]
    scanned = scan_secrets(
        spark.createDataFrame(table("documents", rows)), "doc_id", "source"
    ).collect()
    actual = {
        row.doc_id: [
            (f.kind, f.n_owners, f.n_repositories, f.verdict) for f in row.findings
        ]
        for row in scanned
    }
    assert len(scanned) == len(rows)
    assert actual[0] == [("assign", 3, 3, "example")]
    assert actual[3] == [("assign", 1, 20, "live"), ("url_password", 1, 20, "live")]
    assert actual[30] == [("assign", 1, 1, "placeholder")]
    findings = next(row.findings for row in scanned if row.doc_id == 3)
    assert [live_text[f.secret_start : f.secret_end] for f in findings] == [
        "P0o9I8u7Y6t5",
        "q1W2e3R4t5",
    ]
