from __future__ import annotations

import hashlib
import random
import re

from pitchledger.llm import jobs
from pitchledger.llm.secret_scan import scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, documents, documents_from_texts
from tests.support.frames import row_multiset

# All credentials in this file are fake test values.
ACCESS_KEY = "AKIA" + "TEST0MADE1UP2KEY"
OPAQUE_TOKEN = "MadeUp0Token1For2The3Test4"

BASE_KINDS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def expected_base_spans(text: str) -> list[str]:
    matches = sorted(
        (match.start(), kind_index, f"{kind}:{match.start()}:{match.end()}")
        for kind_index, (kind, pattern, group, min_length) in enumerate(BASE_KINDS)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )
    return [span for *_, span in matches]


def findings(docs) -> dict:
    return dict(scan_secrets(docs, owner="source", repository="lang").collect())


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        ": ",
        "=",
        '"',
        " ",
        "😀",
        "\n",
        "AKIA",
        "ab12",
        "x",
    ]
    fragments += [ACCESS_KEY, "0123456789abcdef", "Secret = '", "token: token: "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(400)]
    texts.append("é token=abc123 " * 20_000)
    documents_from_texts(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = jobs.secret_spans(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = expected_base_spans(texts[row.doc_id])
        counts = [
            sum(span.startswith(kind) for span in spans) for kind, *_ in BASE_KINDS
        ]
        assert [row.n_assign, row.n_access, row.n_hex] == counts
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(","))


def test_ownership_separates_examples_from_live_secrets(spark, as_if_large):
    locations_by_secret = {
        "a1b2c3d4": [("ann", f"repo{n}") for n in range(12)] * 2,
        "e5f6g7h8": [("ann", "x"), ("bob", "x"), (None, None)],
        "i9j0k1l2": [("ann", "x"), ("bob", "x")],
        "m3n4o5p6": [(owner, f"repo{n}") for owner in ("ann", "bob") for n in range(5)],
        "changeme1": [("ann", "x")],
        "required": [("ann", "x")],
    }
    rows = [
        (doc_id, f"password={secret}", repository, owner)
        for doc_id, (secret, locations) in enumerate(locations_by_secret.items())
        for owner, repository in locations
    ]
    findings_by_doc = findings(documents(spark, rows))
    assert [
        tuple(findings_by_doc[doc_id][0])[-3:]
        for doc_id in range(len(locations_by_secret))
    ] == [
        (1, 12, "live"),
        (3, 3, "example"),
        (2, 2, "shared"),
        (2, 10, "example"),
        (1, 1, "weak"),
        (1, 1, "weak"),
    ]


def test_detects_extended_kinds_and_only_single_owner_opaque_tokens(spark):
    secrets_by_kind = {
        "vendor": "ghp_" + "madeup" * 4,
        "url_password": "made-up-9",
        "private_key": "bWFkZSB1cA/bWFkZSB1cA\nbWFkZSB1cA/bWFkZQ==",
        "opaque": OPAQUE_TOKEN,
    }
    template = "{} db://me:{}@host -----BEGIN PRIVATE KEY-----\n{}\n-----END {}"
    text = template.format(*secrets_by_kind.values())
    multi_owner_rows = [(n, OPAQUE_TOKEN[::-1], "x", f"owner{n}") for n in (1, 2, 3)]
    findings_by_doc = findings(
        documents(spark, [(0, text, "x", "ann"), *multi_owner_rows])
    )
    assert {
        finding.kind: text[finding.value_start : finding.end]
        for finding in findings_by_doc[0]
    } == secrets_by_kind
    assert findings_by_doc[1] == []


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    docs_with_secret = odd_docs.withColumn("text", odd_docs.text.substr(1, 10**6))
    docs_with_secret = docs_with_secret.selectExpr(
        "* EXCEPT (text)", f"text || ' {ACCESS_KEY}' AS text"
    )
    offsets_df = scan_secrets(docs_with_secret, "source", "doc_id").selectExpr(
        "doc_id", "get(findings, 0).start"
    )
    assert row_multiset(offsets_df) == row_multiset(
        [
            (row[0], None if row[1] is None else len(row[1]) + 1)
            for row in EDGE_CASE_ROWS
        ]
    )
    assert scan_secrets(no_docs, "source", "doc_id").count() == 0
