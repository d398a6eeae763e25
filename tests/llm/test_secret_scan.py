"""All keys, tokens and passwords in this file are fake test data."""

import hashlib
import random
import re
import string
import uuid

import pyarrow.parquet as pq
import pytest

from stationflow.llm import plans
from stationflow.llm.secret_scan import RANDOM_KIND, SecretScanner, redact_secrets
from tests.llm.corpus import DOCUMENTS_SCHEMA, to_sorted_tuples

FAKE_SECRET = "q7Zx2LmV9rTb4KwP0sYd8HnC"


def reference_scan(doc_id, text):
    """Return the doc ID, match counts and span digest for known patterns, filtering by length after matching."""
    keyword_pattern = "".join(
        f"[{c}{c.upper()}]" if c.isalpha() else c
        for c in "password|passwd|secret|token|api_?key"
    )
    patterns = [
        (
            "assign",
            rf"""({keyword_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(patterns)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    digest = hashlib.sha256(",".join(span for *_, span in matches).encode()).hexdigest()
    return (
        doc_id,
        *(
            sum(rank == pattern_index for _, rank, _ in matches)
            for pattern_index in range(3)
        ),
        digest,
    )


def scan_findings(text, vocabulary):
    return [
        (finding.kind, text[finding.start : finding.end])
        for finding in SecretScanner().find(text, vocabulary)
    ]


def test_known_patterns_match_reference_scan(spark, data_root, tmp_path):
    fragments = [
        "token",
        "PassWD",
        "api_key",
        "ApiKey",
        "ſecret",
        "toKen",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "\t",
    ]
    fragments += [
        "token=",
        "AKIA",
        "AKIA0123456",
        "ABCDEFG",
        "0123abcd",
        "fedcba9",
        "a.b/c+",
        FAKE_SECRET,
    ]
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(2000))]
    texts += pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    spark.createDataFrame(enumerate(texts), DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(plans.secret_scan(spark, str(tmp_path)).collect())
    assert [row[:5] for row in rows] == [
        reference_scan(*document) for document in enumerate(texts)
    ]
    for row in rows:
        pattern_spans = ",".join(
            span for span in row.spans.split(",") if not span.startswith(RANDOM_KIND)
        )
        assert (
            hashlib.sha256(pattern_spans.encode()).hexdigest(),
            row.spans.count(RANDOM_KIND),
        ) == (row.base_sha256, row.n_random)


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters + string.digits + "-_",
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + "234567",
        string.ascii_letters,
    ],
    ids=["base64", "base64url", "base36", "base32", "letters"],
)
def test_detects_random_keys_without_keyword_prefix(vocabulary, alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 60))) for _ in range(1000)]
    n_detected = sum(
        scan_findings(f"Log in with {key}, please.", vocabulary) == [(RANDOM_KIND, key)]
        for key in keys
    )
    assert n_detected >= 980


def test_false_positive_rate_is_low_on_sample_documents(data_root, vocabulary):
    texts = pq.read_table(data_root / "sf0.01" / "documents.parquet")[
        "text"
    ].to_pylist()
    assert (
        sum(
            any(kind == RANDOM_KIND for kind, _ in scan_findings(text, vocabulary))
            for text in texts
        )
        <= len(texts) / 1000
    )


@pytest.mark.parametrize(
    "harmless",
    [
        hashlib.sha256(b"file").hexdigest().upper(),
        f"sha384-{FAKE_SECRET}{FAKE_SECRET}",
        str(uuid.uuid5(uuid.NAMESPACE_DNS, "example.com")),
        f"files/{uuid.uuid5(uuid.NAMESPACE_DNS, 'example.org')}/v2",
        "01HZX3K9Q7W5T2M8N4B6V0C1RD",
        "XX12345678901234567890",
        "20240102T120000Z",
        "__tmp_idx_col_1__",
        "HTTP_RPC_MSG_LEN",
        "getXmlHttpRequestById",
        "usr/lib/jvm/x86_64/libjvm",
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALISATION",
    ],
)
def test_checksums_ids_and_names_are_not_flagged_as_random(vocabulary, harmless):
    assert RANDOM_KIND not in dict(scan_findings(f"see {harmless} here", vocabulary))


def test_random_string_is_reported_only_outside_pattern_matches(vocabulary):
    text = f"😀 secret: '{FAKE_SECRET}' or {FAKE_SECRET}=="
    assert scan_findings(text, vocabulary) == [
        ("assign", f"secret: '{FAKE_SECRET}"),
        (RANDOM_KIND, f"{FAKE_SECRET}=="),
    ]


def test_scans_and_redacts_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, f"é {FAKE_SECRET}."),
        (3, f"é {FAKE_SECRET}."),
        (None, "x token=0123456789abcdef y"),
    ]
    rows += [(4, FAKE_SECRET * 40_000), (5, "token" + " " * 500_000 + "xy" * 300_000)]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "1 AS secrets", "2 AS found", "3 AS `a.b`"
    )
    scanned = SecretScanner().scan(docs, vocabulary)
    assert scanned.columns == docs.columns
    expected = [
        *rows[:2],
        *[(3, f"é {'*' * 24}.")] * 2,
        (None, f"x {'*' * 22} y"),
        (4, "*" * 960_000),
        rows[-1],
    ]
    assert to_sorted_tuples(
        scanned.select("doc_id", redact_secrets()).collect()
    ) == to_sorted_tuples(expected)
    assert SecretScanner().scan(docs.limit(0), vocabulary).collect() == []
