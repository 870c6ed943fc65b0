import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from staywatch.llm import joins, queries, secret_scan
from staywatch.llm.secret_scan import BASE_RULES, Rule, SecretLedger
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, make_edge_case_rows, with_clashing_columns

# All credentials in this file are dummy test values.
HEX = "0123456789abcdef"
ACCESS_KEY_ID = "AKIA" + "MADEUP" * 3
PRIVATE_KEY = "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----"
TEXTS_WITH_SECRETS = [
    f'😀é API_KEY" = "{HEX}" and {ACCESS_KEY_ID}, not {HEX[1:]} or {ACCESS_KEY_ID[:17]}',
    "token=secret: made-up-but-swallowed, Passwd :'made-up-value' token\t=made-up-after-tab to\u212aen=made-up-kelvin",
    f"{HEX} " * 5000,
]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, tmp_path / "ledger")


def findings(scanned):
    return [
        (*row[:-2], [tuple(finding) for finding in row.findings])
        for row in scanned.collect()
    ]


def test_secret_findings_match_brute_force(spark, corpus_folder, corpus_rows):
    expected = []
    for doc_id, text in corpus_rows("documents", "doc_id", "text"):
        doc_findings = brute_force.base_secrets(text)
        counts = [
            sum(finding[0] == kind for finding in doc_findings)
            for kind in ("assign", "access", "hex")
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in doc_findings)
        expected.append((doc_id, *counts, brute_force.sha256(spans), spans))
    assert any(row[1] for row in expected)
    assert_same_rows(queries.secret_findings(spark, corpus_folder), expected)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_edge_case_rows_match_brute_force(spark, ledger, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        *make_edge_case_rows(),
        *enumerate(TEXTS_WITH_SECRETS),
        *enumerate(TEXTS_WITH_SECRETS),
        (None, HEX),
        (0, ACCESS_KEY_ID),
    ]
    scanned = ledger.scan(with_clashing_columns(documents(spark, rows)))
    assert_same_rows(
        findings(scanned),
        [(doc_id, brute_force.base_secrets(text)) for doc_id, text in rows],
    )


def test_assignment_span_includes_name_but_min_length_and_redaction_apply_to_value(
    spark, ledger
):
    too_short = "password = 'made-up-val'"
    docs = documents(
        spark, [(1, f'😀 Token = "{HEX}"'), (2, too_short), (3, "passwd:made-up-vals")]
    )
    expected = [
        (1, [("assign", 2, 27), ("hex", 11, 27)]),
        (2, []),
        (3, [("assign", 0, 19)]),
    ]
    assert sorted(findings(ledger.scan(docs))) == expected
    redacted = ledger.redact(docs, marker="#").select("doc_id", "text")
    assert_same_rows(redacted, [(1, '😀 Token = "#"'), (2, too_short), (3, "passwd:#")])


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan(rows, rules):
        ledger = SecretLedger(spark, tmp_path / "ledger", rules)
        revisions_df = create_local_df(
            spark, rows, "path string, revision int, text string"
        )
        results = findings(ledger.scan(revisions_df, ["path", "revision"]))
        return sorted(results), ledger.entries().agg(F.sum(size("rules"))).first()[0]

    history = [("a", 1, HEX), ("a", 2, "abc123"), ("b", 1, HEX)]
    hex_findings = [("hex", 0, 16)]
    assert scan(history, BASE_RULES) == (
        [("a", 1, hex_findings), ("a", 2, []), ("b", 1, hex_findings)],
        6,
    )
    assert scan([("moved", 3, HEX)], BASE_RULES) == ([("moved", 3, hex_findings)], 6)
    assert scan([("c", 3, ACCESS_KEY_ID)], BASE_RULES) == (
        [("c", 3, [("access", 0, 22)])],
        9,
    )
    strict_rules = [*BASE_RULES[:2], Rule("hex", "[0-9a-f]{6,}")]
    assert scan(history, strict_rules) == (
        [("a", 1, hex_findings), ("a", 2, [("hex", 0, 6)]), ("b", 1, hex_findings)],
        11,
    )
    assert scan(history, BASE_RULES) == (
        [("a", 1, hex_findings), ("a", 2, []), ("b", 1, hex_findings)],
        11,
    )


def test_small_scan_joins_only_matching_findings_from_large_ledger(
    spark, ledger, monkeypatch
):
    ledger.scan(documents(spark, [(i, f"{i} {HEX}") for i in range(2000)]))
    lookup_row_counts = []

    def join_spy(docs, lookup_df, on, how):
        lookup_row_counts.append(lookup_df.count())
        return joins.join_to_texts(docs, lookup_df, on, how)

    monkeypatch.setattr(secret_scan, "join_to_texts", join_spy)
    scanned = ledger.scan(documents(spark, [(1, f"7 {HEX}"), (2, ACCESS_KEY_ID)]))
    assert sorted(findings(scanned)) == [
        (1, [("hex", 2, 18)]),
        (2, [("access", 0, 22)]),
    ]
    assert max(lookup_row_counts) == 2 and ledger.entries().count() == 2001


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark, ledger):
    cases = {
        f'\ufeff😀 token = "x{HEX}-{HEX}" {ACCESS_KEY_ID}\ufeff.': '\ufeff😀 token = "#" #\ufeff.',
        f"{HEX}{ACCESS_KEY_ID}": "#",
        f"key:\n{PRIVATE_KEY}\n": "key:\n#\n",
        "see db://user:made-up@host/ eyJtYWRlIjoi.dXAifQmadeup.bWFkZS11cA": "see db://user:#@host/ #",
    }
    input_rows, expected_rows = (
        [*make_edge_case_rows(), *enumerate(texts)] for texts in (cases, cases.values())
    )
    redacted = ledger.redact(
        with_clashing_columns(documents(spark, input_rows)), marker="#"
    )
    assert_same_rows(redacted, with_clashing_columns(documents(spark, expected_rows)))


def test_handles_empty_input(spark, ledger):
    assert (
        ledger.scan(documents(spark, [])).collect()
        == ledger.redact(documents(spark, [])).collect()
        == []
    )
