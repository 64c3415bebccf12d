import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithlens.llm import queries
from kithlens.llm.secret_scan import (
    REDACTION_MARKER,
    RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from kithlens.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    trigram_postings,
    trigram_query,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    plan_uses_python,
    read_column_by_doc_id,
    with_conflicting_columns,
)
from tests.support import to_multiset

# All credentials in this file are fake test values.
FAKE_HEX = "0123456789abcdef"
FAKE_SECRETS_BY_KIND = {
    "assign": "Api_Key' : 'not-a-real-value",
    "access": "AKIA" + "Z" * 14,
    "hex": FAKE_HEX,
    "private_key": "-----BEGIN TEST KEY-----\nnot+a+key\n-----END TEST KEY-----",
    "github_token": "ghp_" + "x" * 36,
    "slack_token": "xoxb-" + "x" * 10,
    "web_token": "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx",
    "url_password": "://nobody:nothing@",
}
NEAR_MISSES = (
    'token PASSWD \u017fecret to\u212aen = : " AKIA 😀 é \ufeff 9 abc Z'.split()
)
FRAGMENTS = [*FAKE_SECRETS_BY_KIND.values(), *NEAR_MISSES, " ", "\n"]

BASE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_spans(text, rules):
    return sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )


def reference_redaction(text):
    parts, cursor = [], 0
    for start, _, end, _ in reference_spans(text, RULES):
        if start >= cursor:
            parts += [text[cursor:start], REDACTION_MARKER]
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def matches_query(query, text):
    combine = all if query.needs_all else any
    return combine(
        term in text.lower() if isinstance(term, str) else matches_query(term, text)
        for term in query.terms
    )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(400)
    ]
    length_boundary_texts = [
        FAKE_HEX[:15],
        "AKIA" + "Z" * 13,
        "token=" + "z" * 11,
        "token=" + "z" * 12,
        "token=secret: " + "z" * 12,
    ]
    window_boundary_texts = [
        "é" * 2046 + " " * shift + FAKE_SECRETS_BY_KIND["access"] for shift in range(5)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *length_boundary_texts,
        *window_boundary_texts,
        f"😀 {FAKE_HEX} " * 30_000,
        *[FAKE_SECRETS_BY_KIND["assign"]] * 3,
    ]
    return with_conflicting_columns(
        make_documents(spark, texts, ids=[*range(len(texts) - 3), None, 3, 3])
    )


def test_spans_match_reference_regex_search(documents):
    result = scan_secrets(documents)
    rows = result.collect()
    assert to_multiset(row.document for row in rows) == to_multiset(documents)
    for row in rows:
        assert list(map(tuple, row.spans)) == reference_spans(
            row.document.text, [*BASE_RULES, *RULES[3:]]
        )
    assert {span.kind for row in rows for span in row.spans} == set(
        FAKE_SECRETS_BY_KIND
    )
    assert not plan_uses_python(result)


def test_redaction_replaces_only_detected_spans(documents):
    expected = []
    for row in documents.collect():
        text = reference_redaction(row.text)
        expected.append(
            (row.asDict() | {"text": text, "n_chars": len(text or "")}).values()
        )
    result = redact_secrets(documents)
    assert result.dtypes == documents.dtypes
    assert to_multiset(result) == to_multiset(expected)


def test_full_trigram_index_supports_custom_rules(spark):
    documents = make_documents(
        spark, ["a Badge-123", "badge", "bad edge -", "ab", None]
    )
    postings = trigram_postings(documents)
    assert {bytes(row.trigram) for row in postings.filter("doc_id = 1").collect()} == {
        b"bad",
        b"adg",
        b"dge",
    }
    rule = SecretRule("badge", r"(?i)badge-\d+")
    assert [
        row.doc_id
        for row in find_candidates(
            postings, {"badge": trigram_query(rule.pattern)}
        ).collect()
    ] == [0]
    matched_rows = (
        scan_secrets(documents, [rule], postings).filter("size(spans) > 0").collect()
    )
    assert [
        (row.document.doc_id, row.spans[0].start, row.spans[0].end)
        for row in matched_rows
    ] == [(0, 2, 11)]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|de", "(abc)?", "a.c", r"\p{L}abc", "[a-z&&[^b]]abc"],
)
def test_rules_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


ATOMS = st.sampled_from(
    ["a", "B", "abc", "ca", "[ab]", "[^a]", "[a-z]", ".", r"\d", "é"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda subpatterns: st.one_of(
        st.lists(subpatterns, min_size=2, max_size=4).map("".join),
        st.lists(subpatterns, min_size=2, max_size=3).map(
            lambda alternatives: f"({'|'.join(alternatives)})"
        ),
        st.tuples(
            subpatterns, st.sampled_from(["?", "*", "+", "{2}", "{4}", "{2,3}"])
        ).map(lambda p: f"(?:{p[0]}){p[1]}"),
    ),
    max_leaves=8,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.data(), PATTERNS)
def test_trigram_query_has_no_false_negatives(data, pattern):
    match = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcBé1 "))
    assert matches_query(trigram_query(pattern), match)


def test_redaction_handles_empty_input(spark):
    assert redact_secrets(make_documents(spark, [])).collect() == []


def test_secret_findings_query_matches_reference(spark, medium_dir):
    expected = []
    for doc_id, text in read_column_by_doc_id(medium_dir, "documents", "text").items():
        spans = reference_spans(text, BASE_RULES)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert to_multiset(queries.secret_findings(spark, medium_dir)) == to_multiset(
        expected
    )
