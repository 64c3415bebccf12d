"""Finding and redacting credentials, with a trigram index that picks the texts each rule must verify.

A rule's expression runs only on the candidates of its trigram query, or on every text if it has no
mandatory trigram. Only built-in functions are used.

Texts are scanned whole; a null or empty one has no secrets. Rows are verified one by one, so null
ids and repeated rows get their own findings. Spans with the same start go in the order of their
rules. An empty table gives an empty result, and other columns may have any name.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithlens.llm.arrays import let, prefix_scan
from kithlens.llm.trigrams import (
    MATCH_ALL,
    find_candidates,
    trigram_postings,
    trigram_query,
)
from kithlens.operators.joins import broadcast_if_small
from kithlens.storage.scratch import materialize


class SecretRule(NamedTuple):
    """The leftmost non-overlapping matches of `pattern`, less those whose `group` is shorter than `min_length`.

    A finding spans the whole match. The pattern is in Java's syntax and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# The published formats of some widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}KEY-----)?",
    ),
    SecretRule("github_token", r"(?<!\w)gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"(?<!\w)xox[abp]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{1,128}@"),
)

RULES = BASE_RULES + FORMAT_RULES
REDACTION_MARKER = "[REDACTED]"

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"


def scan_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
) -> DataFrame:
    """(document, spans) for every row: the row, and its findings as (start, rule, end, kind) in that order.

    Offsets count code points from 0, `end` is exclusive, and `rule` is the place in `rules`.
    `postings` is a stored `trigram_postings` of these documents; without it, one is built for the rules.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("there must be a rule, and each needs a kind of its own")
    queries = {
        rule.kind: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    rows = documents.select(F.struct("*").alias("document"))
    if queries:
        if postings is None:
            postings = trigram_postings(
                documents, set().union(*[query.trigrams for query in queries.values()])
            )
        candidates = broadcast_if_small(materialize(find_candidates(postings, queries)))
        rows = rows.join(
            candidates, F.col("document.doc_id").eqNullSafe(F.col("doc_id")), "left"
        )

    def verified(number: int, rule: SecretRule) -> Column:
        is_candidate = (
            F.array_contains("names", rule.kind)
            if rule.kind in queries
            else F.lit(True)
        )
        return F.coalesce(
            F.when(is_candidate, _find_spans(F.col("document.text"), number, rule)),
            F.array().cast(_SPANS_TYPE),
        )

    spans = F.sort_array(
        F.concat(*[verified(number, rule) for number, rule in enumerate(rules)])
    )
    # A generator keeps the optimizer from copying the scan into each filter or expression that reads its result.
    return rows.select("document", F.explode(F.array(spans)).alias("spans"))


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """All rows, with every finding in `text` replaced by `marker`; findings that overlap share one.

    The `n_chars` of a changed text, if there is such a column, is its new length. Other rows are unchanged.
    """
    scanned = scan_secrets(documents, rules)
    clean = F.when(
        F.size("spans") > 0,
        _redact_spans(F.col("document.text"), F.col("spans"), marker),
    )
    document = F.col("document").withField("text", F.coalesce("clean", "document.text"))
    if "n_chars" in documents.columns:
        length = F.length("clean").cast(documents.schema["n_chars"].dataType)
        document = document.withField("n_chars", F.coalesce(length, "document.n_chars"))
    return (
        scanned.select("document", clean.alias("clean"))
        .select(document.alias("document"))
        .select("document.*")
    )


def _find_spans(text: Column, number: int, rule: SecretRule) -> Column:
    """A rule's findings in a text, or null if nothing matches. Adding up gaps and matches gives their offsets."""

    def locate(matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(matches))
        steps = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            prefix_scan(steps, lambda total, step: total + step), 2, F.size(matches)
        )
        values = (
            F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
            if rule.group
            else matches
        )
        spans = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(
                end - F.length(match), F.lit(number), end, F.lit(rule.kind)
            ),
        )
        long_enough = F.zip_with(
            spans,
            values,
            lambda span, value: F.when(F.length(value) >= rule.min_length, span),
        )
        return F.when(
            F.size(matches) > 0, F.array_compact(long_enough).cast(_SPANS_TYPE)
        )

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), locate)


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    """The text around the sorted `spans`. In UTF-32 a slice is found without walking the text from its start."""

    def rewrite(bound: Column) -> Column:
        wide, covered = bound["wide"], bound["covered"]

        def between(start: Column, end: Column) -> Column:
            # The decoder takes a leading byte order mark for its own, so it is given one.
            content = F.concat(
                F.lit(b"\x00\x00\xfe\xff"),
                F.substring(wide, 4 * start + 1, 4 * (end - start)),
            )
            return F.decode(content, "UTF-32")

        def lead_up(span: Column, place: Column) -> Column:
            reached = covered[place]
            return F.when(
                span["start"] >= reached,
                F.concat(between(reached, span["start"]), F.lit(marker)),
            )

        rest = between(F.element_at(covered, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, lead_up), ""), rest)

    covered = prefix_scan(spans["end"], F.greatest)
    return let(
        F.struct(F.encode(text, "UTF-32").alias("wide"), covered.alias("covered")),
        rewrite,
    )
