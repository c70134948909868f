"""Credential scanning with regex rules and proximity checks for weak matches.

A hostname, username or random-looking string is weak evidence on its own. It is reported only when
a complementary match occurs nearby in the same scope: a paragraph or a config file section.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import value_at
from tallymill.llm.documents import document_id, text_or_empty
from tallymill.storage import stored


class CredentialRole(StrEnum):
    """The role of a match in a credential. Secrets complement identifiers and endpoints."""

    IDENTIFIER = "identifier"
    SECRET = "secret"
    ENDPOINT = "endpoint"


@dataclass(frozen=True)
class DetectionRule:
    """A rule that detects the leftmost, non-overlapping matches of a Java regular expression.

    Matches that do not contain the ``check`` pattern are dropped, and their text is not rescanned.
    """

    kind: str
    role: CredentialRole
    pattern: str
    check: str = ""
    weak: bool = False


# Common credential patterns. Spans with the same start offset are listed in this order.
DETECTION_RULES = (
    DetectionRule(
        "assign",
        CredentialRole.SECRET,
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[a-z0-9+/_.=-]+""",
        check=r"""^[^:=]*[:=] *["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    DetectionRule("access", CredentialRole.IDENTIFIER, r"AKIA[A-Z0-9]{16,}"),
    DetectionRule("hex", CredentialRole.SECRET, r"[0-9a-f]{24,}"),
    DetectionRule(
        "account",
        CredentialRole.IDENTIFIER,
        r"""(?i)(user(_?name)?|login|client_?id|key_?id)["']? *[:=] *["']?[a-z0-9_.@-]{3,}""",
        weak=True,
    ),
    DetectionRule(
        "passphrase",
        CredentialRole.SECRET,
        r"""(?i)(pwd|pass|access_?key)["']? *[:=] *["']?[^\s"';,]{4,}|://[^\s/:@]+:[^\s/@]+@""",
        weak=True,
    ),
    DetectionRule(
        "random",
        CredentialRole.SECRET,
        r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{32,}={0,2}",
        check=r"^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{32,88}$",
        weak=True,
    ),
    DetectionRule(
        "endpoint",
        CredentialRole.ENDPOINT,
        r"""(?i)(https?|s?ftp|ssh|s3|postgres(ql)?|mysql|mongodb|redis|amqps?)://[^\s/"'<>]+"""
        r"""|(host|server)["']? *[:=] *["']?[a-z0-9-]+\.[a-z0-9.:-]+""",
        weak=True,
    ),
)

# Scope delimiters: a blank line, a bracketed section header, or a line of dashes.
SCOPE_BREAK_PATTERN = r"\n[ \t\r]*+(\[[^\]\n]+\]|-{3,})?[ \t\r]*(?=\n)"
_SCOPE_BREAK_INDEX = 0


def find_secrets(
    docs: DataFrame,
    rules: Sequence[DetectionRule] = DETECTION_RULES,
    max_distance: int = 200,
) -> DataFrame:
    """Return ``doc_id`` and its ``spans`` in text order for each input row, including duplicates.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``weak`` flag.
    A weak span is reported only if it starts within ``max_distance`` code points of a complementary
    match in the same scope. Texts are read once; only positions are materialized and shuffled.
    """
    if max_distance < 1:
        raise ValueError("reach must be positive")
    scanned = stored(_scan_documents(docs, rules), "secret-scan")
    candidates = _locate_matches(scanned, rules)
    findings = candidates.filter("NOT weak").unionByName(
        _find_corroborated_candidates(candidates, max_distance)
    )
    sorted_spans = F.sort_array(
        F.collect_list(F.struct("start", "number", "end", "kind", "weak"))
    )
    spans_by_row = findings.groupBy("row").agg(sorted_spans.alias("spans"))
    matched_docs = scanned.filter(F.size("matches") > 0).join(
        spans_by_row, "row", "left"
    )
    all_docs = matched_docs.unionByName(
        scanned.filter(F.size("matches") == 0), allowMissingColumns=True
    )
    spans = F.transform("spans", lambda span: span.dropFields("number"))
    return all_docs.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def _extract_matches(rule_index: int, pattern: str, check_pattern: str = "") -> Column:
    """Extract each match's length and preceding gap, since Spark does not expose match offsets."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(rule_index).alias("number"),
            F.length(gap).alias("gap"),
            F.length(match).alias("length"),
            match.rlike(check_pattern).alias("passed"),
        )

    matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    match_structs = F.zip_with(matches, F.split("text", pattern), build_match_struct)
    return F.when(F.col("text").rlike(pattern), match_structs).otherwise(F.array())


def _scan_documents(docs: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    rule_matches = [
        _extract_matches(index, rule.pattern, rule.check)
        for index, rule in enumerate(rules, 1)
    ]
    with_breaks = F.concat(
        "matches", _extract_matches(_SCOPE_BREAK_INDEX, SCOPE_BREAK_PATTERN)
    )
    return (
        docs.select(document_id(), text_or_empty().alias("text"))
        .withColumn("matches", F.concat(*rule_matches))
        .select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.when(F.size("matches") > 0, with_breaks)
            .otherwise(F.array())
            .alias("matches"),
        )
    )


def _locate_matches(scanned: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return one row per validated match, with its offsets and scope."""
    rule_window = Window.partitionBy("row", "number").orderBy("pos")
    document_window = Window.partitionBy("row").orderBy("start")
    is_break = F.col("number") == _SCOPE_BREAK_INDEX
    return (
        scanned.select("row", F.posexplode("matches"))
        .select("row", "pos", "col.*")
        .repartition("row")
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(rule_window))
        .filter("passed")
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("scope", F.count_if(is_break).over(document_window))
        .filter(~is_break)
        .select(
            "row",
            "scope",
            "number",
            "start",
            "end",
            value_at("number", [rule.kind for rule in rules]).alias("kind"),
            value_at("number", [rule.weak for rule in rules]).alias("weak"),
            value_at(
                "number", [rule.role is CredentialRole.SECRET for rule in rules]
            ).alias("is_secret"),
        )
    )


def _find_corroborated_candidates(
    candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return weak candidates that start within ``max_distance`` of a complementary match.

    The range join uses bins of width ``max_distance``, so only nearby matches are compared.
    """
    low = F.col("start") - max_distance
    high = F.col("end") + max_distance
    binned_ranges = candidates.select(
        "row",
        "scope",
        (~F.col("is_secret")).alias("is_secret"),
        low.alias("low"),
        high.alias("high"),
        F.explode(
            F.sequence(F.floor(low / max_distance), F.floor(high / max_distance))
        ).alias("bin"),
    ).alias("near")
    weak_matches = (
        candidates.filter("weak")
        .withColumn("bin", F.floor(F.col("start") / max_distance))
        .alias("own")
    )
    join_keys = ["row", "scope", "is_secret", "bin"]
    key_conditions = [F.col(f"own.{key}") == F.col(f"near.{key}") for key in join_keys]
    in_range = F.col("own.start").between(F.col("near.low"), F.col("near.high"))
    return weak_matches.join(
        binned_ranges, [*key_conditions, in_range], "left_semi"
    ).drop("bin")
