"""Detect credentials and classify them as live or example by their distinct owner count, using only Spark SQL.

A key from a tutorial appears in the repositories of many owners, while a leaked key belongs to one. Candidates are
therefore counted across the whole corpus, keyed by a hash of their value.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import printable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm import spans
from playmart.operators.skew import skew_join
from playmart.storage import materialize

ASSIGN, ACCESS, HEX, OWNED = KINDS = ("assign", "access", "hex", "owned")
EXAMPLE = "example"
LIVE = "live"
UNCERTAIN = "uncertain"


@dataclass(frozen=True)
class _Detector:
    """A regex, the capture group of the secret value, and a cheap substring prefilter with no false negatives."""

    kind: str
    pattern: str
    clues: tuple[str, ...] = ("",)
    value_group: int = 0
    min_length: int = 0


_DETECTORS = (
    _Detector(
        ASSIGN,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        value_group=2,
        min_length=8,
    ),
    _Detector(ACCESS, r"AKIA[A-Z0-9]{12,}", clues=("AKIA",)),
    _Detector(HEX, r"[0-9a-f]{32,}"),
    # A long token containing a digit has no distinctive format, so it is reported only when classified as live.
    _Detector(OWNED, r"(?<![\w+-])(?=[A-Za-z_+-]*+[0-9])[\w+-]{20,}"),
)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|placeholder|changeme|redacted|your|xxxx|12345678|00000000"
_ALPHANUMERIC_TRANSITIONS_PATTERN = (
    r"^(?>.*?(?:[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z]))){3}"
)
_MIN_DISTINCT_CHARS = 7


def with_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> DataFrame:
    """Add a ``secrets`` column with the findings in each full text, sorted by start and then by ``KINDS`` order.

    Each finding has a kind, a start and an exclusive end in code points, the counts of distinct owners and
    repositories containing its value, and a verdict. The verdict is ``example`` if the counts reach both
    ``min_example_owners`` and ``min_example_repositories``, ``live`` if the value has one owner and looks random,
    and ``uncertain`` otherwise.

    Assignments to credential-like names, access key ids and long hex strings are reported regardless of verdict. An
    ``owned`` finding is added for every live value, including long tokens that match no known format.

    Null and empty texts have no findings. Null owners count as a single owner, and null repositories as a single
    repository per owner. Duplicate rows get the same findings and do not affect the counts.
    """
    text = F.coalesce("text", F.lit(""))
    has_match = reduce(or_, (_has_match(text, detector) for detector in _DETECTORS))
    matched_docs = materialize(
        docs.filter(has_match).select(
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64(owner_column).alias("owner"),
            F.xxhash64(owner_column, F.lit("/"), repository_column).alias("repository"),
            F.struct("*").alias("doc"),
        )
    )
    candidates = materialize(_extract_candidates(matched_docs))
    with_counts = skew_join(
        candidates, _compute_ownership_counts(candidates), "value_hash"
    )
    is_example = (F.col("n_owners") >= min_example_owners) & (
        F.col("n_repositories") >= min_example_repositories
    )
    is_live = (F.col("n_owners") == 1) & F.col("looks_random")
    verdict = F.when(is_example, EXAMPLE).when(is_live, LIVE).otherwise(UNCERTAIN)
    findings = _aggregate_findings(with_counts.withColumn("verdict", verdict))
    empty_secrets = F.array().cast(findings.schema["secrets"].dataType)
    joined = matched_docs.join(findings, "row", "left")
    annotated = joined.select(
        F.col("doc")
        .withField("secrets", F.coalesce("secrets", empty_secrets))
        .alias("doc")
    )
    # Nearly all texts have no match. Scanning them twice avoids shuffling or materializing them.
    return (
        docs.filter(~has_match)
        .withColumn("secrets", empty_secrets)
        .union(annotated.select("doc.*"))
    )


def redact_secrets(
    docs: DataFrame,
    owner_column: str = "source",
    repository_column: str = "doc_id",
    marker: str = "<SECRET>",
    keep_examples: bool = False,
    length_column: str | None = None,
) -> DataFrame:
    """Return all rows, replacing each merged span of findings from ``with_secrets`` with ``marker``.

    In redacted rows, ``length_column`` is set to the new text length and invalid UTF-8 becomes U+FFFD. All other
    rows, including those with null text, are unchanged.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        F.col(owner_column).alias("owner"),
        F.col(repository_column).alias("repository"),
        "text",
    )
    scanned = with_secrets(
        packed.withColumn("row", F.col("row").withField("text", F.lit(""))),
        "owner",
        "repository",
    )
    to_redact = F.filter(
        "secrets",
        lambda secret: (secret["verdict"] != EXAMPLE) | F.lit(not keep_examples),
    )
    text = F.when(
        F.size(to_redact) > 0, spans.replace_spans(F.col("text"), to_redact, marker)
    ).otherwise(F.col("text"))
    redacted = scanned.select(
        "row", text.alias("text"), (F.size(to_redact) > 0).alias("changed")
    )
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if length_column in columns:
        columns[length_column] = F.when(F.col("changed"), F.length("text")).otherwise(
            columns[length_column]
        )
    return redacted.select(*(column.alias(name) for name, column in columns.items()))


def _has_match(text: Column, detector: _Detector) -> Column:
    return reduce(or_, map(text.contains, detector.clues)) & text.rlike(
        detector.pattern
    )


def _extract_candidates(matched_docs: DataFrame) -> DataFrame:
    """Return one row per match. Spark doesn't expose match offsets, so use a running sum of gap and match lengths."""
    text = F.col("doc")["text"]
    matches = F.concat(*(_extract_matches(text, detector) for detector in _DETECTORS))
    exploded = matched_docs.select("row", "owner", "repository", F.inline(matches))
    window = Window.partitionBy("row", "rank").orderBy("place")
    with_offsets = exploded.withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(window).cast("int")
    )
    return with_offsets.filter("long_enough").drop("place", "gap", "long_enough")


def _extract_matches(text: Column, detector: _Detector) -> Column:
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.value_group).alias("value"),
    )

    def build_candidate(match: Column, index: Column) -> Column:
        value = match["value"]
        return F.struct(
            F.lit(KINDS.index(detector.kind)).alias("rank"),
            index.alias("place"),
            F.length(match["gap"]).alias("gap"),
            F.length(match["whole"]).alias("length"),
            F.length(value).alias("value_length"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
            F.unhex(F.sha2(value, 256)).alias("value_hash"),
            _looks_random(value).alias("looks_random"),
        )

    return F.transform(
        F.filter(parts, lambda match: match["whole"].isNotNull()), build_candidate
    )


def _looks_random(value: Column) -> Column:
    """Check for letter/digit transitions or an AKIA prefix, enough distinct characters, and no placeholder text.

    Requiring several transitions excludes names that just contain a number. A value can be many megabytes long, so
    it is never split into an array of characters.
    """
    unused_chars = F.call_function("translate", F.lit(printable), value, F.lit(""))
    has_enough_distinct = len(printable) - F.length(unused_chars) >= _MIN_DISTINCT_CHARS
    return (
        (value.rlike(_ALPHANUMERIC_TRANSITIONS_PATTERN) | value.startswith("AKIA"))
        & has_enough_distinct
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _compute_ownership_counts(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value.

    Aggregating in stages avoids skew: a value in millions of repositories reaches one task as a few partial sums.
    """
    by_owner = (
        candidates.select("value_hash", "owner", "repository")
        .distinct()
        .groupBy("value_hash", "owner")
        .count()
    )
    return by_owner.groupBy("value_hash").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _aggregate_findings(classified: DataFrame) -> DataFrame:
    owned_rank = KINDS.index(OWNED)

    def build_finding(rank: Column, length_column: str) -> Column:
        start = (F.col("end") - F.col(length_column)).alias("start")
        fields = F.struct(
            F.lit(list(KINDS))[rank].alias("kind"),
            start,
            "end",
            "verdict",
            "n_owners",
            "n_repositories",
        )
        return F.struct(start, rank.alias("rank"), fields.alias("facts"))

    pattern_finding = F.when(
        F.col("rank") != owned_rank, build_finding(F.col("rank"), "length")
    )
    ownership_finding = F.when(
        F.col("verdict") == LIVE, build_finding(F.lit(owned_rank), "value_length")
    )
    findings = classified.select(
        "row", F.explode(F.array(pattern_finding, ownership_finding)).alias("finding")
    )
    return findings.groupBy("row").agg(
        F.sort_array(F.collect_set("finding"))["facts"].alias("secrets")
    )
