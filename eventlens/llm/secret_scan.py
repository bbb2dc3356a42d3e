"""Detect credentials and classify them by how widely they occur, using only DataFrame operations.

A key copied from a tutorial appears under many owners, while a leaked key appears only under the
owner who created it. Candidates are therefore hashed, and distinct repositories and owners are
counted per hash across the corpus. Plaintext secrets never leave the scan stage.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    instr,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    when,
    zip_with,
)

from eventlens.functions.columns import named_struct
from eventlens.llm.documents import text_or_empty
from eventlens.llm.joins import salted_join
from eventlens.session import materialize


@dataclass(frozen=True)
class Detector:
    """A regex rule that extracts capture ``group`` of ``pattern`` as the secret.

    Matches are leftmost and non-overlapping. A match is dropped if its secret is shorter than
    ``min_length`` characters or does not contain every pattern in ``needs``. Findings from a
    ``speculative`` detector are reported only if they are live. A finding spans the secret, or
    the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()
    speculative: bool = False
    whole_match: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s:/@]++)@",
        1,
        min_length=6,
        speculative=True,
    ),
    Detector(
        "random",
        r"[A-Za-z0-9+_-]{24,}",
        needs=("[0-9]", "[a-z]", "[A-Z]"),
        speculative=True,
    ),
)

# Common documentation placeholders, or a run of one repeated character. Runs are case-insensitive
# only for A-Z, since Java's case-insensitive backreferences fail on characters beyond U+FFFF.
_PLACEHOLDER_PATTERN = r"(?i:example|changeme|placeholder|redacted|dummy|your[_-]|12345678|([a-z])\1{5})|(.)\2{5}"


def scan_secrets(
    documents: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    detectors: Sequence[Detector] = DETECTORS,
    example_owners: int = 3,
    example_repositories: int = 5,
) -> DataFrame:
    """Scan full texts and return ``doc_id`` and ``findings``, sorted by start, then detector.

    Each finding has ``start`` and ``end`` (code points, end exclusive), ``kind``, the number of
    ``repositories`` and ``owners`` that contain its secret, and a ``verdict``: ``example`` for a
    placeholder or a secret that meets both ``example_`` thresholds, ``live`` if it has a single
    owner, and ``shared`` otherwise. ``repository`` and ``owner`` name the columns that identify a
    document's origin.

    Returns one row per input row; null and empty texts have no findings. Null counts as a single
    repository or owner, duplicate rows do not affect either count, and other columns are ignored.
    """
    scanned = materialize(_scan_documents(documents, repository, owner, detectors))
    candidates = materialize(_compute_match_offsets(scanned))
    with_ownership = salted_join(
        candidates, compute_secret_ownership(candidates), ["secret_hash"], "row"
    )
    is_widespread = (col("owners") >= example_owners) & (
        col("repositories") >= example_repositories
    )
    verdict = (
        when(col("is_placeholder") | is_widespread, "example")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    finding = struct(
        "start", "detector", "end", "kind", "repositories", "owners", "verdict"
    )
    findings = (
        with_ownership.withColumn("verdict", verdict)
        .filter(~col("speculative") | (col("verdict") == "live"))
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("findings"))
    )
    with_findings = scanned.select("row", "doc_id").join(findings, "row", "left")
    return with_findings.select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def compute_secret_ownership(candidates: DataFrame) -> DataFrame:
    """Count the distinct ``repositories`` and ``owners`` for each ``secret_hash``."""
    locations = candidates.select("secret_hash", "owner", "repository").distinct()
    per_owner = locations.groupBy("secret_hash", "owner").count()
    return per_owner.groupBy("secret_hash").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _scan_documents(
    documents: DataFrame, repository: str, owner: str, detectors: Sequence[Detector]
) -> DataFrame:
    """Return one narrow row per document, with an array of the matches from all detectors."""
    matched = documents.select(
        "doc_id",
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        "text",
        *(
            regexp_extract_all(text_or_empty(), lit(detector.pattern), 0).alias(
                f"found_{index}"
            )
            for index, detector in enumerate(detectors)
        ),
    )
    match_arrays = [
        _extract_matches(index, detector) for index, detector in enumerate(detectors)
    ]
    return matched.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        "repository",
        "owner",
        concat(*match_arrays).alias("matches"),
    )


def _extract_matches(index: int, detector: Detector) -> Column:
    """Return a detector's matches; ``advance`` is the distance between consecutive match ends."""

    def build_match_struct(match: Column, gap: Column) -> Column:
        secret = regexp_extract(match, detector.pattern, detector.group)
        is_valid = length(secret) >= detector.min_length
        for required_pattern in detector.needs:
            is_valid &= secret.rlike(required_pattern)
        span = match if detector.whole_match else secret
        return named_struct(
            detector=lit(index),
            kind=lit(detector.kind),
            speculative=lit(detector.speculative),
            advance=length(gap) + length(match),
            tail=instr(reverse(match), reverse(span)) - 1,
            length=length(span),
            secret_hash=when(is_valid, unhex(sha2(secret, 256))),
            is_placeholder=secret.rlike(_PLACEHOLDER_PATTERN),
        )

    matches = col(f"found_{index}")
    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    return when(
        size(matches) > 0, zip_with(matches, gaps, build_match_struct)
    ).otherwise(array())


def _compute_match_offsets(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with offsets from a running sum per document and detector."""
    matches = scanned.select(
        "row", "repository", "owner", posexplode("matches").alias("position", "match")
    ).select("row", "repository", "owner", "position", "match.*")
    running_window = Window.partitionBy("row", "detector").orderBy("position")
    return (
        matches.withColumn("end", F.sum("advance").over(running_window) - col("tail"))
        .withColumn("start", col("end") - col("length"))
        .filter(col("secret_hash").isNotNull())
        .drop("position", "advance", "tail", "length")
    )
