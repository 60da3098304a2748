"""Detect credentials in text and classify them by their repository and owner counts.

A key from a tutorial appears under many owners, whereas a real key is usually limited to one owner,
possibly across many repositories. Candidates are therefore hashed, distinct repositories and owners
are counted per hash across the corpus, and each finding is assigned a verdict:

=========== =====================================================================================
``example`` found under at least ``example_owners`` owners
``weak``    a placeholder, or too predictable to have been randomly generated
``shared``  plausible and found under multiple owners, e.g. after a fork or a leak
``live``    plausible and found under a single owner
=========== =====================================================================================

Plaintext secrets never leave the task that finds them; only their SHA-256 hashes are stored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    log2,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from voltledger.llm.corpus import document_key, sanitized_text
from voltledger.llm.spans import find_matches
from voltledger.operators.lookup import join_lookup
from voltledger.scratch import write_out

_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?"""
)
_MIN_LENGTH = 6

# Kinds that are reported regardless of verdict. An assignment's span starts at its keyword.
ALWAYS_REPORTED_PATTERNS = {
    "assign": _ASSIGNMENT_PATTERN + r"[A-Za-z0-9+/_.=-]+",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
# Kinds that are reported only if the match is plausible and not widely copied.
VALIDATED_PATTERNS = {
    "prefixed": r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    "url_login": r"://[^\s:/@]++:[^\s/@]++@",
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}",
    "random": r"[A-Za-z0-9+/_-]{32,}",
}

_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|password|x{5}"
)
_MIN_ENTROPY_BITS = 2.5
_COUNT_COLUMNS = ("n_repositories", "n_owners")


def scan_secrets(
    docs: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    example_owners: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings`` array, sorted by start and then by kind.

    A finding has ``kind``, ``start``, ``end``, ``secret_hash``, ``n_repositories``, ``n_owners``
    and ``verdict``. ``repository`` and ``owner`` are column names in ``docs``. Repositories are
    scoped to their owner; all null owners count as one, as do an owner's null repositories. Null and
    empty texts have no findings, and long texts are not truncated. Rows with duplicate or null ids
    each get their own findings, and duplicate rows do not affect the counts. Extra columns are
    ignored.
    """
    scanned = write_out(_find_candidates(docs, repository, owner))
    candidates = scanned.dropna(subset="secret_hash")
    # Omit single-repository hashes to keep the lookup table small; their counts default to 1.
    hash_counts = _count_repositories_and_owners(candidates).filter(
        col("n_repositories") > 1
    )
    verdict = (
        when(col("n_owners") >= example_owners, "example")
        .when(~col("looks_real"), "weak")
        .when(col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    finding = struct(
        "kind", "start", "end", "secret_hash", *_COUNT_COLUMNS, "verdict"
    ).alias("finding")
    findings = (
        join_lookup(candidates, hash_counts, ["secret_hash"], "left")
        .fillna(1, _COUNT_COLUMNS)
        .withColumn("verdict", verdict)
        .filter(
            col("kind").isin(*ALWAYS_REPORTED_PATTERNS)
            | col("verdict").isin("live", "shared")
        )
        .groupBy("key")
        .agg(
            sort_array(collect_set(struct("place", finding)))["finding"].alias(
                "findings"
            )
        )
    )
    doc_findings = (
        scanned.filter(zeroifnull("place") == 0)
        .select("key")
        .join(findings, "key", "left")
    )
    return doc_findings.select(
        "key.doc_id", coalesce("findings", array()).alias("findings")
    )


def _find_candidates(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Return one row per match, with its index in ``place``, and at least one row per document."""
    matches = find_matches(
        sanitized_text(), ALWAYS_REPORTED_PATTERNS | VALIDATED_PATTERNS
    )
    ownership_cols = col(repository).alias("repository"), col(owner).alias("owner")
    assigned_value = regexp_replace("match.value", rf"\A{_ASSIGNMENT_PATTERN}", "")
    secret = col("secret")
    kind = col("match.kind")
    return (
        docs.select(document_key(), *ownership_cols, "text")
        .select(
            "key",
            "repository",
            "owner",
            posexplode_outer(matches).alias("place", "match"),
        )
        .withColumn(
            "secret",
            when(kind == "assign", assigned_value).otherwise(col("match.value")),
        )
        .select(
            *("key", "repository", "owner", "place", kind, "match.start", "match.end"),
            when(length(secret) >= _MIN_LENGTH, sha2(secret, 256)).alias("secret_hash"),
            _is_plausible_secret(secret, kind).alias("looks_real"),
        )
    )


def _count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per hash, in stages to avoid skew on common hashes."""
    repositories = candidates.select("secret_hash", "owner", "repository").distinct()
    counts_by_owner = repositories.groupBy("secret_hash", "owner").agg(
        count("*").alias("n")
    )
    return counts_by_owner.groupBy("secret_hash").agg(
        F.sum("n").alias("n_repositories"), count("*").alias("n_owners")
    )


def _is_plausible_secret(secret: Column, kind: Column) -> Column:
    """Check whether a value looks generated; stricter for the unprefixed ``random`` kind."""
    has_digit_or_mixed_case = secret.rlike("[0-9]") | (
        secret.rlike("[a-z]") & secret.rlike("[A-Z]")
    )
    n_transitions = regexp_count(secret, lit("[a-z](?=[A-Z0-9])|[0-9](?=[A-Za-z])"))
    looks_random = (
        secret.rlike("[A-Z]")
        & secret.rlike("[0-9]")
        & (6 * n_transitions >= length(secret))
    )
    is_plausible = (
        has_digit_or_mixed_case
        & ((kind != "random") | looks_random)
        & ~secret.rlike(_PLACEHOLDER_PATTERN)
    )
    return is_plausible & (_entropy(secret) >= _MIN_ENTROPY_BITS)


def _entropy(value: Column) -> Column:
    """Compute the Shannon entropy of a string, in bits per character."""
    probabilities = transform(
        array_distinct(split(value, "")),
        lambda character: 1 - length(replace(value, character)) / length(value),
    )
    return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))
