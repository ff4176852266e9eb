"""Secret scanning that asks the whole corpus who else holds a candidate.

A key from a manual turns up under many unrelated owners, whereas a leaked one stays with its owner.
So candidates are hashed and counted by distinct repositories and owners. Only built-in functions
are used, and no secret is stored or shuffled, only its hash.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.frames import with_group_aggregates
from careatlas.llm.spans import Pattern, find_matches, redact
from careatlas.llm.word_lists import PLACEHOLDER_FRAGMENTS
from careatlas.sources.scratch import materialize

MIN_ASSIGNED_LENGTH = 6
MIN_DISTINCT_CHARACTERS = 8

_ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)

# Forms that are reported wherever they occur.
CERTAIN_PATTERNS = (
    Pattern("assign", _ASSIGNMENT + r"[A-Za-z0-9+/_.=-]++", hint="[:=]"),
    Pattern("access", r"AKIA[A-Z0-9]{16,}+"),
    Pattern("hex", r"[0-9a-f]{24,}+"),
)
# Forms that are reported only where they look live and stay with few owners: tokens with a
# vendor's prefix, JSON web tokens, bearer tokens, passwords in URLs and the bodies of private keys.
POSSIBLE_PATTERNS = (
    Pattern(
        "vendor",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[\w-]{16,}+",
        hint="[0-9]",
    ),
    Pattern("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+", hint="[0-9]"),
    Pattern("bearer", r"(?<=[Bb]earer )[\w.~+/-]{16,}+=*+", hint="[0-9]"),
    Pattern("url_password", r"://[^\s:/@]*+:[^\s/@]{6,}+(?=@)", hint="[0-9]"),
    Pattern(
        "private_key", r"(?<=PRIVATE KEY-----)[A-Za-z0-9+/=\s]{40,}+", hint="[0-9]"
    ),
)
CERTAIN_KINDS = tuple(pattern.kind for pattern in CERTAIN_PATTERNS)

# What comes before the secret itself within a match.
_SECRET_PREFIX_PATTERN = rf"^(?:{_ASSIGNMENT}|://[^:]*+:)"


@dataclass(frozen=True)
class OwnershipConfig:
    """The columns that say whose a document is, and from when on a value is a copied example."""

    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5


def find_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """One row per secret in each whole text, with its span, its spread and a ``verdict``.

    The verdict is ``example`` for a value that enough ``owners`` and ``repositories`` hold, else
    ``live`` if it looks random, else ``weak``. Spans of the ``certain`` kinds are reported whatever
    their verdict, the others only if live. ``secret_start`` is where the value begins within the
    span, and ``fingerprint`` its SHA-256.

    A null or empty text has no secrets. All null owners count as one owner, and all null
    repositories of an owner as one. A repeated row repeats its secrets but adds nothing to counts.
    """
    holder = (
        F.col(ownership.owner).alias("owner"),
        F.col(ownership.repository).alias("place"),
    )
    secret = F.col("secret")
    candidates = materialize(
        find_matches(docs, CERTAIN_PATTERNS + POSSIBLE_PATTERNS, *holder)
        .withColumn("secret", F.regexp_replace("value", _SECRET_PREFIX_PATTERN, ""))
        .where(F.length(secret) >= MIN_ASSIGNED_LENGTH)
        .select(
            *("row", "owner", "place", "kind", "rank", "start", "end"),
            (F.col("end") - F.length(secret)).alias("secret_start"),
            F.col("kind").isin(*CERTAIN_KINDS).alias("certain"),
            F.sha2(secret, 256).alias("fingerprint"),
            _is_plausible_secret(secret).alias("looks_live"),
        )
    )
    counted = with_group_aggregates(
        candidates,
        "fingerprint",
        spread_by="row",
        owners=F.count_distinct(F.struct("owner")),
        repositories=F.count_distinct(F.struct("owner", "place")),
    )
    copied = (F.col("owners") >= ownership.example_owners) & (
        F.col("repositories") >= ownership.example_repositories
    )
    verdict = (
        F.when(copied, "example").when(F.col("looks_live"), "live").otherwise("weak")
    )
    return (
        counted.select("row.doc_id", "*", verdict.alias("verdict"))
        .where("certain OR verdict = 'live'")
        .drop("owner", "place", "looks_live")
    )


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace every secret but the copied examples by ``<KIND>``.

    All rows stay, and so do all other texts and columns; a null text stays null.
    """
    secrets = find_secrets(docs, ownership).where("verdict != 'example'")
    return redact(docs, secrets.withColumn("start", F.col("secret_start")))


def _is_plausible_secret(secret: Column) -> Column:
    return (
        secret.rlike("[0-9]")
        & secret.rlike("[A-Za-z]")
        & ~secret.rlike(f"(?i){'|'.join(PLACEHOLDER_FRAGMENTS)}")
        & (F.size(F.array_distinct(F.split(secret, ""))) >= MIN_DISTINCT_CHARACTERS)
    )
