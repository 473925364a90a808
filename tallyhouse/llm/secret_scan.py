"""Finding credentials in texts, and telling live ones from examples by who else has them.

Patterns give the candidates. Each candidate's hash is then counted over the whole corpus, by distinct repositories
and owners. A value that many owners have was copied from documentation. A random-looking value that a single owner
has, in however many repositories, is probably that owner's real credential. Only hashes of the values are stored or
shuffled, and everything is a built-in function.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, as_column
from tallyhouse.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs, sanitized_text
from tallyhouse.llm.execution import store
from tallyhouse.operators.joins import lookup


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of a Java pattern. The candidate is ``group``, which must end the match.

    A match whose candidate is shorter than ``min_chars`` is dropped. Unless the rule is ``certain``, a candidate is
    reported only if the corpus shows it to be live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    certain: bool = True


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    # At least 24 characters with digits and both cases: the shape of most vendors' keys, but also of identifiers.
    SecretRule(
        "opaque",
        r"(?<![\w-])(?=[\w-]{24})(?=[\w-]*?\d)(?=[\w-]*?[A-Z])(?=[\w-]*?[a-z])[\w-]+",
        certain=False,
    ),
)

# What people write in place of a real value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|1234567|(.)\1{5}"
)
_ALPHANUMERICS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
_MIN_DISTINCT_CHARS = 7


def scan_secrets(
    docs: DataFrame,
    *,
    owner: ColumnOrName,
    repository: ColumnOrName,
    rules: Sequence[SecretRule] = RULES,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """``doc_id`` and the ``findings`` in its whole text, for every row.

    A finding has its value's ``start`` and ``stop`` (code points, the end excluded), ``kind``, ``verdict``, the value's
    ``sha256``, and its ``n_owners`` and ``n_repositories`` in the corpus. The whole match, with any name that the value
    is assigned to, runs from ``match_start`` to ``stop``. Findings go by start, then by the order of the rules. The
    verdict is the first of these that applies:

    * ``example``: ``example_owners`` owners have the value, or several do, in ``example_repositories`` repositories;
    * ``placeholder``: it does not look random;
    * ``shared``: more than one owner has it, as after a fork;
    * ``live``.

    Null and empty texts have no findings. All null owners are one owner, and an owner's null repositories one
    repository. Repeated rows and rows without an id get their findings like any other.
    """
    texts = docs.select(
        "doc_id",
        *doc_key_exprs(),
        as_column(owner).alias("owner"),
        as_column(repository).alias("repository"),
        sanitized_text().alias("text"),
    )
    matches = F.flatten(
        F.array_compact(
            F.array(*(_rule_matches(number, rule) for number, rule in enumerate(rules)))
        )
    )
    scanned = store(texts.withColumn("matches", matches).drop("text"))
    with_matches = scanned.filter(F.size("matches") > 0)

    widespread = (F.col("n_owners") > 1) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when((F.col("n_owners") >= example_owners) | widespread, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(F.col("n_owners") > 1, "shared")
        .otherwise("live")
    )
    judged = lookup(
        store(_locate_candidates(with_matches)),
        store(_count_owners_per_hash(with_matches)),
        ["sha256"],
        "inner",
    )
    reported = judged.withColumn("verdict", verdict).filter(
        "certain OR verdict = 'live'"
    )
    finding = F.struct(
        "start",
        "rule",
        "stop",
        "kind",
        "verdict",
        "sha256",
        "n_owners",
        "n_repositories",
        "match_start",
    )
    in_order = F.transform(
        F.sort_array(F.collect_list(finding)), lambda found: found.dropFields("rule")
    )
    findings = store(reported.groupBy(*DOC_KEY_COLUMNS).agg(in_order.alias("findings")))
    every_row = scanned.select("doc_id", *DOC_KEY_COLUMNS).join(
        findings, DOC_KEY_COLUMNS, "left"
    )
    return every_row.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def _rule_matches(number: int, rule: SecretRule) -> Column:
    """A rule's matches in ``text``, each with how far it ends after the one before. Null if there are none."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def described(part: Column, index: Column) -> Column:
        value = part["value"]
        return F.struct(
            F.lit(number).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.certain).alias("certain"),
            index.alias("index"),
            (F.length(part["before"]) + F.length(part["match"])).alias("advance"),
            F.length(value).alias("length"),
            F.length(part["match"]).alias("match_length"),
            F.when(F.length(value) >= rule.min_chars, F.sha2(value, 256)).alias(
                "sha256"
            ),
            _looks_random(value).alias("looks_random"),
        )

    found = F.transform(
        F.filter(parts, lambda part: part["match"].isNotNull()), described
    )
    return F.when(F.regexp_like("text", pattern), found)


def _looks_random(value: Column) -> Column:
    used = F.filter(
        F.split(F.lit(_ALPHANUMERICS), ""), lambda character: value.contains(character)
    )
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]") | (
        F.size(used) >= 2 * _MIN_DISTINCT_CHARS
    )
    return (
        mixed
        & (F.size(used) >= _MIN_DISTINCT_CHARS)
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _locate_candidates(scanned: DataFrame) -> DataFrame:
    """One row per candidate of each distinct document, with its ``match_start``, ``start`` and ``stop``."""
    matches = (
        scanned.select(*DOC_KEY_COLUMNS, "matches")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .select(*DOC_KEY_COLUMNS, F.inline("matches"))
    )
    so_far = (
        Window.partitionBy(*DOC_KEY_COLUMNS, "rule")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ended = matches.withColumn("stop", F.sum("advance").over(so_far)).filter(
        F.isnotnull("sha256")
    )
    starts = {
        "start": F.col("stop") - F.col("length"),
        "match_start": F.col("stop") - F.col("match_length"),
    }
    return ended.withColumns(starts).drop("index", "advance", "length", "match_length")


def _count_owners_per_hash(scanned: DataFrame) -> DataFrame:
    """``n_owners`` and ``n_repositories`` per hash. Each step reduces before it shuffles, so no hash is hot."""
    sightings = scanned.select(
        F.explode("matches.sha256").alias("sha256"), "owner", "repository"
    )
    per_owner = (
        sightings.filter(F.isnotnull("sha256"))
        .distinct()
        .groupBy("sha256", "owner")
        .count()
    )
    return per_owner.groupBy("sha256").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )
