"""Incremental secret scanning over every version of every file, using only built-in Spark functions.

Each text is a blob, addressed by its SHA-256. The scan cache, an append-only Parquet folder, records which rule
versions each blob was scanned with and where they matched. A run scans only the uncached (blob, rule version) pairs,
then joins the findings back to all rows with that blob. The cache stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelkin.llm.corpus import SPANS_TYPE, wrap_rows, once, sanitize_text
from reelkin.operators.skew import lookup_join
from reelkin.sources import files
from reelkin.sources.scratch import materialize_with_stats

_FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ENTRIES_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: long, end: long>>"
_BLOCK_CHARS = 512


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost non-overlapping matches of a Java regex.

    A match is reported only if capture group ``group`` has at least ``min_chars`` characters.
    """

    kind: str
    pattern: str
    min_chars: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's cache key. It includes a hash of the definition, so a changed rule is always rerun."""
        definition = f"{self.min_chars}:{self.group}:{self.pattern}"
        return f"{self.kind}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_chars=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Private key blocks, JSON web tokens, passwords in URLs, and tokens with a well-known prefix.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{1,40}-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule(
        "prefixed_token",
        r"(?=[gsx])(?<!\w)(?:gh[pousr]_|sk_live_|xox[abprs]-)[A-Za-z0-9-]{20,}",
    ),
)


def content_hash(text: Column | str = "text") -> Column:
    """Return the binary SHA-256 of a text, treating null as the empty string."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


@dataclass(frozen=True)
class ScanCache:
    """Cached scan results for a set of rules, stored in a folder shared by all executors.

    Each entry stores a blob's rule versions together with their findings, so an interrupted run never marks an
    unscanned blob as scanned. Duplicate entries written by a retry are harmless.
    """

    folder: str
    rules: Sequence[SecretRule] = RULES

    def __post_init__(self):
        if not self.rules or len({rule.kind for rule in self.rules}) < len(self.rules):
            raise ValueError("A ledger needs at least one rule, and one rule per kind")

    def entries(self, spark: SparkSession) -> DataFrame:
        """Return one row per blob scan: ``blob``, the versions of the ``rules`` that ran, and their ``findings``."""
        if files.exists(spark, self.folder):
            return spark.read.schema(_ENTRIES_SCHEMA).parquet(self.folder)
        return (
            spark.range(0)
            .select(F.lit(None).cast(f"struct<{_ENTRIES_SCHEMA}>").alias("entry"))
            .select("entry.*")
        )

    def update(self, file_versions: DataFrame) -> int:
        """Scan each distinct ``text`` with the rules not yet cached for it, and return the number of blobs scanned."""
        spark = file_versions.sparkSession
        blobs = file_versions.select(
            content_hash().alias("blob"), sanitize_text().alias("text")
        )
        rule_versions = F.lit([rule.version for rule in self.rules])
        cached_rules = (
            self.entries(spark)
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        missing_rules = F.coalesce(
            F.array_except(rule_versions, "seen"), rule_versions
        ).alias("rules")
        scan_status = blobs.select("blob").distinct().join(cached_rules, "blob", "left")
        pending = materialize_with_stats(
            scan_status.select("blob", missing_rules).filter(F.size("rules") > 0)
        )
        if pending.n_rows:
            # A small update joins first to shuffle only pending texts. Blobs are deduplicated map-side before any shuffle.
            if pending.is_small:
                texts = blobs.join(pending.for_join, "blob").dropDuplicates(["blob"])
            else:
                texts = blobs.dropDuplicates(["blob"]).join(pending.rows, "blob")
            _scan_blobs(texts, self.rules).write.mode("append").parquet(self.folder)
        return pending.n_rows

    def annotate(self, file_versions: DataFrame) -> DataFrame:
        """Return each input ``row`` as a struct with its ``blob`` and cached ``findings``, sorted by start, then rule order."""
        rule_position = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule")
        ).cast("int")
        kinds = F.lit([rule.kind for rule in self.rules])
        matches = (
            self.entries(file_versions.sparkSession)
            .select("blob", F.inline("findings"))
            .filter(rule_position > 0)
        )
        sorted_matches = F.sort_array(
            F.collect_set(F.struct("start", rule_position.alias("place"), "end"))
        )
        with_kinds = F.transform(
            sorted_matches,
            lambda m: F.struct(F.element_at(kinds, m["place"]), m["start"], m["end"]),
        )
        findings = matches.groupBy("blob").agg(
            with_kinds.cast(_FINDINGS_TYPE).alias("findings")
        )
        joined = lookup_join(
            wrap_rows(file_versions, blob=content_hash()), findings, ["blob"], "left"
        )
        return joined.select(
            "row",
            "blob",
            F.coalesce("findings", F.array().cast(_FINDINGS_TYPE)).alias("findings"),
        )


def _match_deltas(rule: SecretRule) -> Column:
    """Return each match's distance from the previous match, its length, and whether it meets ``min_chars``."""
    text, pattern = F.col("text"), F.lit(rule.pattern)

    def to_deltas(group_values: Column) -> Column:
        matches = F.regexp_extract_all(text, pattern, 0) if rule.group else group_values
        gaps = F.slice(F.split(text, pattern), 1, F.size(group_values))
        zipped = F.arrays_zip(gaps, matches, group_values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        deltas = F.transform(
            zipped,
            lambda item: F.struct(
                F.lit(rule.version).alias("rule"),
                F.length(item["gap"]).alias("gap"),
                F.length(item["match"]).alias("size"),
                (F.length(item["value"]) >= rule.min_chars).alias("counts"),
            ),
        )
        return F.when(F.size(group_values) > 0, deltas)

    rule_deltas = once(F.regexp_extract_all(text, pattern, rule.group), to_deltas)
    return F.when(F.array_contains("rules", rule.version), rule_deltas)


def _scan_blobs(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build cache entries by scanning the ``text`` of each distinct blob with its pending ``rules``."""
    all_deltas = F.flatten(F.array_compact(F.array(*map(_match_deltas, rules))))
    deltas = texts.select(
        "blob", "rules", F.posexplode_outer(all_deltas).alias("pos", "step")
    ).select("*", "step.*")
    end_offset = F.sum(F.col("gap") + F.col("size")).over(
        Window.partitionBy("blob", "rule").orderBy("pos")
    )
    finding = F.struct("rule", (F.col("end") - F.col("size")).alias("start"), "end")
    by_blob = deltas.withColumn("end", end_offset).groupBy("blob", "rules")
    return by_blob.agg(
        F.collect_list(F.when(F.col("counts"), finding)).alias("findings")
    )


def scan_secrets(
    file_versions: DataFrame, cache: ScanCache, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Update the scan cache and return each row's ``keys``, hex-encoded ``blob`` and ``findings``.

    Each row is one version of one path, identified by the ``keys`` columns. A finding has a ``kind`` and ``start``
    and ``end`` character offsets (end exclusive); findings of different kinds may overlap.

    Texts are scanned in full, regardless of length. A null or empty text has no findings. Rows with null keys and
    duplicate rows are preserved, each with the findings of its blob. Empty input gives empty output, and other
    columns are ignored.
    """
    cache.update(file_versions)
    annotated = cache.annotate(file_versions.select(*keys, "text"))
    key_columns = (F.col("row")[key].alias(key) for key in keys)
    return annotated.select(
        *key_columns, F.lower(F.hex("blob")).alias("blob"), "findings"
    )


def redact(
    docs: DataFrame, cache: ScanCache, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with a placeholder, keeping all rows and columns.

    Overlapping secrets share one placeholder. Texts without secrets, including nulls, are unchanged. If there is an
    ``n_chars`` column, it is recomputed for redacted texts.
    """
    cache.update(docs)
    row, findings = F.col("row"), F.col("findings")

    def replace_text(new_text: Column) -> Column:
        updated_row = row.withField("text", new_text)
        if "n_chars" not in docs.columns:
            return updated_row
        return updated_row.withField(
            "n_chars", F.length(new_text).cast(docs.schema["n_chars"].dataType)
        )

    redacted_text = F.array_join(
        _split_around_spans(sanitize_text("row.text"), findings), placeholder
    )
    result = F.when(F.size(findings) > 0, once(redacted_text, replace_text)).otherwise(
        row
    )
    return cache.annotate(docs).select(F.inline(F.array(result)))


def _split_around_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the given spans, which may overlap.

    With starts and ends sorted independently, there is a gap wherever the n-th end is at or before the next start.
    Substrings are extracted from short blocks, because indexing into a UTF-8 string requires scanning from its start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text).cast("long"))
    gaps = F.filter(
        F.arrays_zip(gap_starts, gap_ends).cast(SPANS_TYPE),
        lambda gap: gap["start"] <= gap["end"],
    )

    def extract_gap(blocks: Column, gap: Column) -> Column:
        first_block, last_block = (
            F.floor(gap[field] / _BLOCK_CHARS).cast("int") for field in ("start", "end")
        )
        enclosing_text = F.array_join(
            F.transform(
                F.sequence(first_block, last_block), lambda i: F.get(blocks, i)
            ),
            "",
        )
        return F.substr(
            enclosing_text, gap["start"] % _BLOCK_CHARS + 1, gap["end"] - gap["start"]
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return once(
        text_blocks,
        lambda blocks: F.transform(gaps, lambda gap: extract_gap(blocks, gap)),
    )
