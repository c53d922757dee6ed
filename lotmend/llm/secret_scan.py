"""Incremental secret scanning across all versions of all files.

A *blob* is a unique file content, keyed by its SHA-256. The scan cache records which rule versions
have been applied to each blob and what they found, so a run scans only new blobs, and rescans old
ones only with new or changed rules. The cache stores offsets, never the secrets themselves.

Only built-in functions run on the executors.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    first,
    flatten,
    inline,
    inline_outer,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, BinaryType

from lotmend.functions.columns import let
from lotmend.llm import corpus
from lotmend.operators.joins import prefilter_by_keys
from lotmend.schemas import INT, TEXT, struct_of, array_of_structs
from lotmend.session import work_table
from lotmend.sources.stored import AtomicTable


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret. Matches are leftmost and non-overlapping.

    Attributes:
        pattern: A Java regular expression that must not match the empty string.
        group: The capture group containing the secret. It must end where the match ends.
        min_length: Minimum number of characters in that group. Shorter matches are dropped
            without retrying the pattern.
        hint: A substring present in every match. The regex is skipped for blobs without it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str = ""

    @property
    def version(self) -> str:
        """A hash of the rule that changes whenever any of its fields changes."""
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", hint="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credential formats documented by their issuers or by public standards.
FORMAT_RULES = (
    SecretRule(
        "github",
        r"\bgh[pousr]_[A-Za-z0-9]{36,}|\bgithub_pat_[A-Za-z0-9_]{50,}",
        hint="_",
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{20,}", hint="xox"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}", hint="k_live_"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}", hint="AIza"),
    SecretRule(
        "jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}", hint=".eyJ"
    ),
    SecretRule(
        "bearer", r"\bBearer +([A-Za-z0-9._~+/-]{20,}=*)", group=1, hint="Bearer "
    ),
    SecretRule(
        "url_password",
        r"://[^\s:/@]++:([^\s/@\[]++)(?=@)",
        group=1,
        min_length=4,
        hint="://",
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n\\]*+(?:-----END [A-Z ]+-----)?",
        hint="PRIVATE KEY-----",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES

REDACTION_PLACEHOLDER = "[SECRET]"

# Match offsets are in code points and secret offsets are in bytes. End offsets are exclusive.
_OFFSET_FIELDS = {"start": INT, "end": INT, "secret_start": INT, "secret_end": INT}
_FINDINGS_SCHEMA = array_of_structs(rule=TEXT, **_OFFSET_FIELDS)
SCAN_SCHEMA = struct_of(
    blob=BinaryType(), rule_versions=ArrayType(TEXT), findings=_FINDINGS_SCHEMA
)


class BlobScanCache:
    """Persistent cache of scan results, with one row per blob per run that scanned it.

    The cache is append-only, and an interrupted run commits nothing. Only one job may use a
    directory at a time.
    """

    def __init__(
        self, spark: SparkSession, cache_dir: str, rules: Sequence[SecretRule] = RULES
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self.scans = AtomicTable(spark, cache_dir, SCAN_SCHEMA)
        self.rules = list(dict.fromkeys(rules))

    def find_secrets(
        self, file_versions: DataFrame, keys: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return each row's ``keys``, such as path and commit, and the ``findings`` in its text.

        Each finding has ``start`` and ``end`` in code points, its ``kind``, and ``secret_start``
        and ``secret_end`` in bytes. Findings are sorted by start and then by rule, and findings
        from different rules may overlap. Empty and null texts have no findings. Keys may be null
        or duplicated.
        """
        rows = work_table(
            file_versions.select(struct(*keys).alias("key"), _blob_digest()),
            "blob-paths",
        )
        self._scan_unseen(file_versions, rows)
        return self._with_findings(rows).select("key.*", "findings")

    def redact(
        self,
        file_versions: DataFrame,
        placeholder: str = REDACTION_PLACEHOLDER,
        length_column: str | None = None,
    ) -> DataFrame:
        """Replace each secret in ``text`` with ``placeholder``, preserving all rows and columns.

        Overlapping secrets share one placeholder. If ``length_column`` is given, it is updated to
        the new text length in redacted rows. Other rows, including null texts, are unchanged.
        """
        self._scan_unseen(file_versions, file_versions.select(_blob_digest()))
        rows = self._with_findings(
            corpus.select_with_row_struct(file_versions, _blob_digest())
        )
        row, findings = col("row"), col("findings")
        redacted_row = row.withField(
            "text", _redact_text(row["text"], findings, placeholder)
        )
        if length_column:
            length = F.length(redacted_row["text"]).cast(
                file_versions.schema[length_column].dataType
            )
            redacted_row = redacted_row.withField(length_column, length)
        output_row = when(size(findings) > 0, redacted_row).otherwise(row)
        return rows.select(output_row.alias("row")).select("row.*")

    def _versions(self) -> Column:
        return lit([rule.version for rule in self.rules])

    def _scan_unseen(self, file_versions: DataFrame, blobs: DataFrame) -> None:
        texts = file_versions.select(_blob_digest(), corpus.text())
        if not self.scans.exists():
            self.scans.append(
                self._scan(
                    _deduplicate_blobs(texts).withColumn("due", self._versions())
                )
            )
            return
        previous_scans = self.scans.read().select("blob", "rule_versions")
        applied_versions = flatten(collect_list("rule_versions"))
        pending = (
            blobs.select("blob")
            .distinct()
            .join(previous_scans, "blob", "left")
            .groupBy("blob")
            .agg(array_except(self._versions(), applied_versions).alias("due"))
            .filter(size("due") > 0)
        )
        pending = work_table(pending, "unseen-blobs")
        if not pending.isEmpty():
            blobs_to_scan = _deduplicate_blobs(
                prefilter_by_keys(texts, pending, "blob")
            ).join(pending, "blob")
            self.scans.append(self._scan(blobs_to_scan))

    def _scan(self, blobs: DataFrame) -> DataFrame:
        """Scan each blob with the rule versions in its ``due`` column and return the cache rows.

        Spark's regex extraction returns matched text but no offsets. Offsets are therefore
        computed as a running sum, per blob and rule, of the lengths of each match and the gap
        before it.
        """
        matches = flatten(array_compact(array(*map(_match_lengths, self.rules))))
        cumulative_window = (
            Window.partitionBy("blob", "rule")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        end, byte_end = col("end"), col("byte_end")
        finding = struct(
            "rule",
            (end - col("length")).alias("start"),
            end,
            (byte_end - col("secret_bytes")).alias("secret_start"),
            byte_end.alias("secret_end"),
        )
        return (
            blobs.select("blob", "due", inline_outer(matches))
            .withColumn("end", F.sum("advance").over(cumulative_window).cast("int"))
            .withColumn(
                "byte_end", F.sum("byte_advance").over(cumulative_window).cast("int")
            )
            .groupBy("blob")
            .agg(
                first("due").alias("rule_versions"),
                collect_list(when(col("long_enough"), finding)).alias("findings"),
            )
        )

    def _with_findings(self, rows: DataFrame) -> DataFrame:
        """Join the cached findings on ``blob``, ignoring those from outdated rule versions."""
        rule_position = array_position(self._versions(), col("rule")).cast("int")
        kind = element_at(lit([rule.kind for rule in self.rules]), rule_position)
        sortable_finding = struct(
            "start",
            rule_position,
            struct(kind.alias("kind"), *_OFFSET_FIELDS).alias("finding"),
        )
        current_findings = (
            self.scans.read()
            .select("blob", inline("findings"))
            .filter(rule_position > 0)
        )
        sorted_findings = sort_array(collect_list(sortable_finding))["finding"]
        blob_findings = work_table(
            current_findings.groupBy("blob").agg(sorted_findings.alias("findings")),
            "findings",
        )
        num_findings = blob_findings.select(explode("findings")).count()
        joined = corpus.join_wide_rows(
            rows, blob_findings, num_findings, "blob", "left"
        )
        return joined.withColumn("findings", coalesce("findings", array()))


def _blob_digest() -> Column:
    return corpus.content_digest(corpus.text()).alias("blob")


def _deduplicate_blobs(texts: DataFrame) -> DataFrame:
    """Return one row per blob. Map-side aggregation keeps frequent blobs from becoming hot keys."""
    return texts.groupBy("blob").agg(any_value("text").alias("text"))


def _match_lengths(rule: SecretRule) -> Column:
    """Return the lengths of a rule's matches in ``text``.

    The result is null if the rule is not listed in ``due`` or has no matches.
    """
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, pattern, -1).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def compute_lengths(segment: Column, index: Column) -> Column:
        gap = segment["gap"]
        match = segment["match"]
        secret = segment["secret"]
        lengths = struct(
            lit(rule.version).alias("rule"),
            index.alias("number"),
            (F.length(gap) + F.length(match)).alias("advance"),
            (octet_length(gap) + octet_length(match)).alias("byte_advance"),
            F.length(match).alias("length"),
            octet_length(secret).alias("secret_bytes"),
            (F.length(secret) >= rule.min_length).alias("long_enough"),
        )
        return when(match.isNotNull(), lengths)

    should_scan = array_contains("due", rule.version) & text.contains(rule.hint)
    return when(
        should_scan & text.rlike(rule.pattern),
        array_compact(transform(segments, compute_lengths)),
    )


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Redact secrets by joining the text between them with ``placeholder``.

    With start and end offsets sorted independently, the text outside all secrets lies between
    each end and the next start. Slicing bytes avoids scanning the string to locate each offset.
    """
    starts = array_append(sort_array(findings["secret_start"]), octet_length(text))
    ends = array_prepend(sort_array(findings["secret_end"]), 0)

    def extract_gaps(text_bytes: Column) -> Column:
        def slice_gap(end: Column, start: Column) -> Column:
            return when(
                start >= end, substring(text_bytes, end + 1, start - end).cast("string")
            )

        return zip_with(ends, starts, slice_gap)

    return array_join(let(text.cast("binary"), extract_gaps), placeholder)
