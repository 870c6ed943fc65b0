"""Incremental secret scanning across all file versions, deduplicated by content hash.

A text's *blob* is the SHA-256 of its content. The ledger is a Parquet table that records which rule
versions have scanned which blobs, and their findings. A scan processes only the (blob, rule version)
pairs missing from the ledger, then joins the findings back to every path with that blob. The ledger
stores offsets, never the secrets themselves. Scanning uses only built-in Spark expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    decode,
    element_at,
    encode,
    flatten,
    inline,
    inline_outer,
    isnull,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from staywatch.llm.batches import temp_column_name
from staywatch.llm.joins import BROADCAST_BYTES, join_to_texts
from staywatch.llm.key_filter import BloomFilter
from staywatch.sources.folder import Folder
from staywatch.sources.scratch import materialize

FINDINGS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"
LEDGER_SCHEMA = (
    "blob binary, rules array<string>, "
    "findings array<struct<rule: string, start: bigint, secret_start: bigint, end: bigint>>"
)
REDACTED = "[REDACTED]"
UTF32_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class Rule:
    """A Java regex whose leftmost, non-overlapping matches are findings if the secret meets ``min_length``.

    The secret is capture group ``group``, which must end where the match ends. Matches must not be empty.
    A finding spans the secret, or the entire match if ``whole_match`` is set. Only the secret is ever redacted.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """The rule's identifier in the ledger. Any change to the rule produces a new version."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----"
BASE_RULES = (
    Rule("assign", ASSIGNMENT, group=2, min_length=12, whole_match=True),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY),
    Rule(
        "web_token",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+",
    ),
    Rule("url_password", r"://[^\s:/@]++:([^\s:/@]++)(?=@)", group=1, min_length=4),
)


class SecretLedger:
    """A ledger of scan results stored at ``path``, created by the first scan.

    The table is append-only and each row is self-contained, so interrupted or concurrent scans
    leave it in a valid state.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.path = str(path)
        self.rules = tuple(rules)
        self._versions = lit([rule.version for rule in self.rules])

    def entries(self) -> DataFrame:
        """Return one row per scan of a blob, with the rule versions that ran and their findings."""
        paths = [self.path] if Folder(self.spark, self.path).exists() else []
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def scan(self, versions: DataFrame, key: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Scan for secrets and return each row's ``key`` columns (e.g. path, revision), ``blob`` and ``findings``.

        A finding is ``(kind, start, end)`` in code points, end exclusive. Findings are sorted by start,
        then by rule order. Null text is treated as empty. Keys may be null or duplicated.
        """
        locations, findings_by_blob = self._record(versions, key, "start")
        joined = join_to_texts(locations, findings_by_blob, ["blob"], "left")
        return joined.select(
            "place.*",
            "blob",
            coalesce("findings", array().cast(FINDINGS_TYPE)).alias("findings"),
        )

    def redact(
        self,
        versions: DataFrame,
        key: Sequence[str] = ("doc_id",),
        marker: str = REDACTED,
    ) -> DataFrame:
        """Replace each contiguous span of secrets in ``text`` with ``marker``, preserving all rows and columns."""
        _, findings_by_blob = self._record(versions, key, "secret_start")
        blob_col = temp_column_name()
        findings_col = temp_column_name()
        joined = join_to_texts(
            versions.withColumn(blob_col, _content_hash()),
            findings_by_blob.toDF(blob_col, findings_col),
            [blob_col],
            "left",
        )
        redacted = when(col(findings_col).isNull(), col("text")).otherwise(
            _redact_findings(col(findings_col), marker)
        )
        return joined.withColumn("text", redacted).drop(blob_col, findings_col)

    def _record(
        self, versions: DataFrame, key: Sequence[str], start: str
    ) -> tuple[DataFrame, DataFrame]:
        """Update the ledger, then return each row's ``place`` and ``blob``, and the findings per blob.

        An existing ledger is prefiltered with a Bloom filter of the input blobs to limit the shuffle for small scans.
        """
        texts = versions.select(
            struct(*key).alias("place"), _content_hash().alias("blob"), "text"
        )
        locations = materialize(texts.drop("text"))
        blobs = locations.select("blob").distinct()
        ledger_exists = Folder(self.spark, self.path).exists()
        bloom_filter = (
            BloomFilter.of(blobs, locations.count(), BROADCAST_BYTES)
            if ledger_exists
            else None
        )

        def read_relevant_entries() -> DataFrame:
            return (
                bloom_filter.split(self.entries())[0]
                if bloom_filter
                else self.entries()
            )

        self._run_rules(
            self._unseen(texts, locations, read_relevant_entries())
        ).write.mode("append").parquet(self.path)
        return locations, self._findings(read_relevant_entries(), start)

    def _unseen(
        self, texts: DataFrame, locations: DataFrame, entries: DataFrame
    ) -> DataFrame:
        """Return the texts to scan, from one location per blob, with the pending rule numbers in ``due``.

        Only the smaller set of blobs is joined, since a broadcast join avoids shuffling the texts. Usually that is
        the blobs with pending rules; on a first scan it is the few that are duplicated or already scanned.
        """
        all_rules = lit(list(range(1, len(self.rules) + 1)))
        location_hash = xxhash64("place")
        blobs = locations.groupBy("blob").agg(
            F.min(location_hash).alias("handle"), count("*").alias("places")
        )
        scanned = entries.groupBy("blob").agg(
            flatten(collect_set("rules")).alias("seen")
        )
        completed_rules = transform(
            coalesce("seen", array()),
            lambda version: array_position(self._versions, version),
        )
        pending_rules = array_except(
            all_rules, completed_rules.cast("array<int>")
        ).alias("due")
        blob_status = materialize(
            blobs.join(scanned, "blob", "left").select(
                "blob", "handle", "places", pending_rules
            )
        )

        is_pending = size("due") > 0
        is_duplicate_or_scanned = (col("places") > 1) | (size("due") < len(self.rules))
        if blob_status.agg(
            count_if(is_duplicate_or_scanned) < count_if(is_pending)
        ).first()[0]:
            joined = join_to_texts(
                texts, blob_status.filter(is_duplicate_or_scanned), ["blob"], "left"
            )
        else:
            joined = join_to_texts(
                texts, blob_status.filter(is_pending), ["blob"], "inner"
            )
        deduplicated = joined.filter(
            isnull("handle") | (col("handle") == location_hash)
        )
        return deduplicated.withColumn("due", coalesce("due", all_rules)).filter(
            is_pending
        )

    def _run_rules(self, pending_texts: DataFrame) -> DataFrame:
        """Run the rules whose 1-based numbers are listed in each text's ``due`` column and return ledger entries."""
        matches = concat(
            *(
                _find_rule_matches(rule, rule_number)
                for rule_number, rule in enumerate(self.rules, 1)
            )
        )
        match_rows = pending_texts.select(
            "blob", "due", inline_outer(matches)
        ).distinct()
        match_window = Window.partitionBy("blob", "rule").orderBy("match_no")
        with_offsets = match_rows.repartition("blob").withColumn(
            "end", F.sum("advance").over(match_window)
        )
        version = element_at(self._versions, col("rule")).alias("rule")
        start = (col("end") - col("length")).alias("start")
        secret_start = (col("end") - col("secret_length")).alias("secret_start")
        finding = when(col("long_enough"), struct(version, start, secret_start, "end"))
        entries = with_offsets.groupBy("blob", "due").agg(
            collect_list(finding).alias("findings")
        )
        applied_versions = transform(
            "due", lambda rule_number: element_at(self._versions, rule_number)
        )
        return entries.select("blob", applied_versions.alias("rules"), "findings")

    def _findings(self, entries: DataFrame, start: str) -> DataFrame:
        """Return the sorted ``findings`` of the current rule versions for each ``blob`` that has any.

        ``start`` names the ledger field to use as the start offset.
        """
        stored = entries.select("blob", inline("findings")).withColumn(
            "start", col(start)
        )
        rule_number = array_position(self._versions, col("rule")).cast("int")
        current = stored.withColumn("number", rule_number).filter("number > 0")
        kinds = lit([rule.kind for rule in self.rules])
        ordered = sort_array(collect_set(struct("start", "number", "end")))
        findings = transform(
            ordered,
            lambda f: struct(element_at(kinds, f["number"]), f["start"], f["end"]),
        )
        return current.groupBy("blob").agg(
            findings.cast(FINDINGS_TYPE).alias("findings")
        )


def _content_hash() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _find_rule_matches(rule: Rule, rule_number: int) -> Column:
    """Return a rule's matches in ``text``. ``advance`` is a match's end offset relative to the previous match's end."""
    pattern = lit(rule.pattern)
    segments = arrays_zip(
        split("text", pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("whole"),
        regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )

    def build_match(segment: Column, match_index: Column) -> Column:
        return struct(
            lit(rule_number).alias("rule"),
            match_index.alias("match_no"),
            (length(segment["gap"]) + length(segment["whole"])).alias("advance"),
            length(segment["whole" if rule.whole_match else "secret"]).alias("length"),
            length(segment["secret"]).alias("secret_length"),
            (length(segment["secret"]) >= rule.min_length).alias("long_enough"),
        )

    matches = transform(
        F.filter(segments, lambda segment: segment["whole"].isNotNull()), build_match
    )
    return when(
        array_contains("due", rule_number) & col("text").rlike(rule.pattern), matches
    ).otherwise(array())


def _redact_findings(findings: Column, marker: str) -> Column:
    """Replace the findings in ``text`` with ``marker``, slicing as UTF-32 for constant-time offset lookups."""
    # With starts and ends sorted independently, a gap between findings occurs exactly where start > previous end.
    gaps = arrays_zip(
        array_prepend(sort_array(findings["end"]), lit(0).cast("bigint")).alias(
            "start"
        ),
        array_append(
            sort_array(findings["start"]), length("text").cast("bigint")
        ).alias("end"),
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, i: (gap["start"] < gap["end"]) | (i == 0) | (i == size(findings)),
    )

    def build_redacted_text(utf32_text: Column) -> Column:
        def extract_gap_text(gap: Column) -> Column:
            data = substring(
                utf32_text,
                (4 * gap["start"] + 1).cast("int"),
                (4 * (gap["end"] - gap["start"])).cast("int"),
            )
            return decode(concat(lit(UTF32_MARK), data), "UTF-32")

        return array_join(transform(retained_gaps, extract_gap_text), marker)

    # A one-element array binds the encoded text to a lambda variable so it is computed only once.
    return transform(array(encode("text", "UTF-32")), build_redacted_text)[0]
