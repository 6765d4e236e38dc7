"""Detect credentials and distinguish leaks from examples by how widely each value occurs.

Regex rules produce candidates. Only a hash of each value leaves the task that found it. Distinct
repositories and owners are counted per hash across the corpus: a value used by many unrelated
owners was copied from documentation, while a random-looking value with a single owner is probably
real. The implementation uses only Spark SQL expressions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillscope.functions.columns import ColumnOrName, as_column
from tillscope.llm.frames import row_key, temp_column_name, text_or_empty
from tillscope.workspace import materialize_as_parquet

EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 4
MARKERS = {"example": "[EXAMPLE]", "placeholder": "[PLACEHOLDER]"}
DEFAULT_MARKER = "[REDACTED]"

_MIN_DISTINCT_CHARACTERS = 6
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|x{6}|0{8}|12345678"
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule. Capture group ``group`` holds the value and must end the match.

    Matches are leftmost and non-overlapping. A match is dropped if its value is shorter than
    ``min_length`` or fails any pattern in ``needs``. ``cue`` is a cheap prefilter regex that must
    match every text that ``pattern`` does. Matches of a rule that is not ``certain`` are reported
    only when corpus-wide evidence supports them.
    """

    name: str
    pattern: str
    cue: str
    group: int = 0
    min_length: int = 0
    needs: tuple[str, ...] = ()
    certain: bool = True


SECRET_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        cue=r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{8}""",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}", cue="AKIA"),
    SecretRule("hex", "[0-9a-f]{32,}", cue="[0-9a-f]{32}"),
    SecretRule(
        "opaque",
        "[A-Za-z0-9_-]{20,}",
        cue="[0-9](?:[A-Za-z0-9_-]{10}|(?<=[A-Za-z0-9_-]{11}))",
        needs=("[a-z]", "[A-Z]", "[0-9]"),
        certain=False,
    ),
)


def find_secrets(
    documents: DataFrame,
    repository: ColumnOrName = "source",
    owner: ColumnOrName | None = None,
    example_owners: int = EXAMPLE_OWNERS,
    example_repositories: int = EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Return one row per secret in a document, with repository and owner counts and a verdict.

    The columns are ``doc_id``, ``row_key``, ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ``value_sha256``, ``n_repositories``, ``n_owners`` and ``verdict``:

    - ``example``: found under at least ``example_owners`` in at least ``example_repositories``;
    - ``placeholder``: otherwise, if the value does not look random;
    - ``shared``: otherwise, if it has multiple owners;
    - ``live``: random-looking, with a single owner.

    ``start`` is the offset of the value. The final column, ``match_start``, is the offset of the
    full match: the key name for an assignment, and the value for other kinds.

    Opaque tokens are reported only if they are ``live`` or if a ``certain`` rule matches the same
    value somewhere in the corpus, and never inside a span matched by a ``certain`` rule.

    The owner defaults to the repository name up to the first slash. Null owners count as one
    owner, and null repositories as one per owner. Texts are scanned without truncation; null and
    empty texts have no matches. Rows are deduplicated by id and text, and a null id is treated as
    a regular id. Other columns are ignored, and empty input returns no rows.
    """
    repository = as_column(repository).cast("string")
    owner = F.substring_index(repository, "/", 1) if owner is None else as_column(owner)
    candidates = materialize_as_parquet(_candidates(documents, repository, owner))
    # Materialize so both sides of the join below are plain scans and Spark can split skewed keys.
    ownership = materialize_as_parquet(_aggregate_ownership(candidates))

    num_owners = F.col("n_owners")
    is_example = (num_owners >= example_owners) & (
        F.col("n_repositories") >= example_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(~F.col("looks_random"), "placeholder")
        .when(num_owners > 1, "shared")
        .otherwise("live")
    )
    span_window = Window.partitionBy("row_key").orderBy("start")
    max_certain_end = F.max(F.when(F.col("certain"), F.col("end")).otherwise(0)).over(
        span_window
    )
    return (
        candidates.join(ownership, "value_sha256")
        .withColumn("verdict", verdict)
        .filter(F.col("confirmed") | (F.col("verdict") == "live"))
        .withColumn("covered", F.col("end") <= max_certain_end)
        .filter(F.col("certain") | ~F.col("covered"))
        .select(
            "row_key.doc_id",
            *("row_key", "kind", "start", "end", "value_sha256"),
            *("n_repositories", "n_owners", "verdict", "match_start"),
        )
        .distinct()
    )


def spans_per_document(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``spans``, sorted by start then rule order, for every document row."""
    return (
        documents.select(row_key())
        .join(_aggregate_spans(secrets), "row_key", "left")
        .select("row_key.doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def redact_secrets(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """Replace each of ``secrets`` in ``documents`` with the redaction marker for its verdict.

    Overlapping spans are merged and use the first span's marker. All rows and other columns are
    preserved, and a null text stays null. To leave examples unredacted, filter them out of
    ``secrets``. Only texts that match the prefilter are shuffled.
    """
    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    redacted = (
        documents.filter(_matches_prefilter())
        .withColumn(key_col, row_key())
        .join(_aggregate_spans(secrets).toDF(key_col, spans_col), key_col, "left")
        .withColumn(
            "text", F.coalesce(_redact_spans(F.col("text"), F.col(spans_col)), "text")
        )
        .drop(key_col, spans_col)
    )
    return documents.filter(~_matches_prefilter()).union(redacted)


def _matches_prefilter() -> Column:
    return reduce(or_, (text_or_empty().rlike(rule.cue) for rule in SECRET_RULES))


def _candidates(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Return valid rule matches with their offsets, owner and repository, omitting raw values."""
    prefiltered = documents.filter(_matches_prefilter()).select(
        row_key(), owner.alias("owner"), repository.alias("repository"), text_or_empty()
    )
    key_cols = ("row_key", "owner", "repository")
    value = F.col("value")
    has_diverse_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    match_window = Window.partitionBy(*key_cols, "kind").orderBy("number")
    return (
        prefiltered.select(
            *key_cols, F.inline(F.concat(*map(_find_matches, SECRET_RULES)))
        )
        .withColumns(
            {
                "length": F.length(value),
                "value_sha256": F.sha2(value, 256),
                "looks_random": has_diverse_chars
                & value.rlike("[0-9]")
                & ~value.rlike(_PLACEHOLDER_PATTERN),
            }
        )
        .drop("value")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window))
        .filter("fits")
        .select(
            *key_cols,
            *("kind", "certain", "value_sha256", "looks_random", "end"),
            (F.col("end") - F.col("length")).alias("start"),
            (F.col("end") - F.col("match_length")).alias("match_start"),
        )
    )


def _find_matches(kind: SecretRule) -> Column:
    """Return a rule's matches in ``text``. ``advance`` is the delta from the previous end offset.

    Spark does not expose match offsets, so they are derived from the gaps between matches, obtained
    by splitting on the pattern.
    """
    text, pattern = F.col("text"), F.lit(kind.pattern)
    raw_matches = F.arrays_zip(
        F.split(text, kind.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, kind.group).alias("value"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        value = match["value"]
        is_valid = reduce(
            and_, map(value.rlike, kind.needs), F.length(value) >= kind.min_length
        )
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(kind.certain).alias("certain"),
            index.alias("number"),
            (F.length(match["gap"]) + F.length(match["whole"])).alias("advance"),
            F.length(match["whole"]).alias("match_length"),
            value.alias("value"),
            is_valid.alias("fits"),
        )

    matches = F.transform(
        F.filter(raw_matches, lambda match: match["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(text.rlike(kind.cue), matches).otherwise(F.array())


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count repositories and owners per value and flag those confirmed by a ``certain`` rule."""
    confirmed = F.max("confirmed").alias("confirmed")
    return (
        candidates.groupBy("value_sha256", "owner", "repository")
        .agg(F.max("certain").alias("confirmed"))
        .groupBy("value_sha256", "owner")
        .agg(F.count("*").alias("n_repositories"), confirmed)
        .groupBy("value_sha256")
        .agg(
            F.sum("n_repositories").alias("n_repositories"),
            F.count("*").alias("n_owners"),
            confirmed,
        )
    )


def _aggregate_spans(secrets: DataFrame) -> DataFrame:
    rank = F.array_position(F.lit([rule.name for rule in SECRET_RULES]), F.col("kind"))
    span = F.struct("start", rank.alias("rank"), "end", "kind", "verdict")
    return secrets.groupBy("row_key").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its marker. Return null if ``spans`` is null."""
    markers = F.create_map(*(F.lit(part) for pair in MARKERS.items() for part in pair))

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["to"] + 1, span["start"] - acc["to"])
        marker = F.coalesce(markers[span["verdict"]], F.lit(DEFAULT_MARKER))
        segment = F.when(span["start"] >= acc["to"], F.concat(gap, marker)).otherwise(
            ""
        )
        return F.struct(
            F.concat(acc["text"], segment).alias("text"),
            F.greatest(acc["to"], span["end"]).alias("to"),
        )

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("bigint").alias("to"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["to"] + 1)),
    )
