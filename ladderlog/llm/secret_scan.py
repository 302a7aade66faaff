"""Find and redact credentials using only Spark built-ins, without a shuffle.

Known formats are matched by regex. Any other long token is a secret if `randomness` classifies it
as generated, with the false discovery rate controlled across the long tokens of each document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlog.functions import ColumnOrName, to_column
from ladderlog.llm.columns import let, null_to_empty, prefix_scan
from ladderlog.llm.randomness import filter_benjamini_hochberg, structure_p_value

PLACEHOLDER = "[SECRET]"
FALSE_DISCOVERY_RATE = 0.05


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for detecting one kind of secret.

    Capture group `secret_group` must end the match. Captures shorter than `min_length` are ignored.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_TOKEN_PATTERN = SecretPattern(
    "random", r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
)
KINDS = [rule.kind for rule in (*SECRET_PATTERNS, RANDOM_TOKEN_PATTERN)]


def find_secrets(
    text: ColumnOrName, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Return all secret spans, sorted by `start` and then by `KINDS` order; empty for null text.

    Each span has a `kind`, a `start` and exclusive `end` as zero-based code point offsets, and a
    `secret_start` that skips the name in an assignment. Spans of different kinds may overlap.
    """

    def with_p_value(token: Column) -> Column:
        return token.withField("p_value", structure_p_value(token["match"]))

    def scan_text(text_col: Column) -> Column:
        tokens = F.transform(
            _find_matches(text_col, RANDOM_TOKEN_PATTERN.pattern), with_p_value
        )
        random_spans = _matches_to_spans(
            filter_benjamini_hochberg(tokens, false_discovery_rate),
            RANDOM_TOKEN_PATTERN,
        )
        pattern_spans = (
            _matches_to_spans(_find_matches(text_col, rule.pattern), rule)
            for rule in SECRET_PATTERNS
        )
        sorted_spans = F.sort_array(F.concat(*pattern_spans, random_spans))
        return F.transform(sorted_spans, lambda span: span.dropFields("order"))

    return let(null_to_empty(text), scan_text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Redact secrets in `text` and update `n_chars` if that column exists.

    Rows without secrets, including those with null text, are returned unchanged.
    """
    scanned = docs.select(
        F.struct("*").alias("row"), find_secrets("text").alias("spans")
    )
    redacted = scanned.withColumn("clean", redact("row.text", F.col("spans")))
    row = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("clean").cast(docs.schema["n_chars"].dataType)
        )
    output_row = F.when(F.size("spans") > 0, row).otherwise(F.col("row"))
    return redacted.select(output_row.alias("row")).select("row.*")


def redact(text: ColumnOrName, spans: Column) -> Column:
    """Replace each secret with `PLACEHOLDER`, merging overlapping spans."""
    text = to_column(text)
    bounds = F.arrays_zip(
        spans["secret_start"].alias("start"), spans["end"].alias("end")
    )
    sorted_bounds = F.sort_array(bounds)
    # Each retained segment extends from the running maximum of span ends to the next span's start.
    starts = F.array_prepend(prefix_scan(sorted_bounds["end"], F.greatest), 0)
    ends = F.array_append(sorted_bounds["start"], F.length(text))

    def join_segments(utf32_text: Column) -> Column:
        """Join the retained segments. UTF-32 is fixed-width, so slicing needs no character scan."""

        def extract_segment(start: Column, end: Column) -> Column:
            code_units = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            with_bom = F.concat(
                F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), code_units
            )
            return F.when(end >= start, F.decode(with_bom, "UTF-32"))

        return F.array_join(F.zip_with(starts, ends, extract_segment), PLACEHOLDER)

    return F.when(
        F.size(spans) > 0, let(F.encode(text, "UTF-32"), join_segments)
    ).otherwise(text)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each regex `match` and its `end` offset, a running sum of gap and match lengths."""

    def with_end_offsets(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = prefix_scan(lengths, lambda acc, x: acc + x)
        match_structs = F.zip_with(
            matches,
            ends,
            lambda match, end: F.struct(match.alias("match"), end.alias("end")),
        )
        return F.when(F.size(matches) > 0, match_structs).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_end_offsets)


def _matches_to_spans(matches: Column, rule: SecretPattern) -> Column:
    def to_span(match: Column) -> Column:
        secret = F.regexp_extract(match["match"], rule.pattern, rule.secret_group)
        return F.struct(
            (match["end"] - F.length(match["match"])).alias("start"),
            F.lit(KINDS.index(rule.kind)).alias("order"),
            match["end"].alias("end"),
            (match["end"] - F.length(secret)).alias("secret_start"),
            F.lit(rule.kind).alias("kind"),
        )

    spans = F.transform(matches, to_span)
    return F.filter(
        spans, lambda span: span["end"] - span["secret_start"] >= rule.min_length
    )
