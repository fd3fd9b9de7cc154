"""Detect credentials in text using regex patterns and statistical randomness tests.

Uses only built-in Spark functions. The text is scanned once and never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.llm.columns import (
    bind_once,
    null_to_empty,
    prefix_maxima,
    prefix_sums,
)
from streamhealth.llm.randomness import (
    run_randomness_tests,
    combined_p_value,
    infer_encoding,
)
from streamhealth.llm.rows import restore_columns, stash_columns
from streamhealth.scratch import materialize

# Secret kind -> (regex, capture group holding the secret, minimum secret length). The capture
# group must end where the match ends.
SECRET_PATTERNS = {
    "assign": (
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_PATTERNS, RANDOM_KIND)

# The symbols used by base64 and base64url. No encoding uses symbols from both sets.
_TOKEN_SYMBOL_SETS = ("+/", "_-")
# P-values are binned on a log scale with this many steps per power of ten, down to 1e-30.
_STEPS_PER_DECADE, _LAST_STEP = 20, 600


def find_secrets(
    docs: DataFrame,
    carry: Sequence[str] = ("doc_id",),
    min_length: int = 20,
    false_discovery_rate: float = 0.01,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``carry`` columns and a ``secrets`` array of (kind, start, end) structs.

    Offsets are zero-based code point positions with an exclusive end. Secrets are sorted by start,
    then in ``SECRET_KINDS`` order. All matches of ``SECRET_PATTERNS`` are reported. In addition,
    every token of at least ``min_length`` characters is tested for randomness under its encoding.
    It is reported as ``random`` unless the tests reject randomness or a pattern match covers it.
    A token that mixes base64 and base64url symbols is split once per encoding, at the symbols
    invalid in it, and every segment that is long enough is tested. Overlapping random segments are
    merged into one secret.

    An ``assign`` span covers only the assigned value, which is all that needs redacting. With
    ``whole_matches`` it starts at the key name instead. In both cases the minimum length applies
    to the value alone.

    The false discovery rate is controlled with the Benjamini-Hochberg procedure over the corpus's
    distinct tokens, stratified by encoding and log2 length because test power grows with length.
    At most about ``false_discovery_rate`` of the tokens dismissed as non-random are in fact random.

    Null or empty text has no secrets, and text is never truncated. Duplicate rows are all returned
    but count once for FDR control. A ``carry`` column named ``secrets`` is overwritten. Empty input
    returns no rows.
    """
    if min_length < 2:
        raise ValueError("a token needs at least two characters to be tested")
    text = F.col("text")
    pattern_spans = [
        F.transform(
            _find_matches(text, *spec, whole_matches), _make_span_labeller(kind)
        )
        for kind, spec in SECRET_PATTERNS.items()
    ]
    tokens = _extract_candidate_tokens(text, "".join(_TOKEN_SYMBOL_SETS), min_length)
    tokens = F.flatten(F.transform(tokens, lambda token: _pieces(token, min_length)))
    stashed_df = stash_columns(docs, text=null_to_empty("text"))
    passthrough_cols = [f"input_{docs.columns.index(name)}" for name in carry]
    scanned_df = stashed_df.select(
        *(F.col(name).alias(f"input_{i}") for i, name in enumerate(passthrough_cols)),
        F.concat(*pattern_spans).alias("shaped"),
        F.transform(tokens, _score_token).alias("tokens"),
    )
    scanned_df = materialize(scanned_df)
    cutoffs = _compute_fdr_cutoffs(
        scanned_df.select(F.inline("tokens")), false_discovery_rate
    )

    def is_random(token: Column) -> Column:
        cutoff = F.coalesce(
            F.try_element_at(cutoffs, token["stratum"]), F.lit(_LAST_STEP + 1)
        )
        return token["stratum"].isNotNull() & (token["step"] < cutoff)

    random_spans = bind_once(
        F.sort_array(F.filter("tokens", is_random)), _merge_overlapping_spans
    )
    random_spans = F.transform(random_spans, _make_span_labeller(RANDOM_KIND))
    spans = bind_once(
        F.sort_array(F.concat("shaped", random_spans)), _drop_covered_spans
    )
    secrets = F.transform(
        spans,
        lambda span: F.struct(
            F.array(*map(F.lit, SECRET_KINDS))[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return restore_columns(scanned_df, carry, secrets=secrets)


def _find_matches(
    text: Column, pattern: str, group: int, min_length: int, whole_matches: bool = False
) -> Column:
    """Return the value, start and end of ``group`` for each leftmost, non-overlapping match.

    The group must end where the match ends. With ``whole_matches``, return the full match instead;
    ``min_length`` still applies to the group.
    """

    def add_offsets(values: Column) -> Column:
        # A match's end offset is the cumulative length of all gaps and matches through that match.
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        full_matches = (
            values if group == 0 else F.regexp_extract_all(text, F.lit(pattern), 0)
        )
        ends = prefix_sums(
            F.zip_with(gaps, full_matches, lambda a, b: F.length(a) + F.length(b))
        )
        matches = F.zip_with(
            full_matches if whole_matches else values,
            ends,
            lambda value, end: F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
            ),
        )
        valid_matches = F.filter(
            matches, lambda _, i: F.length(values[i]) >= min_length
        )
        return F.when(F.size(values) > 0, valid_matches).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), group), add_offsets)


def _extract_candidate_tokens(text: Column, symbols: str, min_length: int) -> Column:
    """Extract maximal runs of letters, digits and ``symbols`` at least ``min_length`` long."""
    char_class = f"[A-Za-z0-9{symbols}]"
    return _find_matches(
        text, f"(?<!{char_class}){char_class}{{{min_length},}}", 0, min_length
    )


def _pieces(match: Column, min_length: int) -> Column:
    """Split a mixed base64/base64url token into per-encoding segments; keep other tokens whole."""
    token = match["value"]

    def to_absolute_offsets(segment: Column) -> Column:
        start, end = (
            (match["start"] + segment[name]).alias(name) for name in ("start", "end")
        )
        return F.struct(segment["value"].alias("value"), start, end)

    segments = F.concat(
        *(
            _extract_candidate_tokens(token, symbols, min_length)
            for symbols in _TOKEN_SYMBOL_SETS
        )
    )
    is_mixed = token.rlike(f"[{_TOKEN_SYMBOL_SETS[0]}]") & token.rlike(
        f"[{_TOKEN_SYMBOL_SETS[1]}]"
    )
    return F.when(is_mixed, F.transform(segments, to_absolute_offsets)).otherwise(
        F.array(match)
    )


def _make_span_labeller(kind: str) -> Callable[[Column], Column]:
    """Return a function that converts a match to a span struct sortable by start, then kind."""
    rank = F.lit(SECRET_KINDS.index(kind)).alias("rank")
    return lambda match: F.struct(
        match["start"].alias("start"), rank, match["end"].alias("end")
    )


def _score_token(match: Column) -> Column:
    """Return a token's offsets, hash, stratum and p-value step (higher step, smaller p-value)."""
    token = match["value"]

    def build_score(encoding: Column) -> Column:
        p_value = F.greatest(
            combined_p_value(run_randomness_tests(token, encoding)), F.lit(1e-300)
        )
        step = F.least(
            F.floor(-_STEPS_PER_DECADE * F.log10(p_value)), F.lit(_LAST_STEP)
        )
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.xxhash64(token).alias("token"),
            F.concat(encoding, F.lit("/"), F.floor(F.log2(F.length(token)))).alias(
                "stratum"
            ),
            F.when(encoding.isNotNull(), step.cast("int")).alias("step"),
        )

    return bind_once(infer_encoding(token), build_score)


def _compute_fdr_cutoffs(tokens_df: DataFrame, fdr: float) -> Column:
    """Return a map from each stratum to its lowest statistically significant p-value step.

    Ranks a histogram of the p-values rather than individual tokens. There are at most 31 strata
    per encoding, so the result is safe to collect.
    """
    histogram_df = tokens_df.filter(F.col("stratum").isNotNull()).select(
        "stratum", "step", "token"
    )
    histogram_df = histogram_df.distinct().groupBy("stratum", "step").count()
    window = Window.partitionBy("stratum")
    rank = F.sum("count").over(window.orderBy(F.desc("step")))
    max_p_value = F.pow(10, -F.col("step") / _STEPS_PER_DECADE)
    cutoffs = (
        histogram_df.withColumn(
            "passes", max_p_value <= fdr * rank / F.sum("count").over(window)
        )
        .filter("passes")
        .groupBy("stratum")
        .agg(F.min("step"))
        .collect()
    )
    return F.create_map(*(F.lit(value) for row in cutoffs for value in row)).cast(
        "map<string,int>"
    )


def _merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping spans into (start, end) intervals. The input must be sorted by start."""

    def merge(max_ends: Column) -> Column:
        def starts_interval(i: Column) -> Column:
            return F.coalesce(
                F.get(spans, i)["start"] >= F.get(max_ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(spans["start"], lambda _, i: starts_interval(i)),
            F.filter(max_ends, lambda _, i: starts_interval(i + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return bind_once(prefix_maxima(spans["end"]), merge)


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans contained in a pattern match that precedes them in sort order."""

    def drop_covered(max_ends: Column) -> Column:
        def is_covered(span: Column, i: Column) -> Column:
            is_contained = F.coalesce(F.get(max_ends, i - 1), F.lit(0)) >= span["end"]
            return (span["rank"] == SECRET_KINDS.index(RANDOM_KIND)) & is_contained

        return F.filter(spans, lambda span, i: ~is_covered(span, i))

    return bind_once(prefix_maxima(spans["end"]), drop_covered)
