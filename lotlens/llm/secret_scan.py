"""Detect secrets with known patterns and a Markov model of random tokens, using only built-in Spark functions."""

import math
import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    col,
    concat,
    explode,
    from_json,
    get,
    greatest,
    initcap,
    inline,
    length,
    lit,
    lower,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from lotlens.functions.arrays import bind_once, cumulative_sums
from lotlens.llm.corpus import bounded_sample
from lotlens.llm.text import null_to_empty

# Characters with their own Markov state. All other characters map to state 0.
ALPHABET = string.ascii_letters + string.digits + "+/_.=-"
_STATES = len(ALPHABET) + 1
_SAMPLES_PER_DOCUMENT = 8


class SecretFormat(NamedTuple):
    """A secret pattern. Capture ``group`` is the value, which must end the match and be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


SECRET_FORMATS = (
    SecretFormat(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)
_RANDOM_TOKEN_FORMAT = SecretFormat("random", "[A-Za-z0-9+/_-]{20,}={0,2}")


@dataclass(frozen=True)
class RandomnessModel:
    """The log-likelihood ratio of each character transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio per transition. Positive scores favour the random-string model."""
        log_ratios = from_json(lit(str(list(self.log_ratios))), "array<double>")
        total = aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )
        return total / greatest(length(token) - 1, lit(1))


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit a first-order character Markov model to each class of ``samples`` (``token``, boolean ``is_random``).

    Uses add-one smoothing and ignores rows with nulls. If either class has no samples, every token scores 0.
    The data collected to the driver is at most quadratic in the alphabet size.
    """
    transitions = (
        samples.select("token", "is_random")
        .dropna()
        .select("is_random", explode(_encode_transitions(col("token"))))
    )
    counts, totals = Counter(), Counter()
    for is_random, transition, n in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_random, transition] = n
        totals[is_random, transition // _STATES] += n

    def log_probability(is_random: bool, transition: int) -> float:
        return math.log(
            (counts[is_random, transition] + 1)
            / (totals[is_random, transition // _STATES] + _STATES)
        )

    if len({is_random for is_random, _ in totals}) < 2:
        return RandomnessModel((0.0,) * _STATES**2)
    return RandomnessModel(
        tuple(
            log_probability(True, transition) - log_probability(False, transition)
            for transition in range(_STATES**2)
        )
    )


def bootstrap_samples(docs: DataFrame, max_documents: int = 5_000) -> DataFrame:
    """Generate labelled samples from at most ``max_documents`` unlabelled documents, sampled by id hash.

    Identifiers are consecutive corpus words joined in common naming styles, so the model covers the corpus's languages.
    Random strings are digests of those words, in encodings commonly used for keys.
    """
    sampled_ids = bounded_sample(docs.select("doc_id").distinct(), max_documents)
    candidate_words = regexp_extract_all(
        "text", lit(r"(?<![^\s(])[A-Za-z][a-z]++(?![^\s.,;:!?)])"), 0
    )

    def sample_phrases(words: Column) -> Column:
        starts = (
            pmod(F.hash("doc_id", lit(n)), size(words)) + 1
            for n in range(_SAMPLES_PER_DOCUMENT)
        )
        return when(
            size(words) > 0, array(*(F.slice(words, start, 3) for start in starts))
        )

    phrases = docs.join(broadcast(sampled_ids), "doc_id", "semi").select(
        explode(bind_once(candidate_words, sample_phrases)).alias("words")
    )
    words = col("words")
    phrase_hash = F.hash("words")
    snake_case = lower(array_join(words, "_"))
    camel_case = replace(initcap(array_join(words, " ")), lit(" "))
    numbered = concat(snake_case, lit("_"), pmod(xxhash64("words"), lit(3000)))
    identifiers = array(
        snake_case,
        camel_case,
        upper(snake_case),
        numbered,
        *(array_join(words, separator) for separator in ("", "-", "/")),
    )
    digest = sha2(snake_case, 256)
    base64 = F.base64(unhex(digest))
    random_tokens = array(
        digest,
        base64,
        translate(base64, "+/=", "-_"),
        upper(translate(base64, "+/=", "")),
    )
    labelled = (
        struct(
            variants[pmod(phrase_hash, size(variants))].alias("token"),
            lit(is_random).alias("is_random"),
        )
        for variants, is_random in ((identifiers, False), (random_tokens, True))
    )
    return phrases.select(inline(array(*labelled)))


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_score: float = 0.5
) -> DataFrame:
    """Add or replace a ``spans`` column of detected secrets (``kind``, ``start``, ``end``, ``value_start``, ``score``).

    The leftmost non-overlapping matches of each of the ``SECRET_FORMATS`` are reported regardless of score. Any other
    token of 20 or more characters is reported as ``random`` if it scores at least ``min_score``. Offsets are zero-based
    code point positions, end exclusive. A span covers the whole match, and the secret value begins at ``value_start``.
    Spans are sorted by start, then by kind in definition order.

    Each row is scanned independently, and only ``text`` is read. A null text has no spans, and empty input yields
    empty output.
    """
    text = null_to_empty("text")
    known_spans = concat(
        *(
            _find_scored_matches(text, secret_format, rank, model)
            for rank, secret_format in enumerate(SECRET_FORMATS)
        )
    )
    random_spans = F.filter(
        _find_scored_matches(text, _RANDOM_TOKEN_FORMAT, len(SECRET_FORMATS), model),
        lambda span: span["score"] >= min_score,
    )
    sorted_entries = sort_array(
        transform(_deduplicate_spans(concat(known_spans, random_spans)), _with_sort_key)
    )
    return docs.withColumn(
        "spans", transform(sorted_entries, lambda entry: entry["span"])
    )


def _encode_transitions(token: Column) -> Column:
    """Encode each pair of adjacent characters as a transition index."""

    def encode_pairs(states: Column) -> Column:
        return transform(
            F.slice(states, 2, size(states)),
            lambda state, index: states[index] * _STATES + state,
        )

    return bind_once(
        transform(
            split(token, ""), lambda character: position(character, lit(ALPHABET))
        ),
        encode_pairs,
    )


def _find_scored_matches(
    text: Column, secret_format: SecretFormat, rank: int, model: RandomnessModel
) -> Column:
    """Find and score a format's matches. Offsets are cumulative lengths of the matches and the gaps between them."""

    def build_span(match: Column, value: Column, end: Column) -> Column:
        fields = {
            "value_start": end - length(value),
            "end": end,
            "rank": lit(rank),
            "kind": lit(secret_format.kind),
            "start": end - length(match),
            "score": model.score(value),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, secret_format.pattern), 1, size(matches))
        ends = cumulative_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        spans = zip_with(
            matches,
            ends,
            lambda m, end: build_span(
                m, regexp_extract(m, secret_format.pattern, secret_format.group), end
            ),
        )
        valid_spans = F.filter(
            spans,
            lambda span: span["end"] - span["value_start"] >= secret_format.min_length,
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return bind_once(
        regexp_extract_all(text, lit(secret_format.pattern), 0), locate_matches
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop random-token spans that duplicate the value of a known-format span, which sorts immediately before them."""

    def should_keep(sorted_spans: Column, index: Column) -> Column:
        span = sorted_spans[index]
        previous = get(sorted_spans, index - 1)
        is_duplicate = span["value_start"].eqNullSafe(previous["value_start"]) & span[
            "end"
        ].eqNullSafe(previous["end"])
        return ~is_duplicate | (span["kind"] != _RANDOM_TOKEN_FORMAT.kind)

    return bind_once(
        sort_array(spans),
        lambda sorted_spans: F.filter(
            sorted_spans, lambda _, index: should_keep(sorted_spans, index)
        ),
    )


def _with_sort_key(span: Column) -> Column:
    output_span = struct(
        *(
            span[name].alias(name)
            for name in ("kind", "start", "end", "value_start", "score")
        )
    )
    return struct(
        span["start"].alias("start"),
        span["rank"].alias("rank"),
        output_span.alias("span"),
    )
