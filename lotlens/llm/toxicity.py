"""Score toxicity with a weighted lexicon, using Aho-Corasick matching on text normalized to undo obfuscation."""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    concat,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from lotlens.llm.corpus import bounded_sample
from lotlens.llm.text import (
    SPACE,
    TEXT_SEPARATOR,
    code_points_to_string,
    normalize_texts,
    null_to_empty,
    run_starts,
    iter_row_slices,
)
from lotlens.session import materialize_with_metrics

# Lowercase Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "с": "c",
    "ԁ": "d",
    "е": "e",
    "н": "h",
    "һ": "h",
    "і": "i",
    "ј": "j",
    "к": "k",
    "ӏ": "l",
    "м": "m",
    "о": "o",
    "р": "p",
    "ԛ": "q",
    "ѕ": "s",
    "т": "t",
    "ԝ": "w",
    "х": "x",
    "у": "y",
    "α": "a",
    "β": "b",
    "ε": "e",
    "ι": "i",
    "κ": "k",
    "μ": "m",
    "η": "n",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "u",
    "ν": "v",
    "ω": "w",
    "χ": "x",
    "ı": "i",
}
# Digits and symbols used in place of letters. "1" can mean "i" or "l", so both letters are normalized to "i".
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "i",
    "l": "i",
}
# Allowlist of harmless phrases containing words that are insults in other contexts.
EXCEPTION_PHRASES = (
    "class clown",
    "clown fish",
    "dumb luck",
    "dumb waiter",
    "garbage collection",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

# Smoothing term added to each word count, so that one borderline word does not flag a very short text as toxic.
LENGTH_PRIOR = 50
# Lengths of the stems learned alongside whole words, so that unseen inflections also match.
STEM_LENGTHS = (4, 5, 6, 7)
_LEET_SYMBOL_CODES = [
    ord(symbol) for symbol in LEET_SUBSTITUTIONS if not symbol.isalnum()
]
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Lexicon:
    """Toxic words or phrases with positive weights, exception phrases, and logistic calibration coefficients.

    A term ending in ``*`` is a stem and matches any suffix. If several terms start at the same word, only the highest
    weight counts. A text's density is its total match weight per word. Its score is the logistic function of
    ``intercept + slope * sqrt(density)``; by default, a weight of 1 per hundred words scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTION_PHRASES
    intercept: float = -4.0
    slope: float = 40.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add or replace the ``score`` (0 to 1), ``density`` and ``n_matches`` columns.

    Terms match whole words after normalizing case, accents, invisible characters, homoglyphs and leetspeak. Matches
    inside an exception phrase or with no letters are ignored. Only ``text`` is read, and each row is scored
    independently. A null or empty text has no matches and gets the lowest score. Empty input yields empty output.
    """
    with_matches = docs.withColumn("density", _match_lexicon(docs, lexicon))
    density = col("density.density")
    return with_matches.withColumns(
        {
            "score": _density_to_score(density, lexicon),
            "density": density,
            "n_matches": col("density.n_matches"),
        }
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below ``threshold``, unchanged and without a shuffle."""
    return docs.filter(
        _density_to_score(_match_lexicon(docs, lexicon)["density"], lexicon) < threshold
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
    min_log_ratio: float = 1.5,
    min_significance: float = 15.0,
    exceptions: Sequence[str] = EXCEPTION_PHRASES,
) -> Lexicon:
    """Learn the terms, their weights and the score calibration from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Uses at most ``max_examples`` labelled documents, sampled by id hash. Identical texts are deduplicated, and each
    word counts once per text. The weight of a word or stem is the log ratio of its relative frequency among the words
    of toxic versus clean texts, so a single occurrence in a long clean text has little effect. A term must have a
    weight of at least ``min_log_ratio`` and a G statistic of at least ``min_significance``; the ``max_terms`` most
    significant terms are kept.

    Null labels and labels without a matching document are ignored, and an id with conflicting labels is treated as
    toxic. If either class has no words, the lexicon is empty and flags nothing as toxic.
    """
    examples, n_toxic, n_clean = _sample_training_examples(docs, labels, max_examples)
    if not n_toxic or not n_clean:
        return Lexicon({}, exceptions)
    terms = _compute_term_weights(examples).filter(col("weight") >= min_log_ratio)
    significant_terms = terms.filter(col("significance") >= min_significance)
    top_terms = (
        significant_terms.orderBy(desc("significance"), "term")
        .limit(max_terms)
        .select("term", "weight")
    )
    lexicon = Lexicon(dict(top_terms.collect()), exceptions)
    return (
        _calibrate(lexicon, examples, n_toxic, n_clean) if lexicon.weights else lexicon
    )


class LexiconMatcher:
    """Match a lexicon's terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        # Each phrase maps to [whole-word weight, stem weight, exception flag].
        phrase_weights = defaultdict(lambda: np.zeros(3))
        for phrase, (term, weight) in zip(
            _normalize_phrases(list(lexicon.weights)), lexicon.weights.items()
        ):
            phrase_weights[phrase] = np.maximum(
                phrase_weights[phrase], [weight, weight * term.endswith("*"), 0]
            )
        for phrase in _normalize_phrases(lexicon.exceptions):
            phrase_weights[phrase][2] = 1
        phrase_weights.pop("", None)
        self.weights = np.reshape(list(phrase_weights.values()), (-1, 3))
        self.lengths = np.array(list(map(len, phrase_weights)), np.int64)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, phrase in enumerate(phrase_weights):
            self.automaton.add_word(phrase, phrase_id)
        self.automaton.make_automaton()

    def measure(self, texts: Sequence[str]) -> pa.StructArray:
        """Return the density and match count for each text."""
        codes = normalize_texts(texts, _normalize_character)
        separator_offsets = np.flatnonzero(codes == TEXT_SEPARATOR)
        # A leet symbol is a letter inside a match and a word boundary next to one: "$cum!" is a word followed by "!".
        is_boundary = np.isin(codes, [SPACE, TEXT_SEPARATOR, *_LEET_SYMBOL_CODES])
        cumulative_letters = np.cumsum(
            ~is_boundary & (codes > ord("9")), dtype=np.int32
        )
        matches = (
            self.automaton.iter(code_points_to_string(_decode_leetspeak(codes)))
            if len(self.weights)
            else ()
        )
        ends, phrase_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        prev_offsets, (word_weights, stem_weights, exception_flags) = (
            ends - self.lengths[phrase_ids],
            self.weights[phrase_ids].T,
        )
        starts_word = is_boundary[prev_offsets] & (
            cumulative_letters[ends] > cumulative_letters[prev_offsets]
        )
        ends_word = is_boundary[ends + 1]
        is_exception = starts_word & ends_word & (exception_flags > 0)
        exception_ends = np.zeros(len(codes), np.int64)
        np.maximum.at(exception_ends, prev_offsets[is_exception], ends[is_exception])
        is_valid = starts_word & (
            np.maximum.accumulate(exception_ends)[prev_offsets] < ends
        )
        max_weights = np.zeros(len(codes))
        np.maximum.at(
            max_weights,
            prev_offsets[is_valid] + 1,
            np.where(ends_word, word_weights, stem_weights)[is_valid],
        )
        starts = np.flatnonzero(max_weights)
        row_indices = np.searchsorted(separator_offsets, starts) - 1
        n_words = np.add.reduceat(
            is_boundary[:-1] & ~is_boundary[1:], separator_offsets[:-1], dtype=np.int64
        )
        density = np.bincount(row_indices, max_weights[starts], len(texts)) / (
            n_words + LENGTH_PRIOR
        )
        return pa.StructArray.from_arrays(
            [density, np.bincount(row_indices, minlength=len(texts))],
            ["density", "n_matches"],
        )


def _match_lexicon(docs: DataFrame, lexicon: Lexicon) -> Column:
    matcher = docs.sparkSession.sparkContext.broadcast(LexiconMatcher(lexicon))

    @arrow_udf("density double, n_matches bigint")
    def lexicon_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_row_slices(texts, _SLICE_BYTES):
                yield matcher.value.measure(texts[row_slice].to_pylist())

    return lexicon_matches(null_to_empty("text"))


def _density_to_score(density: Column, lexicon: Lexicon) -> Column:
    return 1 / (1 + exp(-lexicon.intercept - lexicon.slope * sqrt(density)))


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Cf"):
        return ""
    base, *rest = unicodedata.normalize("NFKD", character).casefold()
    unaccented = base if all(map(unicodedata.combining, rest)) else character
    return (
        HOMOGLYPHS.get(unaccented, unaccented)
        if unaccented.isalnum() or unaccented in LEET_SUBSTITUTIONS
        else " "
    )


def _decode_leetspeak(codes: np.ndarray) -> np.ndarray:
    decoded = codes.copy()
    for symbol, letter in LEET_SUBSTITUTIONS.items():
        decoded[codes == ord(symbol)] = ord(letter)
    return decoded


def _normalize_phrases(phrases: Sequence[str]) -> list[str]:
    return [
        phrase.strip()
        for phrase in code_points_to_string(
            _decode_leetspeak(normalize_texts(phrases, _normalize_character))
        ).split("\n")[1:-1]
    ]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, int, int]:
    """Return the labelled training texts and the toxic and clean counts. Ids are broadcast to avoid shuffling texts."""
    valid_labels = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sampled_labels = bounded_sample(valid_labels, max_examples)
    texts = docs.select(
        "doc_id", null_to_empty("text").alias("text"), xxhash64("text").alias("digest")
    )
    row_counts = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("digest", "toxic", "doc_id")
        .count()
    )
    deduplicated = row_counts.groupBy("digest", "toxic").agg(
        F.min(struct("doc_id", "count")).alias("first")
    )
    example_keys, metrics = materialize_with_metrics(
        deduplicated.select("digest", "toxic", "first.*"),
        toxic=F.sum(when(col("toxic"), col("count"))),
        clean=F.sum(when(~col("toxic"), col("count"))),
    )
    return (
        texts.join(broadcast(example_keys), ["doc_id", "digest"]).select(
            "text", "toxic"
        ),
        metrics["toxic"],
        metrics["clean"],
    )


def _compute_term_weights(examples: DataFrame) -> DataFrame:
    """Return ``term``, ``weight`` and ``significance`` per word and stem. Weights are null if a class has no words."""
    toxic = col("toxic")
    clean = col("clean")
    word = col("word")
    class_sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    counts = (
        examples.mapInArrow(_word_counts, "word string, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(*class_sums)
    )
    counts, totals = materialize_with_metrics(
        counts, toxic=F.sum(toxic), clean=F.sum(clean)
    )
    n_toxic, n_clean = (
        lit(totals[label] or None).cast("double") for label in ("toxic", "clean")
    )
    stems = (
        when(length(word) >= n, concat(word.substr(1, n), lit("*")))
        for n in STEM_LENGTHS
    )
    terms = (
        counts.withColumn("term", explode(array_compact(array(word, *stems))))
        .groupBy("term")
        .agg(*class_sums)
    )
    # Add one pseudocount, split in proportion to class size, to shrink the weights of rare terms towards 0.
    prior = 1 / (n_toxic + n_clean)
    weight = log((toxic / n_toxic + prior) / (clean / n_clean + prior))
    unpooled_log_likelihood = _log_likelihood(toxic, n_toxic) + _log_likelihood(
        clean, n_clean
    )
    significance = 2 * (
        unpooled_log_likelihood - _log_likelihood(toxic + clean, n_toxic + n_clean)
    )
    return terms.select(
        "term", weight.alias("weight"), significance.alias("significance")
    )


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of each normalized word, per row slice."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], _SLICE_BYTES):
            codes = normalize_texts(
                batch["text"][row_slice].to_pylist(), _normalize_character
            )
            codes[np.isin(codes, _LEET_SYMBOL_CODES)] = SPACE
            tokenized = pc.split_pattern(
                pa.array(
                    code_points_to_string(_decode_leetspeak(codes)).split("\n")[1:-1]
                ),
                " ",
            )
            words, row_indices = (
                tokenized.flatten().dictionary_encode(),
                pc.list_parent_indices(tokenized).to_numpy(),
            )
            pair_keys = np.sort(
                row_indices * len(words.dictionary) + words.indices.to_numpy()
            )
            doc_indices, word_ids = np.divmod(
                pair_keys[run_starts(pair_keys)], len(words.dictionary)
            )
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                doc_indices
            ]
            counts = [
                np.bincount(word_ids[class_mask], minlength=len(words.dictionary))
                for class_mask in (is_toxic, ~is_toxic)
            ]
            counts_batch = pa.record_batch(
                [words.dictionary, *counts], ["word", "toxic", "clean"]
            )
            yield counts_batch.filter(pc.not_equal(words.dictionary, ""))


def _log_likelihood(successes: Column, n: Column) -> Column:
    """Return the Bernoulli log-likelihood of ``successes`` in ``n`` trials at the maximum-likelihood rate."""
    return sum(
        when(k > 0, k * log(k / n)).otherwise(0.0) for k in (successes, n - successes)
    )


def _calibrate(
    lexicon: Lexicon, examples: DataFrame, n_toxic: int, n_clean: int
) -> Lexicon:
    """Fit the intercept and slope by Platt scaling on a histogram of the examples' densities."""
    density_bin = F.round(sqrt("density"), 3).alias("level")
    histogram = score_toxicity(examples, lexicon).groupBy(density_bin, "toxic").count()
    bins, labels, counts = np.array(sorted(histogram.collect()), float).T
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([np.ones_like(bins), bins])
    coefficients = np.zeros(2)
    for _ in range(100):
        scores = (1 + np.tanh(coefficients @ features / 2)) / 2
        hessian = (
            features * counts * scores * (1 - scores)
        ) @ features.T + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (counts * (targets - scores)))
        coefficients += step / max(np.abs(step).max() / 5, 1)
    return replace(
        lexicon, intercept=float(coefficients[0]), slope=float(coefficients[1])
    )
