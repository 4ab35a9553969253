"""Toxicity scoring with two Kneser-Ney bigram models, one trained on toxic text and one on ordinary text.

Each model discounts its bigram counts and backs off to continuation counts, defined as the mass removed by
discounting. These are discounted in turn, and the mass removed from both classes forms a shared unigram distribution.

The discount has a fixed term, which moves rare n-grams entirely to the shared counts, and a term proportional to the
other class's count. Without the latter, a language or topic overrepresented in one class by chance would outweigh the
few informative words. An n-gram is therefore discriminative only if it is both frequent and skewed towards one class.
For all others the shared probability cancels out of the ratio, so the model sent to executors is small but exact.

A text's margin is its log-likelihood ratio averaged over its bigrams. Bigrams are deduplicated within each text.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.logistic import fit_logistic, log_loss
from wardhouse.llm.steps import map_rows, store
from wardhouse.llm.words import distinct, hash_ngrams, hash_words, split_at_punctuation
from wardhouse.operators.joins import lookup

MAX_EXAMPLES = 1_000_000

_CLASSES = ("ordinary", "toxic")
_WORD_BITS = 31
_WORD_MASK = 2**_WORD_BITS - 1
_CALIBRATION_FOLDS = 5
_CALIBRATION_L2_PENALTY = 1e-5


@dataclass(frozen=True)
class Discounts:
    """Discount parameters: subtract `fixed` plus `lopsidedness` times the count expected from the other class.

    The other class's count is smoothed by adding `fixed`, since a small class misses many n-grams by chance.
    The discount is at least the class total divided by `max_entries`, so fewer than `max_entries` bigrams or words per
    class retain a nonzero count, regardless of corpus size.
    """

    fixed: float = 1.5
    lopsidedness: float = 4.0
    max_entries: int = 500_000

    def freed(self, totals: dict[str, int]) -> dict[str, Column]:
        """Return the count mass each class passes to the next lower order. `totals` holds the total count per class."""

        def discount(label: str, other: str) -> Column:
            expected_count = (F.col(other) + self.fixed) * (
                totals[label] / totals[other]
            )
            return self.lopsidedness * expected_count + max(
                self.fixed, totals[label] / self.max_entries
            )

        return {
            f"freed_{label}": F.least(label, discount(label, other))
            for label, other in (_CLASSES, _CLASSES[::-1])
        }


# Larger training sets have more n-grams that are skewed by chance, so the optimal discount grows with their size.
DISCOUNT_CHOICES = (Discounts(fixed=1.5), Discounts(fixed=4.0), Discounts(fixed=12.0))


class _LogRatios:
    """Lookup table of toxic-to-ordinary log probability ratios."""

    def __init__(
        self, rows: DataFrame, key: str, ordinary_prob: Column, toxic_prob: Column
    ) -> None:
        table = (
            rows.select(key, F.log(toxic_prob / ordinary_prob).alias("ratio"))
            .toArrow()
            .sort_by(key)
        )
        # Append a sentinel key so that binary search results are always in bounds.
        self.keys = np.append(table[key].to_numpy(), np.iinfo(np.int64).max)
        self.ratios = np.append(table["ratio"].to_numpy(), 0.0)

    def get(self, keys: np.ndarray, default: np.ndarray | float) -> np.ndarray:
        """Return the log ratio for each key, or `default` for missing keys."""
        indices = np.searchsorted(self.keys, keys)
        return np.where(self.keys[indices] == keys, self.ratios[indices], default)


def hash_bigrams(text: bytes | None) -> np.ndarray:
    """Return the distinct lowercased bigrams, each as two word hashes packed in an integer. Zero is the start token."""
    words = split_at_punctuation(
        (text or b"").decode(errors="replace").lower().encode()
    )
    hashes = np.concatenate(
        [[0], (hash_words(words) >> (64 - _WORD_BITS)).astype(np.int64)]
    )
    return distinct(hashes[:-1] << _WORD_BITS | hashes[1:])


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of the two language models in backoff form, with a linear calibration from margin to log-odds."""

    bigrams: _LogRatios
    backoffs: _LogRatios
    words: _LogRatios
    other_words: float
    intercept: float = 0.0
    slope: float = 1.0

    def margin(self, text: bytes | None) -> float:
        """Return the mean toxic-to-ordinary log ratio per bigram. Text with no words scores as one unknown word."""
        if not len(bigrams := hash_bigrams(text)):
            return self.other_words
        backoffs = self.backoffs.get(bigrams >> _WORD_BITS, 0.0)
        return self.bigrams.get(
            bigrams, backoffs + self.words.get(bigrams & _WORD_MASK, self.other_words)
        ).mean()


def count_bigrams(examples: DataFrame) -> DataFrame:
    """Count the `ordinary` and `toxic` rows containing each `bigram`. Expects binary `text` and boolean `is_toxic`."""
    is_toxic = F.col("is_toxic")
    with_bigrams = map_rows(
        examples, ["text"], lambda text: (hash_bigrams(text),), "bigrams array<long>"
    )
    by_bigram = with_bigrams.select(
        is_toxic, F.explode("bigrams").alias("bigram")
    ).groupBy("bigram")
    return store(
        by_bigram.agg(
            F.count_if(~is_toxic).alias("ordinary"), F.count_if(is_toxic).alias("toxic")
        )
    )


def estimate_models(counts: DataFrame, discounts: Discounts) -> ToxicityModel:
    """Estimate both language models from the output of `count_bigrams`. The result is uncalibrated."""

    def sum_cols(*names: str) -> list[Column]:
        return [F.sum(name).alias(name) for name in names]

    totals = counts.agg(*sum_cols(*_CLASSES)).first().asDict()
    if not all(totals.values()):
        empty_ratios = _LogRatios(counts.limit(0), "bigram", F.lit(1), F.lit(1))
        return ToxicityModel(empty_ratios, empty_ratios, empty_ratios, 0.0)

    freed_cols = discounts.freed(totals)
    is_informative = (F.col("ordinary") > F.col("freed_ordinary")) | (
        F.col("toxic") > F.col("freed_toxic")
    )
    token_cols = {
        "context": F.shiftright("bigram", _WORD_BITS),
        "word": F.col("bigram").bitwiseAND(_WORD_MASK),
    }
    bigrams = counts.withColumns(freed_cols | token_cols)
    by_context = bigrams.groupBy("context").agg(
        *sum_cols(*_CLASSES, *freed_cols), F.bool_or(is_informative).alias("telling")
    )
    contexts = store(
        by_context.filter("telling").select(
            "context", F.struct(*_CLASSES, *freed_cols).alias("after")
        )
    )
    continuations = bigrams.groupBy("word").agg(
        *[F.sum(f"freed_{label}").alias(label) for label in _CLASSES]
    )
    words = store(continuations.withColumns(freed_cols))
    mass = words.agg(*sum_cols(*_CLASSES, *freed_cols)).first()
    shared_prob = (F.col("freed_ordinary") + F.col("freed_toxic")) / (
        mass["freed_ordinary"] + mass["freed_toxic"]
    )

    def discounted_count(label: str) -> Column:
        return F.col(label) - F.col(f"freed_{label}")

    def unigram_prob(label: str) -> Column:
        return (
            (discounted_count(label) + mass[f"freed_{label}"] * shared_prob)
            / mass[label]
        ).alias(label)

    def backoff_weight(label: str) -> Column:
        return F.coalesce(
            F.try_divide(f"after.freed_{label}", f"after.{label}"), F.lit(1.0)
        )

    def bigram_prob(label: str) -> Column:
        discounted_prob = F.coalesce(
            F.try_divide(discounted_count(label), f"after.{label}"), F.lit(0.0)
        )
        return discounted_prob + backoff_weight(label) * F.col(f"alone.{label}")

    unigram_probs = words.select(
        "word", F.struct(*map(unigram_prob, _CLASSES)).alias("alone")
    )
    bigram_stats = lookup(
        lookup(bigrams.filter(is_informative), contexts, ["context"]),
        unigram_probs,
        ["word"],
    )
    return ToxicityModel(
        _LogRatios(bigram_stats, "bigram", *map(bigram_prob, _CLASSES)),
        _LogRatios(contexts, "context", *map(backoff_weight, _CLASSES)),
        _LogRatios(words.filter(is_informative), "word", *map(unigram_prob, _CLASSES)),
        math.log(mass["freed_toxic"] / mass["toxic"])
        - math.log(mass["freed_ordinary"] / mass["ordinary"]),
    )


def _minhash_fingerprint(text: bytes | None) -> tuple[int]:
    """Return the minimum word trigram hash, which is shared by exact duplicates and most near-duplicates."""
    hashes = hash_words(split_at_punctuation(text))
    return (
        hash_ngrams(hashes, min(3, len(hashes)))
        .view(np.int64)
        .min(initial=np.iinfo(np.int64).max),
    )


def _calibrate(models: Sequence[ToxicityModel], examples: DataFrame) -> ToxicityModel:
    """Calibrate each model on the examples with logistic regression and return the one with the lowest log loss."""

    def compute_margins(text: bytes | None) -> tuple[float, ...]:
        return tuple(model.margin(text) for model in models)

    columns = [f"margin_{i}" for i in range(len(models))]
    scored = map_rows(
        examples,
        ["text"],
        compute_margins,
        ", ".join(f"{name} double" for name in columns),
    ).toArrow()
    scored = scored.sort_by([(name, "ascending") for name in scored.column_names])
    # Always include the empty text as a non-toxic example.
    y = np.append(scored["is_toxic"].to_numpy(), 0.0)
    fits = []
    for name, model in zip(columns, models, strict=True):
        features = np.column_stack(
            [np.ones(len(y)), np.append(scored[name].to_numpy(), model.margin(None))]
        )
        intercept, slope = fit_logistic(
            features, y, (model.intercept, model.slope), _CALIBRATION_L2_PENALTY
        )
        fits.append(
            (
                log_loss(features @ [intercept, slope], y),
                replace(model, intercept=intercept, slope=slope),
            )
        )
    return min(fits, key=lambda fit: fit[0])[1]


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    discount_choices: Sequence[Discounts] = DISCOUNT_CHOICES,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Train on documents with a `toxic` value of 0 or 1 in `labels`, deterministically sampling up to `max_examples`.

    Duplicates and near-duplicates with the same label count as one example. Bigrams are counted on 80% of the
    examples. The other 20% are held out to select the discounts and calibrate the score.

    Null ids and labels are ignored, and an id with conflicting labels is treated as toxic. If either class has no
    examples, every text gets the same score, which is below 0.5 unless most examples are toxic.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    targets = (
        labels.groupBy(F.col(id_column).alias("id"))
        .agg(F.bool_or(F.col("toxic") == 1).alias("is_toxic"))
        .dropna()
    )

    def join_texts(sampled: DataFrame) -> DataFrame:
        return texts.join(F.broadcast(sampled.select("id", "is_toxic")), "id")

    sample = store(targets.orderBy(F.xxhash64("id")).limit(max_examples))
    grouped = map_rows(
        join_texts(sample), ["text"], _minhash_fingerprint, "fingerprint long"
    ).groupBy("fingerprint", "is_toxic")
    examples = store(grouped.agg(F.min("id").alias("id")))
    is_holdout = F.pmod(F.xxhash64("fingerprint"), _CALIBRATION_FOLDS) == 0
    counts = count_bigrams(join_texts(examples.filter(~is_holdout)))
    models = [estimate_models(counts, discounts) for discounts in discount_choices]
    return _calibrate(models, join_texts(examples.filter(is_holdout)).drop("id"))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `margin` and toxicity probability (`score`), without a shuffle.

    Scores depend only on the text, which is never truncated. Text that is null or has no words scores like unknown
    words. Ids may be null or duplicated, other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")
    )
    score = 1 / (1 + F.exp(-model.intercept - model.slope * F.col("margin")))
    margins = map_rows(
        texts, ["text"], lambda text: (model.margin(text),), "margin double"
    )
    return margins.select(F.col("id").alias(id_column), "margin", score.alias("score"))
