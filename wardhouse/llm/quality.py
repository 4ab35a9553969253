"""Document quality rules, evaluated as a cascade that short-circuits on the first rejection.

Rule costs vary by up to 100x, so each rule is profiled on a sample and the cascade is ordered by rejections per
second. The order affects runtime and which rule is reported, but never whether a document is rejected.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import let
from wardhouse.llm.steps import pack_columns, store, unpack_columns
from wardhouse.llm.words import SPACE, WORD, count_words, split_words

SAMPLE_DOCUMENTS = 2000
_MIN_COST_SECONDS = 0.001


def _count_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.regexp_count(text, F.lit(pattern))


def _length_without(pattern: str) -> Callable[[Column], Column]:
    return lambda text: F.length(F.regexp_replace(text, pattern, ""))


def _lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        _lines_with_words(text),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _count_repeated_words(text: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text."""

    def sorted_trigrams(words: Column) -> Column:
        def build_trigram(last_word: Column, start: Column) -> Column:
            phrase = F.concat_ws(
                " ", F.get(words, start), F.get(words, start + 1), last_word
            )
            return F.struct(phrase.alias("phrase"), start.alias("start"))

        return F.sort_array(
            F.transform(F.slice(words, 3, F.size(words)), build_trigram)
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["phrase"].isin(
                F.get(trigrams, index - 1)["phrase"],
                F.get(trigrams, index + 1)["phrase"],
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate)["start"],
            lambda start: F.array(start, start + 1, start + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(let(split_words(text), sorted_trigrams), count_covered_words)


# Text metrics by name. The input text is never null.
METRICS: dict[str, Callable[[Column], Column]] = {
    "n_chars": F.length,
    "n_words": count_words,
    "word_chars": _length_without(f"{SPACE}+"),
    "n_letters": _length_without(r"[^\p{L}\p{M}]+"),
    "n_capitals": _length_without(r"\P{Lu}+"),
    "n_symbols": _count_matches(r"[#*$%&|<>]"),
    "n_lines": lambda text: F.size(_lines_with_words(text)),
    "n_dup_lines": _count_duplicate_lines,
    "n_repeat_words": _count_repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """A named quality check. `rejects` takes the metrics in `measures`, in order, and is true for failing documents."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]

    def applied(self, get_metric: Callable[[str], Column]) -> Column:
        """Build the rejection condition, resolving each metric by name with `get_metric`."""
        return self.rejects(*map(get_metric, self.measures))


TOO_SHORT = Rule("too_short", ("n_words",), lambda words: words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases",
    ("n_repeat_words", "n_words"),
    lambda repeats, words: 2 * repeats > words,
)
PROSE_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda repeats, lines: 2 * repeats > lines,
    ),
    Rule(
        "many_symbols",
        ("n_symbols", "n_chars"),
        lambda symbols, chars: 25 * symbols > chars,
    ),
    Rule(
        "few_letters",
        ("n_letters", "word_chars"),
        lambda letters, chars: 2 * letters < chars,
    ),
    Rule(
        "mostly_capitals",
        ("n_capitals", "n_letters"),
        lambda capitals, letters: 2 * capitals > letters,
    ),
    Rule(
        "overlong_words",
        ("word_chars", "n_words"),
        lambda chars, words: chars > 15 * words,
    ),
)


def _compute_metric(name: str) -> Column:
    return METRICS[name](F.coalesce("text", F.lit(""))).cast("long")


def _time_condition(sample_df: DataFrame, condition: Column) -> float:
    start_time = time.perf_counter()
    sample_df.select(condition).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def order_rules_by_efficiency(
    rules: Sequence[Rule], costs: Sequence[float], outcomes: Counter[tuple[bool, ...]]
) -> list[Rule]:
    """Greedily order rules by rejections per unit cost, counting only documents that pass all earlier rules.

    Ties go to the cheaper rule. `outcomes` maps each tuple of per-rule rejection flags to its document count.
    """
    remaining = sorted(range(len(rules)), key=costs.__getitem__)
    ordered_rules = []
    while remaining:
        gains = {
            index: sum(n for flags, n in outcomes.items() if flags[index])
            / costs[index]
            for index in remaining
        }
        best_index = max(gains, key=gains.get)
        outcomes = Counter(
            {flags: n for flags, n in outcomes.items() if not flags[best_index]}
        )
        remaining.remove(best_index)
        ordered_rules.append(rules[best_index])
    return ordered_rules


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    text_column: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> list[Rule]:
    """Order the rules to minimize cost, based on a random sample of about `sample_documents` documents."""
    texts_df = docs.select(F.col(text_column).alias("text"))
    raw_sample_df = texts_df.sample(
        min(1.0, sample_documents / max(texts_df.count(), 1)), seed=0
    )
    # Rebalance into a few files so that task startup overhead does not dominate the timings.
    sample_df = store(raw_sample_df.hint("rebalance"))
    conditions = [rule.applied(_compute_metric).alias(rule.name) for rule in rules]
    outcomes = Counter(
        {
            tuple(row[:-1]): row[-1]
            for row in sample_df.groupBy(*conditions).count().collect()
        }
    )
    overhead = min(_time_condition(sample_df, F.isnull("text")) for _ in range(2))
    costs = [
        max(_time_condition(sample_df, condition) - overhead, _MIN_COST_SECONDS)
        for condition in conditions
    ]
    return order_rules_by_efficiency(rules, costs, outcomes)


def _first_rejecting_rule(
    rules: Sequence[Rule], metrics: Mapping[str, Column]
) -> Column:
    """Return the name of the first rejecting rule. Metrics are computed lazily and reused by later rules."""
    if not rules:
        return F.lit(None).cast("string")
    if name := next((name for name in rules[0].measures if name not in metrics), None):
        return let(
            _compute_metric(name),
            lambda value: _first_rejecting_rule(rules, {**metrics, name: value}),
        )
    return F.when(rules[0].applied(metrics.get), rules[0].name).otherwise(
        _first_rejecting_rule(rules[1:], metrics)
    )


def _apply_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str], text_column: str
) -> DataFrame:
    ordered_rules = order_rules(docs, rules, text_column=text_column)
    metrics_df = pack_columns(docs, text=F.col(text_column)).withColumns(
        {name: _compute_metric(name) for name in report}
    )
    return metrics_df.withColumn(
        "rejected_by",
        _first_rejecting_rule(ordered_rules, {name: F.col(name) for name in report}),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule],
    *,
    report: Sequence[str] = (),
    text_column: str = "text",
) -> DataFrame:
    """Add the metrics listed in `report` and a `rejected_by` column with the first rejecting rule, or null.

    Unreported metrics are computed only when a rule that needs them is reached. Texts are never truncated, and null
    text is treated as empty. A document exactly at a rule's threshold passes. Each row is evaluated on its text
    alone, so ids may be null or duplicated. Existing columns with the same names as the new ones are overwritten and
    all others are preserved. Empty input produces empty output.
    """
    output_columns = {name: F.col(name) for name in (*report, "rejected_by")}
    return unpack_columns(
        _apply_rules(docs, rules, report, text_column), **output_columns
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule], *, text_column: str = "text"
) -> DataFrame:
    """Filter out the rows that `evaluate_quality` rejects, preserving all input columns."""
    return unpack_columns(
        _apply_rules(docs, rules, (), text_column).filter(F.isnull("rejected_by"))
    )
