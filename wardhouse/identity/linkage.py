"""Unsupervised probabilistic record linkage using the Fellegi-Sunter (1969) model.

Each field of a record pair is assigned one of five comparison levels. The level frequencies among non-matches
(u probabilities) are measured from the data; those among matches (m probabilities) are fitted by expectation
maximization (EM). Fitting needs only the count of each comparison pattern, of which there are at most 5 ** 5.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.columns import all_not_null
from wardhouse.identity.matching import (
    get_identity_records,
    expand_to_patient_pairs,
    with_person_id,
    nullify_placeholder_emails,
)
from wardhouse.operators.frames import union_all
from wardhouse.operators.joins import Salt, with_group_aggregates, lookup
from wardhouse.operators.pairs import expand_pairs
from wardhouse.operators.similarity import similar_texts
from wardhouse.sources.csv_files import INGESTED_AT
from wardhouse.sources.scratch import materialize
from wardhouse.sources.warehouse import Tables

FIELDS = ["first_name", "last_name", "date_of_birth", "email", "state"]

# Maximum Levenshtein distance for a fuzzy match, per field.
_MAX_EDIT_DISTANCE = {"first_name": 2, "last_name": 2, "email": 2, "state": 0}

# A match on a common value, such as a placeholder birth date, is much weaker evidence than a match on a rare one.
EQUAL, EQUAL_BUT_COMMON, NEAR, DIFFERENT, MISSING = range(5)
_COMMON_VALUE_FRACTION = 0.005
_COMMON_VALUE_COUNT = 10

# Records that match on all columns of any blocking key become candidate pairs. Together, the keys tolerate a name
# change, a change of state, and a birth date that is missing or has one wrong component. `birth` is the date with its
# day and month sorted ascending, so it also tolerates transposing them.
_BLOCKING_KEYS = (
    ("email", "first_name"),
    ("email", "last_name"),
    ("email", "birth"),
    ("full_name", "birth"),
    ("full_name", "birth_year", "birth_month"),
    ("full_name", "birth_year", "birth_day"),
    ("full_name", "birth_month", "birth_day"),
    ("full_name", "state"),
    ("first_name", "birth", "state"),
    ("last_name", "birth", "state"),
)

# Weak prior on the m probabilities of the first four comparison levels, as pseudocounts.
_PRIOR_OUTCOMES = np.array([7.0, 1.0, 1.0, 1.0])
_ITERATIONS = 100


@dataclass(frozen=True)
class LinkageModel:
    """Prior log odds that two random records match, and the match weight of each field and comparison level."""

    prior: float
    weights: np.ndarray

    def probability(self) -> Column:
        """Return a pair's match probability, given its comparison levels in the `FIELDS` columns."""
        field_weights = [
            F.lit(row.tolist())[F.col(field)]
            for field, row in zip(FIELDS, self.weights, strict=True)
        ]
        return 1 / (1 + F.exp(-sum(field_weights, F.lit(self.prior))))


def _date_parts(date_str: Column) -> list[Column]:
    return [extract(date_str.cast("date")) for extract in (F.year, F.month, F.day)]


def _day_month_invariant_key(date_str: Column) -> Column:
    year, month, day = _date_parts(date_str)
    return year * 10_000 + F.least(month, day) * 100 + F.greatest(month, day)


def _is_fuzzy_match(field: str, a: Column, b: Column) -> Column:
    """Check two unequal values for a fuzzy match. Dates match if one part differs or day and month are transposed."""
    if field in _MAX_EDIT_DISTANCE:
        return F.levenshtein(a, b, _MAX_EDIT_DISTANCE[field]) > 0
    equal_parts = sum(
        (left == right).cast("int")
        for left, right in zip(_date_parts(a), _date_parts(b), strict=True)
    )
    return (equal_parts == 2) | (
        _day_month_invariant_key(a) == _day_month_invariant_key(b)
    )


def _compare_fields(common_values: Mapping[str, list[str]]) -> list[Column]:
    """Return one comparison level column per field for the records `a` and `b`."""

    def compare_field(field: str) -> Column:
        a, b = F.col("a")[field], F.col("b")[field]
        return (
            F.when(~all_not_null(a, b), MISSING)
            .when(
                a == b,
                F.when(a.isin(common_values[field]), EQUAL_BUT_COMMON).otherwise(EQUAL),
            )
            .when(_is_fuzzy_match(field, a, b), NEAR)
            .otherwise(DIFFERENT)
        )

    return [compare_field(field).alias(field) for field in FIELDS]


def _with_blocking_keys(records: DataFrame) -> DataFrame:
    """Add `birth`, the hashed blocking keys (`blocks`) and the lowest ID among exact duplicates (`first_equal`)."""
    birth_date = F.col("date_of_birth")
    birth_parts = dict(
        zip(
            ["birth_year", "birth_month", "birth_day"],
            _date_parts(birth_date),
            strict=True,
        )
    )
    key_hashes = [
        F.when(all_not_null(*key), F.xxhash64(F.lit(i), *key))
        for i, key in enumerate(_BLOCKING_KEYS)
    ]
    projected = records.select("patient_id", "full_name", *FIELDS)
    return (
        with_group_aggregates(
            projected,
            FIELDS,
            F.min("patient_id").alias("first_equal"),
            spread_by="patient_id",
        )
        .withColumns(birth_parts | {"birth": _day_month_invariant_key(birth_date)})
        .withColumn("blocks", F.array(*key_hashes))
    )


def _generate_candidate_pairs(keyed_records: DataFrame) -> DataFrame:
    """Generate unique candidate pairs of records `a`, `b`.

    Candidates are all pairs of distinct records that share a block, regardless of its size, or that share a birth
    date and have similar names. An exact duplicate is paired only with the identical record that has the lowest ID.
    """
    record = F.struct("patient_id", "blocks", *FIELDS)
    is_canonical = F.col("patient_id") == F.col("first_equal")
    deduped = keyed_records.filter(is_canonical)
    key_pairs = [
        (F.col("a.blocks")[i], F.col("b.blocks")[i]) for i in range(len(_BLOCKING_KEYS))
    ]
    first_shared_block = F.coalesce(
        *[F.when(key_a == key_b, key_a) for key_a, key_b in key_pairs]
    )

    # Most blocks are singletons. Filter them out using only IDs, so a full record is shuffled once, not once per block.
    memberships = deduped.select(
        F.explode(F.array_compact("blocks")).alias("group"), "patient_id"
    )
    shared_blocks = materialize(
        memberships.groupBy("group").count().filter("count > 1").select("group")
    )
    memberships = lookup(
        memberships, shared_blocks, ["group"], "left_semi", salt=Salt("patient_id")
    )
    patient_blocks = memberships.groupBy("patient_id").agg(
        F.sort_array(F.collect_list("group")).alias("groups")
    )
    # A pair is kept only in its first shared block, so each member needs only its shared blocks before this one.
    member = F.struct(
        "patient_id", F.slice("groups", 1, F.col("place")).alias("blocks"), *FIELDS
    ).alias("member")
    members = deduped.join(patient_blocks, "patient_id").select(
        "*", F.posexplode("groups").alias("place", "group")
    )
    members = materialize(members.select("group", member))
    block_pairs = expand_pairs(
        shared_blocks.select("group", "group").toDF("group_a", "group_b"), members
    )

    eligible = deduped.filter(all_not_null("birth", "full_name"))
    fuzzy_pairs = expand_to_patient_pairs(
        similar_texts(eligible, ["birth"], "full_name", max_edits=2),
        eligible,
        "birth",
        record,
    )
    duplicates = keyed_records.filter(
        ~is_canonical & F.exists("blocks", lambda block: block.isNotNull())
    )
    return union_all(
        [
            block_pairs.filter(~F.arrays_overlap("a.blocks", "b.blocks")).select(
                "a", "b"
            ),
            fuzzy_pairs.filter(first_shared_block.isNull()).select("a", "b"),
            duplicates.select(
                record.withField("patient_id", F.col("first_equal")).alias("a"),
                record.alias("b"),
            ),
        ]
    )


def _compute_value_frequencies(
    records: DataFrame, record_count: int
) -> tuple[dict[str, list[str]], np.ndarray]:
    """Return each field's common values (at most 200) and its u probabilities for equal rare and common values."""
    freq = F.col("count").cast("double")
    is_common = freq > max(record_count * _COMMON_VALUE_FRACTION, _COMMON_VALUE_COUNT)

    def agreement_prob(condition: Column) -> Column:
        agreeing_pairs = F.sum(F.when(condition, freq * (freq - 1)).otherwise(0))
        return (agreeing_pairs + 1) / (F.sum(freq) * (F.sum(freq) - 1) + 3)

    counts = (
        records.unpivot([], FIELDS, "field", "value")
        .filter(F.isnotnull("value"))
        .groupBy("field", "value")
        .count()
    )
    field_stats = counts.groupBy("field").agg(
        F.collect_list(F.when(is_common, F.col("value"))),
        agreement_prob(~is_common),
        agreement_prob(is_common),
    )
    common_values = {field: [] for field in FIELDS}
    equal_probs = np.full((len(FIELDS), 2), 1 / 3)
    for field, values, *probs in field_stats.collect():
        common_values[field], equal_probs[FIELDS.index(field)] = values, probs
    return common_values, equal_probs


def _estimate_fuzzy_match_rates(
    records: DataFrame, record_count: int, comparisons: list[Column]
) -> np.ndarray:
    """Estimate each field's fuzzy match rate among unequal values from randomly sampled record pairs."""
    sample_key = F.xxhash64(F.lit("draw"), "patient_id")
    record = F.struct(*FIELDS)
    random_pairs = records.groupBy(
        F.pmod(F.xxhash64("patient_id"), record_count // 3 + 1)
    ).agg(
        F.min_by(record, sample_key).alias("a"), F.max_by(record, sample_key).alias("b")
    )

    def fuzzy_match_rate(field: str) -> Column:
        return (F.count_if(F.col(field) == NEAR) + 1) / (
            F.count_if(F.col(field).isin(NEAR, DIFFERENT)) + 2
        )

    return np.array(
        random_pairs.select(comparisons).agg(*map(fuzzy_match_rate, FIELDS)).first()
    )


def fit_linkage_model(
    pattern_counts: Mapping[tuple[int, ...], int], u_probs: np.ndarray, n_pairs: int
) -> LinkageModel:
    """Fit the model by EM on candidate counts per comparison pattern. All other pairs are treated as non-matches."""
    counts = np.array(list(pattern_counts.values()), dtype=float)
    one_hot = np.eye(MISSING + 1)[
        np.array(list(pattern_counts), dtype=int).reshape(-1, len(FIELDS))
    ]
    n_matches = counts.sum() / 2
    m_counts = np.tile(_PRIOR_OUTCOMES, (len(FIELDS), 1))
    for _ in range(_ITERATIONS):
        prior = np.log((n_matches + 1) / (n_pairs - n_matches + 1))
        weights = np.zeros((len(FIELDS), MISSING + 1))
        weights[:, :MISSING] = np.log(
            m_counts / m_counts.sum(axis=1, keepdims=True) / u_probs
        )
        expected = counts / (
            1 + np.exp(-prior - np.einsum("pfo,fo->p", one_hot, weights))
        )
        n_matches = expected.sum()
        m_counts = (
            np.einsum("p,pfo->fo", expected, one_hot)[:, :MISSING] + _PRIOR_OUTCOMES
        )
    return LinkageModel(float(prior), weights)


def score_candidates(records: DataFrame) -> DataFrame:
    """Return candidate pairs `a`, `b` with their `match_probability`.

    `records` should be materialized, with all `FIELDS` columns as strings.
    """
    record_count = records.count()
    common_values, equal_probs = _compute_value_frequencies(records, record_count)
    comparisons = _compare_fields(common_values)
    unequal_probs = 1 - equal_probs.sum(axis=1)
    fuzzy_rates = _estimate_fuzzy_match_rates(records, record_count, comparisons)
    u_probs = np.column_stack(
        [equal_probs, unequal_probs * fuzzy_rates, unequal_probs * (1 - fuzzy_rates)]
    )

    ids = [F.col(side)["patient_id"].alias(side) for side in ("a", "b")]
    candidates = materialize(
        _generate_candidate_pairs(materialize(_with_blocking_keys(records))).select(
            *ids, *comparisons
        )
    )
    pattern_counts = {
        tuple(pattern): count
        for *pattern, count in candidates.groupBy(*FIELDS).count().collect()
    }
    model = fit_linkage_model(
        pattern_counts, u_probs, record_count * (record_count - 1) // 2
    )
    return candidates.select("a", "b", model.probability().alias("match_probability"))


def _build_golden_records(clustered: DataFrame) -> DataFrame:
    """Build a `best` struct per person from each field's most frequent value, breaking ties by latest ingestion."""
    value_stats = (
        clustered.unpivot(["person_id", INGESTED_AT], FIELDS, "field", "value")
        .filter(F.isnotnull("value"))
        .groupBy("person_id", "field", "value")
        .agg(F.struct(F.count("*"), F.max(INGESTED_AT), "value").alias("vote"))
    )
    modes = [
        F.max(F.when(F.col("field") == field, F.col("vote")))["value"].alias(field)
        for field in FIELDS
    ]
    return value_stats.groupBy("person_id").agg(F.struct(*modes).alias("best"))


def patient_record_linkage(tables: Tables, threshold: float = 0.9) -> DataFrame:
    """Map each patient ID to a person and a golden record merged from all of that person's registrations.

    Pairs with a probability of at least `threshold` are merged. `match_probability` is the ID's highest candidate
    score, even if it is below the threshold, so that borderline cases can be reviewed manually.
    """
    cleaned = nullify_placeholder_emails(
        materialize(get_identity_records(tables).drop("gender", "signup_at"))
    )
    records = materialize(
        cleaned.withColumn("date_of_birth", F.col("date_of_birth").cast("string"))
    )
    scored_pairs = score_candidates(records)
    clustered = materialize(
        with_person_id(
            records, scored_pairs.filter(F.col("match_probability") >= threshold)
        )
    )
    max_scores = (
        scored_pairs.select(
            F.explode(F.array("a", "b")).alias("patient_id"), "match_probability"
        )
        .groupBy("patient_id")
        .agg(F.max("match_probability").alias("match_probability"))
    )
    merged = lookup(
        clustered,
        _build_golden_records(clustered.filter(F.col("person_size") > 1)),
        ["person_id"],
    )
    golden_fields = [
        F.coalesce(F.col("best")[field], field).alias(field) for field in FIELDS
    ]
    return (
        merged.join(max_scores, "patient_id", "left")
        .select(
            "patient_id",
            "person_id",
            "person_size",
            "match_probability",
            *golden_fields,
        )
        .withColumn("date_of_birth", F.col("date_of_birth").cast("date"))
    )
