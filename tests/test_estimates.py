"""Check that sketches and samples stay within their error bounds, using exact results from DuckDB."""

import pytest

from tests.brute_force import reference_trimmed_stats
from tests.comparison import assert_rows_equal, run_sql, to_tuples
from wardhouse.plain_sql import build_statement
from wardhouse.quality.monitoring import MONITORED_KEYS
from wardhouse.quality.queries import approx_heavy_keys
from wardhouse.reports import queries


@pytest.fixture
def exact(awkward_folder):
    """Return a function that runs SQL in DuckDB, expanding each `{name}` placeholder to a silver model."""
    models = {
        name: f"({build_statement(name)})"
        for name in ("stg_patients", "stg_appointments", "stg_lab_results")
    }
    return lambda sql: to_tuples(run_sql(sql.format(**models), awkward_folder))


def test_approx_active_patients_within_five_percent(spark, awkward_folder, exact):
    expected = exact("""
        SELECT state, kind, date_trunc(kind, scheduled_at)::DATE, count(*), count(DISTINCT patient_id)
        FROM {stg_appointments} JOIN {stg_patients} USING (patient_id), unnest(['month', 'quarter', 'year']) k (kind)
        WHERE scheduled_at IS NOT NULL GROUP BY ALL""")
    estimates = {
        row[:4]: row[4]
        for row in to_tuples(queries.approx_active_patients(spark, awkward_folder))
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4], rel=0.05, abs=2) for row in expected
    }


def test_approx_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, awkward_folder, exact
):
    groups = exact("""
        SELECT test_name, unit, date_trunc('month', collected_at)::DATE, list(result_value)
        FROM {stg_lab_results} WHERE isfinite(result_value) GROUP BY ALL""")
    estimates = {
        row[:3]: row[3:]
        for row in to_tuples(queries.approx_lab_quantiles(spark, awkward_folder))
    }
    assert len(estimates) == len(groups)
    for *group_key, values in groups:
        count, *quantiles = estimates[tuple(group_key)]
        assert count == len(values)
        for probability, estimate in zip((0.05, 0.5, 0.95), quantiles, strict=True):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.01) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.01) * count
            )


def test_approx_heavy_keys_finds_all_heavy_hitters_and_no_rare_keys(
    spark, awkward_folder, exact
):
    heavy_keys = to_tuples(approx_heavy_keys(spark, awkward_folder))
    for table, column in [
        (table.name, column)
        for table, columns in MONITORED_KEYS.items()
        for column in columns
    ]:
        counts = dict(
            exact(f"SELECT trim({column}), count(*) FROM {table} GROUP BY ALL")
        )
        total = sum(counts.values())
        counts.pop(None)
        estimates = {
            key: estimate
            for *source, key, estimate in heavy_keys
            if source == [table, column]
        }
        assert {
            key for key, count in counts.items() if count >= total / 100
        } <= estimates.keys()
        assert all(
            counts[key] >= total / 200 >= abs(estimate - counts[key])
            for key, estimate in estimates.items()
        )


def test_chart_review_sample_size_and_weight_per_provider(spark, awkward_folder, exact):
    eligible = exact("""
        SELECT provider_name, list(appointment_id) FROM {stg_appointments}
        WHERE status = 'completed' AND appointment_id IS NOT NULL GROUP BY ALL""")
    sample = to_tuples(queries.chart_review_sample(spark, awkward_folder))
    assert len(sample) == sum(min(len(ids), 20) for _, ids in eligible)
    for provider, ids in eligible:
        weights_by_id = {row[0]: row[-1] for row in sample if row[1] == provider}
        assert weights_by_id.keys() <= set(ids)
        assert list(weights_by_id.values()) == [len(ids) / len(weights_by_id)] * min(
            len(ids), 20
        )


def test_empirical_ranges_match_reference_implementation(spark, awkward_folder, exact):
    groups = exact("""
        SELECT test_name, unit, list(result_value) FROM {stg_lab_results}
        WHERE isfinite(result_value) AND test_name IS NOT NULL GROUP BY ALL""")
    expected = []
    for test_name, unit, values in groups:
        *counts, mean, stddev = reference_trimmed_stats(values)
        bounds = (
            (None, None)
            if stddev is None
            else (mean - 1.96 * stddev, mean + 1.96 * stddev)
        )
        expected.append((test_name, unit, *counts, mean, stddev, *bounds))
    assert_rows_equal(queries.lab_empirical_ranges(spark, awkward_folder), expected)
