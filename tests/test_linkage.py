"""Test record linkage on synthetic patients with known ground-truth identities."""

import random
import string
from collections import Counter
from datetime import date, timedelta

from tests.builders import make_clinic_tables
from wardhouse.identity.linkage import patient_record_linkage


def generate_registrations(num_people: int) -> list[dict]:
    """Generate raw patient rows with IDs `<person>-<registration>`. Every fifth person gets two near-duplicates."""
    rng = random.Random(1)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=7))

    first_names = [random_word() for _ in range(60)]
    last_names = [random_word() for _ in range(150)]
    rows = []
    for person_id in range(num_people):
        person = {
            "first_name": rng.choice(first_names),
            "last_name": rng.choice(last_names),
            "date_of_birth": str(date(1950, 1, 1) + timedelta(rng.randrange(18000))),
            "state": rng.choice(["AA", "AA", "BB", "CC", "DD"]),
            "email": (
                "desk@example.test"
                if person_id % 7 == 0
                else f"{random_word()}@example.test"
            ),
        }
        if person_id % 5 and person_id % 3 == 0:
            person["date_of_birth"] = "1900-01-01"
        year, month, day = person["date_of_birth"].split("-")
        perturbations = [
            {"first_name": person["first_name"][:-1]},
            {"last_name": rng.choice(last_names)},
            {"last_name": "x" + person["last_name"], "email": None},
            {"date_of_birth": None},
            {"date_of_birth": f"{year}-{day}-{month}", "email": person["email"][1:]},
            {"state": "ZZ", "email": f"{random_word()}@example.test"},
        ]
        variants = [{}, *rng.sample(perturbations, 2)] if person_id % 5 == 0 else [{}]
        rows += [
            person | overrides | {"patient_id": f"{person_id}-{n}"}
            for n, overrides in enumerate(variants)
        ]
    return rows


def count_pairs_within_groups(group_labels) -> int:
    return sum(size * (size - 1) // 2 for size in Counter(group_labels).values())


def test_links_and_merges_duplicate_registrations(spark):
    rows = generate_registrations(2000)
    typo = {
        "first_name": "Adelheid",
        "last_name": "Quarrington",
        "email": "aq@example.test",
    }
    rows += [
        typo | {"patient_id": "typo-0", "state": "AA", "first_name": "Adelhied"},
        typo | {"patient_id": "typo-1", "state": "BB", "load": 2},
        typo | {"patient_id": "typo-2", "state": None, "email": None, "load": 3},
    ]
    # The first same-name record is a different person, but it falls in every block that the other two share.
    same_name = {"first_name": "Odile", "last_name": "Vasterling", "state": "CC"}
    swapped = {"first_name": "Bram", "last_name": "Okonedo"}
    rows += [
        same_name
        | {
            "patient_id": "another-0",
            "date_of_birth": "1951-11-23",
            "email": "someone@else.test",
        },
        same_name
        | {
            "patient_id": "pair-0",
            "date_of_birth": "1984-02-17",
            "email": "odile.v@example.test",
        },
        same_name
        | {
            "patient_id": "pair-1",
            "date_of_birth": None,
            "email": "odilev@example.test",
        },
        swapped
        | {
            "patient_id": "swap-0",
            "date_of_birth": "1980-03-04",
            "email": "bram.o@example.test",
        },
        swapped
        | {
            "patient_id": "swap-1",
            "date_of_birth": "1980-04-03",
            "email": "bramo@example.test",
            "state": "AA",
        },
    ]
    linked = {
        row.patient_id: row
        for row in patient_record_linkage(
            make_clinic_tables(spark, patients=rows)
        ).collect()
    }
    assert len(linked) == len(rows)

    ground_truth = {patient_id: patient_id.partition("-")[0] for patient_id in linked}
    true_positives = count_pairs_within_groups(
        (ground_truth[key], row.person_id) for key, row in linked.items()
    )
    assert (
        true_positives
        / count_pairs_within_groups(row.person_id for row in linked.values())
        >= 0.98
    )
    assert true_positives / count_pairs_within_groups(ground_truth.values()) >= 0.9

    assert [linked[key].person_id for key in ("another-0", "pair-1", "swap-1")] == [
        "another-0",
        "pair-0",
        "swap-0",
    ]
    golden_record = linked["typo-2"]
    assert (golden_record.person_id, golden_record.person_size) == ("typo-0", 3)
    assert (golden_record.first_name, golden_record.email, golden_record.state) == (
        "Adelheid",
        "aq@example.test",
        "BB",
    )


def test_unmatched_patient_forms_singleton_cluster(spark):
    (row,) = patient_record_linkage(
        make_clinic_tables(spark, patients=[{}, {"patient_id": None}])
    ).collect()
    assert (row.person_id, row.person_size, row.match_probability) == ("P1", 1, None)
