"""Tests for duplicate patient registration matching. All patient data is synthetic."""

from __future__ import annotations

from itertools import combinations
from random import Random
from string import ascii_lowercase

from tests.support import day, rows, table
from wardmill.identity.matching import match_registrations, run_registration_matching
from wardmill.sources.schemas import PATIENTS

NUM_PEOPLE = 3000
NUM_DUPLICATES = 180


def make_registrations():
    rng = Random(5)

    def random_word():
        return "".join(rng.choices(ascii_lowercase, k=7)).title()

    first_names = [random_word() for _ in range(150)]
    last_names = [random_word() for _ in range(600)]
    patients = [
        {
            "patient_id": key,
            "mrn": f"M-{rng.randrange(10**8)}",
            "first_name": rng.choice(first_names),
            "last_name": rng.choice(last_names),
            "date_of_birth": day(-rng.randrange(8000)),
            "gender": rng.choice("FM"),
            "zip_code": f"{rng.randrange(200) * 457:05d}",
        }
        for key in range(NUM_PEOPLE)
    ]
    # Simulate an MRN collision between two unrelated patients.
    patients[-1]["mrn"] = patients[-2]["mrn"]
    corruptions = [
        lambda patient: {"mrn": random_word(), "last_name": patient["last_name"][:-1]},
        lambda patient: {"mrn": None, "first_name": "X" + patient["first_name"][1:]},
        lambda patient: {
            "mrn": patient["mrn"].lower() + " ",
            "last_name": random_word(),
        },
        lambda patient: {
            "mrn": random_word(),
            "zip_code": None,
            "last_name": patient["last_name"].upper(),
        },
        lambda patient: {"date_of_birth": None, "zip_code": "99999"},
        lambda patient: {
            "mrn": None,
            "first_name": patient["first_name"][1:],
            "last_name": patient["last_name"] + "e",
        },
    ]
    duplicates = [
        {
            **patient,
            "patient_id": NUM_PEOPLE + key,
            **corruptions[key % len(corruptions)](patient),
        }
        for key, patient in enumerate(patients[:NUM_DUPLICATES])
    ]
    return patients + duplicates


def test_matches_injected_duplicates_but_not_unrelated_patients(spark):
    scored_df = match_registrations(table(spark, PATIENTS, make_registrations()))
    matched_pairs = set(
        rows(scored_df.filter("decision = 'match'"), "patient_id", "other_patient_id")
    )
    expected_pairs = {(key, NUM_PEOPLE + key) for key in range(NUM_DUPLICATES)}
    assert len(matched_pairs & expected_pairs) >= 0.97 * len(
        matched_pairs | expected_pairs
    )
    assert not scored_df.filter("decision = 'distinct'").isEmpty()


def test_shared_placeholder_mrn_causes_no_pair_explosion_or_false_matches(
    spark, as_if_large
):
    patients = [
        {**patient, "mrn": "X-0"} if patient["patient_id"] % 3 == 0 else patient
        for patient in make_registrations()
    ]
    scored_df = match_registrations(table(spark, PATIENTS, patients[:NUM_PEOPLE]))
    assert scored_df.count() < NUM_PEOPLE // 100
    assert scored_df.filter("decision = 'match'").isEmpty()


def test_mistyped_duplicates_match_pairwise_despite_unrelated_patient_in_block(spark):
    shared_fields = {"date_of_birth": day(-9000), "zip_code": "12345", "gender": "F"}
    identifiers = [("Q-777", "Olga", "Stranger"), ("M-1234567", "Maria", "Novak")]
    identifiers += [("M-1234568", "Marja", "Nowak"), ("M-1234569", "Naria", "Novac")]
    block_records = [
        {
            "patient_id": key,
            "mrn": mrn,
            "first_name": first_name,
            "last_name": last_name,
            **shared_fields,
        }
        for key, (mrn, first_name, last_name) in enumerate(identifiers, 9000)
    ]
    scored_df = match_registrations(
        table(spark, PATIENTS, make_registrations() + block_records)
    )
    matched_pairs = rows(
        scored_df.filter("decision = 'match' AND patient_id >= 9000"),
        "patient_id",
        "other_patient_id",
    )
    assert matched_pairs == [(9001, 9002), (9001, 9003), (9002, 9003)]


def test_large_block_is_fully_scored_and_exact_duplicates_pair_only_with_first_record(
    spark, as_if_large
):
    shared_fields = {"first_name": "Kim", "last_name": "Lee", "zip_code": "12345"}
    patients = [
        {"patient_id": key, "date_of_birth": day(-400 * min(key, 49)), **shared_fields}
        for key in range(150)
    ]
    pairs = rows(
        match_registrations(table(spark, PATIENTS, patients)),
        "patient_id",
        "other_patient_id",
    )
    assert pairs == [
        *combinations(range(50), 2),
        *((49, key) for key in range(50, 150)),
    ]


def test_empty_input_returns_no_pairs(spark, empty_dir):
    assert run_registration_matching(spark, empty_dir).isEmpty()
