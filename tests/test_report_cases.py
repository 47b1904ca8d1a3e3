"""Hand-built cases: boundaries, ties, NULLs, and the differences between
each report and its stated-problem variant. All rows are made up for the
tests."""

from __future__ import annotations

from carelake.plans import diseases, geography, insurance, patients
from tests.helpers import D, as_set, tables


def test_age_band_boundaries_and_unknown_birth(spark):
    # Ages at treatment of 5474 and 5475 days, and an unknown birth date.
    t = tables(spark,
               patient=[(1, None, D(2007, 1, 6)), (2, None, D(2007, 1, 5)), (3, None, None)],
               treatment=[(10, D(2022, 1, 1), 1, 1, None), (11, D(2022, 1, 1), 2, 1, None),
                          (12, D(2022, 5, 1), 3, 1, None), (12, D(2022, 5, 1), 3, 1, None)])
    out = dict(as_set(patients.treatments_by_age_band(t)))
    assert out == {"Children": 1, "Youth": 1, None: 1}


def test_gender_ratio_without_women(spark):
    t = tables(spark, person=[(1, "a", None, "male", None), (2, "b", None, "MALE", None)],
               treatment=[(10, D(2021, 1, 1), 1, 7, None), (11, D(2021, 1, 1), 2, 7, None)])
    assert as_set(diseases.disease_gender_ratio(t)) == [(7, 2, 0, None)]


def test_underserved_cities_need_more_than_the_minimum(spark):
    t = tables(spark, address=[(1, None, "A", "AL", None), (2, None, "B", "AL", None)],
               pharmacy=[(1, "P1", 1, 1), (2, "P2", 2, 2)],
               prescription=[(i, 1, i, None) for i in range(100)] + [(1000 + i, 2, i, None) for i in range(101)])
    out = as_set(geography.underserved_cities(t, min_prescriptions=100))
    assert [r[0] for r in out] == ["B"]


def _household(spark, treatments):
    return tables(spark, address=[(1, None, "C", "AL", None)], person=[(1, "a", None, "male", 1)],
                  patient=[(1, None, D(1990, 1, 1))], disease=[(3, "Flu", "x")], treatment=treatments)


def test_one_patient_treated_twice_is_a_household_only_by_treatments(spark):
    t = _household(spark, [(10, D(2021, 1, 1), 1, 3, None), (11, D(2021, 2, 1), 1, 3, None)])
    assert as_set(diseases.household_disease_clusters(t)) == [("Flu", 1)]
    assert as_set(diseases.household_disease_clusters_spec(t)) == []


def _plan_claims(spark):
    # Plan A claimed five times, plan Z once, both of one insurer.
    treatments = [(i, D(2021, 1, 1), 1, 1, i) for i in range(6)]
    claims = [(i, 10, "UA" if i < 5 else "UZ") for i in range(6)]
    return tables(spark, treatment=treatments, claim=claims,
                  insuranceplan=[("UA", "A", 1), ("UZ", "Z", 1)], insurancecompany=[(1, "Ins", None)])


def test_company_plan_extremes_alphabetical_versus_counted(spark):
    t = _plan_claims(spark)
    assert as_set(insurance.company_plan_extremes(t)) == [("Ins", "Z", "A")]
    assert as_set(insurance.company_plan_extremes_spec(t)) == [("Ins", "A", "Z")]


def test_two_claimed_plans_are_both_most_claimed(spark):
    t = _plan_claims(spark)
    assert as_set(insurance.plan_claim_extremes(t), "planName", "status") == [
        ("A", "Most Claimed"), ("Z", "Most Claimed")]


def test_female_cohorts(spark):
    t = tables(spark, person=[(1, "a", None, "female", None), (2, "b", None, "Female", None)],
               patient=[(1, None, D(1960, 5, 5)), (2, None, D(2010, 5, 5))])
    assert as_set(patients.patient_cohorts(t), "patientID", "cohort") == [(1, "YoungFemale"), (2, None)]
    assert as_set(patients.patient_cohorts_spec(t), "patientID", "cohort") == [(1, "ElderFemale"), (2, "YoungFemale")]


def test_unclaimed_share_counts_empty_addresses_only_in_the_join_chain_form(spark):
    t = tables(spark, address=[(1, None, "C", "AL", None), (2, None, "C", "AL", None)],
               person=[(1, "a", None, "male", 1)], patient=[(1, None, D(1990, 1, 1))],
               treatment=[(10, D(2021, 1, 1), 1, 3, None)])
    assert as_set(geography.state_unclaimed_share(t)) == [("AL", 1, 2, 200.0)]
    assert as_set(geography.state_unclaimed_share_spec(t)) == [("AL", 1, 1, 100.0)]


def test_tied_extremes_give_every_pair(spark):
    treatments = [(i, D(2022, 1, 1), 1, d, None) for i, d in enumerate([1, 1, 2, 2, 3, 4])]
    t = tables(spark, address=[(1, None, "C", "AL", None)], person=[(1, "a", None, "male", 1)],
               patient=[(1, None, D(1990, 1, 1))], treatment=treatments)
    assert as_set(diseases.state_disease_extremes(t)) == [("AL", 1, 3), ("AL", 1, 4), ("AL", 2, 3), ("AL", 2, 4)]


def test_city_patient_share_minimum(spark):
    people = [(i, "p", None, "male", 1) for i in range(10)]
    t = tables(spark, address=[(1, None, "C", "AL", None)], person=people,
               patient=[(i, None, None) for i in range(9)])
    assert as_set(geography.city_patient_share(t)) == []
    assert as_set(geography.city_patient_share_spec(t)) == [("C", 10, 9, 90.0)]


def test_disease_claim_level_rounds_the_mean(spark):
    # Two diseases with 2 and 3 claims: mean 2.5 rounds to 3, so both are lower.
    treatments = [(i, D(2021, 1, 1), 1, 1 if i < 2 else 2, i) for i in range(5)]
    t = tables(spark, disease=[(1, "A", "x"), (2, "B", "y"), (3, "C", "z")], treatment=treatments,
               claim=[(i, 1, "U") for i in range(5)])
    assert {r[1] for r in as_set(diseases.disease_claim_level(t))} == {"claimed lower than average"}


def test_gender_report_tie(spark):
    t = tables(spark, disease=[(1, "A", "x")],
               person=[(1, "a", None, "male", None), (2, "b", None, "female", None)],
               treatment=[(10, D(2021, 1, 1), 1, 1, None), (11, D(2021, 1, 1), 2, 1, None)])
    assert as_set(diseases.disease_gender_report(t))[0][3] == "male"
    assert as_set(diseases.disease_gender_report_spec(t))[0][3] == "same"


def test_city_entity_counts_multiply_only_in_the_join_chain_form(spark):
    t = tables(spark, address=[(1, None, "C", "AL", None)],
               person=[(1, "a", None, "male", 1), (2, "b", None, "male", 1)], pharmacy=[(1, "P", 1, 1)])
    assert as_set(geography.city_entity_counts(t)) == [("C", 2, 0, 2)]
    assert as_set(geography.city_entity_counts_spec(t)) == [("C", 2, 0, 1)]


def test_treated_count_matches_names_without_case(spark):
    t = tables(spark, address=[(1, None, "C", "AL", None)], person=[(1, "a", None, "male", 1)],
               disease=[(1, "Cancer", "x")],
               treatment=[(10, D(2021, 1, 1), 1, 1, None), (11, D(2021, 6, 1), 1, 1, None)])
    assert as_set(diseases.treated_count(t, disease_name="cancer")) == [("cancer", "C", 2021, 2)]
    assert as_set(diseases.treated_count_spec(t, disease_name="CANCER")) == [("cancer", "C", 2021, 1)]
