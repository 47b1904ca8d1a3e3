"""Reports per state and per city: claim ratios, coverage, entity counts,
pharmacy supply and state recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.plans.paths import resident_treatment_counts, residents, treatment_counts
from carelake.sources.tables import CareTables

_RESIDENCE_SQL = """
SELECT t.*, pa.dob, pe.gender, a.addressID, a.city, a.state
FROM (SELECT DISTINCT * FROM treatment) t JOIN patient pa ON t.patientID = pa.patientID
JOIN person pe ON pe.personID = t.patientID JOIN address a ON a.addressID = pe.addressID
"""


def _claim_flags(t: CareTables, where=None) -> DataFrame:
    """Per patient: treatments ``n`` and those without a claim number ``u``."""
    base = t.treatments("patientID", "claimID", where=where).where(F.col("patientID").isNotNull())
    return base.groupBy("patientID").agg(
        F.count(F.lit(1)).alias("n"), F.count("claimID").alias("c"),
        F.count_if(F.col("claimID").isNull()).alias("u"))


def state_claim_ratio(t: CareTables, start: str | dt.date = "2021-04-01",
                      end: str | dt.date = "2022-03-31") -> DataFrame:
    """Per state, treatments per claimed treatment within a date range."""
    per_patient = _claim_flags(t, C.between_dates("date", start, end))
    return (per_patient.join(residents(t), "patientID").groupBy("state")
            .agg(C.ratio(F.sum("n"), F.sum("c")).alias("ratio")))


STATE_CLAIM_RATIO_SQL = f"""
SELECT state, count(*) / nullif(count(claimID), 0) AS ratio FROM ({_RESIDENCE_SQL}) r
WHERE date BETWEEN DATE '2021-04-01' AND DATE '2022-03-31' GROUP BY state
"""


def _people_per_address(t: CareTables) -> DataFrame:
    """Per address: its persons and how many of them are patients.

    Counted on the person side before meeting the address table, so an
    address housing a large share of the people is one row at the join.
    person and patient hold one row per ID, so these counts are distinct.
    """
    patient = t.patient.select(F.col("patientID").alias("personID"), F.lit(1).alias("_is_patient"))
    return (t.person.select("personID", "addressID").where(F.col("addressID").isNotNull())
            .join(patient, "personID", "left")
            .groupBy("addressID").agg(F.count(F.lit(1)).alias("people"),
                                      F.count("_is_patient").alias("patients")))


def state_person_patient_ratio(t: CareTables) -> DataFrame:
    """Per state, persons, patients and persons per patient; states without
    people are kept."""
    rows = t.address.select("addressID", "state").join(_people_per_address(t), "addressID", "left")
    return (rows.groupBy("state").agg(F.coalesce(F.sum("people"), F.lit(0)).cast("long").alias("persons"),
                                      F.coalesce(F.sum("patients"), F.lit(0)).cast("long").alias("patients"))
            .withColumn("ratio", C.ratio("persons", "patients")))


def state_unclaimed_share(t: CareTables) -> DataFrame:
    """Per state, treatments, unclaimed rows and their percentage, counted
    as a chain of left joins from address counts them: an address
    without people, a person without a patient row and a patient without
    treatments each add one unclaimed row, so the share can exceed 100.

    The same numbers are built bottom-up: treatments per patient, then per
    person, then per address, and only then joined to address, so no single
    person or address becomes a hot join key. The claim table, joined on its
    key after de-duplication, can neither add nor remove rows and is left out.
    """
    per_patient = _claim_flags(t)
    patient = t.patient.select(F.col("patientID").alias("personID"), F.lit(1).alias("_is_patient"))
    per_person = (t.person.select("personID", "addressID").where(F.col("addressID").isNotNull())
                  .join(patient, "personID", "left")
                  .join(per_patient.withColumnRenamed("patientID", "personID"), "personID", "left"))
    treated = F.col("_is_patient").isNotNull() & F.col("n").isNotNull()
    per_address = per_person.groupBy("addressID").agg(
        F.sum(F.when(treated, F.col("n")).otherwise(0)).alias("treatments"),
        F.sum(F.when(treated, F.col("u")).otherwise(1)).alias("unclaimed"))
    rows = t.address.select("addressID", "state").join(per_address, "addressID", "left")
    return (rows.groupBy("state").agg(
        F.coalesce(F.sum("treatments"), F.lit(0)).cast("long").alias("treatments"),
        F.sum(F.coalesce(F.col("unclaimed"), F.lit(1))).cast("long").alias("unclaimed"))
        .withColumn("pct", C.percent("unclaimed", "treatments")))


def state_unclaimed_share_spec(t: CareTables) -> DataFrame:
    """Per state, residents' treatments, those without a claim and the share."""
    per_patient = _claim_flags(t)
    return (per_patient.join(residents(t), "patientID").groupBy("state")
            .agg(F.sum("n").cast("long").alias("treatments"), F.sum("u").cast("long").alias("unclaimed"))
            .withColumn("pct", C.percent("unclaimed", "treatments")))


STATE_UNCLAIMED_SHARE_SPEC_SQL = f"""
SELECT state, count(*) AS treatments, count(*) FILTER (WHERE claimID IS NULL) AS unclaimed,
       100.0 * count(*) FILTER (WHERE claimID IS NULL) / count(*) AS pct
FROM ({_RESIDENCE_SQL}) r GROUP BY state
"""


def _city_people(t: CareTables) -> DataFrame:
    per_address = _people_per_address(t)
    return (per_address.join(t.address.select("addressID", "city"), "addressID")
            .groupBy("city").agg(F.sum("people").cast("long").alias("people"),
                                 F.sum("patients").cast("long").alias("patients")))


def city_patient_share(t: CareTables, minimum: int = 10) -> DataFrame:
    """Share of registered people who are patients, for cities where both
    counts reach the minimum."""
    return (_city_people(t).where((F.col("people") >= minimum) & (F.col("patients") >= minimum))
            .withColumn("pct", C.percent("patients", "people")))


_CITY_PEOPLE_SQL = """
SELECT a.city, count(pe.personID) AS people, count(pa.patientID) AS patients,
       100.0 * count(pa.patientID) / count(pe.personID) AS pct
FROM person pe LEFT JOIN patient pa ON pe.personID = pa.patientID
JOIN address a ON a.addressID = pe.addressID GROUP BY a.city
"""

CITY_PATIENT_SHARE_SQL = f"SELECT * FROM ({_CITY_PEOPLE_SQL}) WHERE people >= 10 AND patients >= 10"


def city_patient_share_spec(t: CareTables, minimum: int = 10) -> DataFrame:
    """Share of registered people who are patients, for cities with at least
    the minimum number of people."""
    return (_city_people(t).where(F.col("people") >= minimum)
            .withColumn("pct", C.percent("patients", "people")))


CITY_PATIENT_SHARE_SPEC_SQL = f"SELECT * FROM ({_CITY_PEOPLE_SQL}) WHERE people >= 10"


def _entities_per_address(t: CareTables) -> DataFrame:
    """Per address: its city and the numbers of people, insurers and pharmacies."""
    def per_address(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("addressID").isNotNull()).groupBy("addressID").agg(
            F.count(F.lit(1)).alias(name))

    return (t.address.select("addressID", "city")
            .join(per_address(t.person, "p"), "addressID", "left")
            .join(per_address(t.insurancecompany, "i"), "addressID", "left")
            .join(per_address(t.pharmacy, "h"), "addressID", "left")
            .fillna(0, ["p", "i", "h"]))


def city_entity_counts(t: CareTables) -> DataFrame:
    """Per city, people, insurers and pharmacies as one chain of left joins on
    address counts them, so entities sharing an address multiply.

    The chain's row counts are computed from per-address counts: an address
    with p people, i insurers and h pharmacies yields p*max(i,1)*max(h,1)
    joined rows with a person, and so on. The same numbers, without ever
    forming the multiplied rows.
    """
    e = _entities_per_address(t)

    def at_least_one(c: str):
        return F.greatest(F.col(c), F.lit(1))

    return e.groupBy("city").agg(
        F.sum(F.col("p") * at_least_one("i") * at_least_one("h")).cast("long").alias("people"),
        F.sum(F.col("i") * at_least_one("p") * at_least_one("h")).cast("long").alias("insurers"),
        F.sum(F.col("h") * at_least_one("p") * at_least_one("i")).cast("long").alias("pharmacies"))


def city_entity_counts_spec(t: CareTables) -> DataFrame:
    """Per city, people, insurers and pharmacies each counted on its own."""
    e = _entities_per_address(t)
    return e.groupBy("city").agg(F.sum("p").cast("long").alias("people"),
                                 F.sum("i").cast("long").alias("insurers"),
                                 F.sum("h").cast("long").alias("pharmacies"))


CITY_ENTITY_COUNTS_SPEC_SQL = """
SELECT a.city,
  count(*) FILTER (WHERE k = 'p') AS people, count(*) FILTER (WHERE k = 'i') AS insurers,
  count(*) FILTER (WHERE k = 'h') AS pharmacies
FROM address a LEFT JOIN (
  SELECT addressID, 'p' AS k FROM person UNION ALL SELECT addressID, 'i' FROM insurancecompany
  UNION ALL SELECT addressID, 'h' FROM pharmacy) e ON a.addressID = e.addressID
GROUP BY a.city
"""


def underserved_cities(t: CareTables, min_prescriptions: int = 100, k: int = 3) -> DataFrame:
    """The k cities with the fewest pharmacies per prescription among cities
    with more than ``min_prescriptions`` prescriptions; ties by city name."""
    per_pharmacy = (t.prescriptions("pharmacyID").where(F.col("pharmacyID").isNotNull())
                    .groupBy("pharmacyID").agg(F.count(F.lit(1)).alias("n")))
    # Few addresses hold a pharmacy; only those take part in the join.
    per_address = (t.pharmacy.select("pharmacyID", "addressID").join(per_pharmacy, "pharmacyID", "left")
                   .groupBy("addressID").agg(F.count(F.lit(1)).alias("pharmacies"), F.sum("n").alias("n")))
    cities = (t.address.select("addressID", "city").join(per_address, "addressID").groupBy("city")
              .agg(F.sum("pharmacies").cast("long").alias("pharmacies"),
                   F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("prescriptions"))
              .where(F.col("prescriptions") > min_prescriptions)
              .withColumn("ratio", C.ratio("pharmacies", "prescriptions")))
    return cities.orderBy(F.col("ratio").asc(), F.col("city").asc_nulls_first()).limit(k)


UNDERSERVED_CITIES_SQL = """
WITH c AS (
  SELECT a.city, count(DISTINCT ph.pharmacyID) AS pharmacies, count(pr.prescriptionID) AS prescriptions
  FROM address a LEFT JOIN pharmacy ph ON a.addressID = ph.addressID
  LEFT JOIN (SELECT DISTINCT prescriptionID, pharmacyID FROM prescription) pr ON pr.pharmacyID = ph.pharmacyID
  GROUP BY a.city HAVING count(pr.prescriptionID) > 100)
SELECT city, pharmacies, prescriptions, pharmacies / prescriptions AS ratio FROM c
ORDER BY ratio, city NULLS FIRST LIMIT 3
"""


def _state_patients_insurers(t: CareTables) -> DataFrame:
    states = t.address.where(F.col("state").isNotNull()).select("state").distinct()
    patients = residents(t).groupBy("state").agg(F.count(F.lit(1)).alias("patients"))
    insurers = (t.insurancecompany.select("addressID")
                .join(t.address.select("addressID", "state"), "addressID")
                .groupBy("state").agg(F.count(F.lit(1)).alias("insurers")))
    return (states.join(patients, "state", "left").join(insurers, "state", "left")
            .fillna(0, ["patients", "insurers"]))


def state_recommendation(t: CareTables, state: str | None = None) -> DataFrame:
    """For every state, ``Recommended`` when its patients per insurer (rounded)
    is below the overall patients per insurer (rounded); else not."""
    # Overall figures as scalar subqueries: each is computed once and used
    # as a constant by every task.
    overall = F.round(F.try_divide(t.patient.agg(F.count(F.lit(1))).scalar(),
                                   t.insurancecompany.agg(F.count(F.lit(1))).scalar()))
    per_state = _state_patients_insurers(t)
    if state is not None:
        per_state = per_state.where(F.col("state") == F.lit(state))
    r = F.round(F.try_divide(F.col("patients"), F.col("insurers")))
    rec = F.when(r < overall, "Recommended").otherwise("Not Recommended")
    return per_state.select("state", rec.alias("recommendation"))


_STATE_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT state FROM address WHERE state IS NOT NULL),
p AS (SELECT a.state, count(*) AS patients FROM patient pa JOIN person pe ON pe.personID = pa.patientID
      JOIN address a ON a.addressID = pe.addressID GROUP BY 1),
i AS (SELECT a.state, count(*) AS insurers FROM insurancecompany ic JOIN address a ON a.addressID = ic.addressID GROUP BY 1),
c AS (SELECT s.state, coalesce(p.patients, 0) AS patients, coalesce(i.insurers, 0) AS insurers
      FROM s LEFT JOIN p ON s.state = p.state LEFT JOIN i ON s.state = i.state)
"""

STATE_RECOMMENDATION_SQL = _STATE_COUNTS_SQL + """
SELECT state, CASE WHEN round(patients / nullif(insurers, 0)) <
  (SELECT round((SELECT count(*) FROM patient) / (SELECT count(*) FROM insurancecompany)))
  THEN 'Recommended' ELSE 'Not Recommended' END AS recommendation FROM c
"""


def state_recommendation_spec(t: CareTables) -> DataFrame:
    """For every state: patients, insurers, insurers per patient, the mean of
    the state ratios, and ``Recommended`` when the state is below that mean."""
    per_state = _state_patients_insurers(t).withColumn("ratio", C.ratio("insurers", "patients"))
    mean = per_state.agg(F.avg("ratio")).scalar()
    rec = F.when(F.col("ratio") < mean, "Recommended").otherwise("Not Recommended")
    return per_state.select(
        "state", F.col("patients").cast("long"), F.col("insurers").cast("long"), "ratio",
        mean.alias("avg_ratio"), rec.alias("recommendation"))


STATE_RECOMMENDATION_SPEC_SQL = _STATE_COUNTS_SQL + """,
r AS (SELECT *, insurers / nullif(patients, 0) AS ratio FROM c)
SELECT state, patients, insurers, ratio, (SELECT avg(ratio) FROM r) AS avg_ratio,
  CASE WHEN ratio < (SELECT avg(ratio) FROM r) THEN 'Recommended' ELSE 'Not Recommended' END AS recommendation
FROM r
"""
