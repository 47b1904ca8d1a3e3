"""Patient reports: ages, birth cohorts, repeat patients, claims by gender."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.ranking import rows_at_max
from carelake.plans.paths import treatment_counts
from carelake.sources.tables import CareTables

AS_OF = dt.date(2023, 1, 1)


def treatments_by_age_band(t: CareTables, year: int = 2022) -> DataFrame:
    """Treatments of one year by the patient's age band at treatment.

    age = floor(days from birth to treatment / 365); up to 14 Children,
    15-24 Youth, 25-64 Adult, 65 and over Seniors; an unknown birth date
    forms its own NULL band.
    """
    per_day = treatment_counts(t, ["date"], where=C.in_year("date", year))
    joined = per_day.join(t.patient.select("patientID", "dob"), "patientID")
    age = F.floor(F.datediff("date", "dob") / 365)
    band = (F.when(age <= 14, "Children").when(age <= 24, "Youth")
            .when(age <= 64, "Adult").when(age >= 65, "Seniors"))
    return (joined.groupBy(band.alias("category"))
            .agg(F.sum("n").cast("long").alias("treatments")))


TREATMENTS_BY_AGE_BAND_SQL = """
WITH t AS (SELECT DISTINCT * FROM treatment WHERE year(date) = 2022),
a AS (SELECT floor((t.date - p.dob) / 365) AS age FROM t JOIN patient p ON t.patientID = p.patientID)
SELECT CASE WHEN age <= 14 THEN 'Children' WHEN age <= 24 THEN 'Youth'
            WHEN age <= 64 THEN 'Adult' WHEN age >= 65 THEN 'Seniors' END AS category,
       count(*) AS treatments
FROM a GROUP BY 1
"""


def _treatments_by_birth_date(t: CareTables) -> DataFrame:
    per_patient = treatment_counts(t)
    return (per_patient.join(t.patient.select("patientID", "dob"), "patientID")
            .groupBy("dob").agg(F.sum("n").cast("long").alias("treatments")))


def treatments_by_age(t: CareTables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Treatments by the patient's fractional age today (days / 365).

    Every birth date is its own group; an unknown birth date is one group
    with a NULL age.
    """
    days = F.datediff(F.lit(C.to_date(as_of)), F.col("dob"))
    by_dob = _treatments_by_birth_date(t)
    return (by_dob.groupBy((days / 365.0).alias("age"))
            .agg(F.sum("treatments").cast("long").alias("treatments")))


TREATMENTS_BY_AGE_SQL = """
WITH t AS (SELECT DISTINCT * FROM treatment)
SELECT (DATE '2023-01-01' - p.dob) / 365 AS age, count(*) AS treatments
FROM t JOIN patient p ON t.patientID = p.patientID GROUP BY 1
"""


def treatments_by_age_spec(t: CareTables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Treatments by the patient's age today in whole years, floor(24*days/8766)."""
    days = F.datediff(F.lit(C.to_date(as_of)), F.col("dob"))
    by_dob = _treatments_by_birth_date(t)
    return (by_dob.groupBy(F.floor(days * 24 / 8766).cast("long").alias("age"))
            .agg(F.sum("treatments").cast("long").alias("treatments")))


TREATMENTS_BY_AGE_SPEC_SQL = """
WITH t AS (SELECT DISTINCT * FROM treatment)
SELECT CAST(floor(24 * (DATE '2023-01-01' - p.dob) / 8766) AS BIGINT) AS age, count(*) AS treatments
FROM t JOIN patient p ON t.patientID = p.patientID GROUP BY 1
"""


def _patients_with_person(t: CareTables) -> DataFrame:
    person = t.person.select(F.col("personID").alias("patientID"), "personName", "gender")
    return t.patient.select("patientID", "dob").join(person, "patientID")


def patient_cohorts(t: CareTables) -> DataFrame:
    """Each patient with a gender and birth cohort.

    Men: born 2005 on YoungMale, 1985 on AdultMale, 1970 on MidAgeMale,
    earlier ElderMale. Women get a reversed test on purpose, so the listing
    keeps its established meaning: born
    before 2005 YoungFemale, later NULL.
    """
    y = F.year("dob")
    male = (F.when(y >= 2005, "YoungMale").when(y >= 1985, "AdultMale")
            .when(y >= 1970, "MidAgeMale").when(y.isNotNull(), "ElderMale"))
    female = F.when(y < 2005, "YoungFemale")
    cohort = (F.when(C.is_gender("gender", "male"), male)
              .when(C.is_gender("gender", "female"), female))
    return _patients_with_person(t).select("patientID", "personName", "gender", "dob",
                                           cohort.alias("cohort"))


PATIENT_COHORTS_SQL = """
SELECT pa.patientID, pe.personName, pe.gender, pa.dob,
  CASE WHEN lower(pe.gender) = 'male' THEN
         CASE WHEN year(pa.dob) >= 2005 THEN 'YoungMale' WHEN year(pa.dob) >= 1985 THEN 'AdultMale'
              WHEN year(pa.dob) >= 1970 THEN 'MidAgeMale' WHEN pa.dob IS NOT NULL THEN 'ElderMale' END
       WHEN lower(pe.gender) = 'female' THEN
         CASE WHEN year(pa.dob) < 2005 THEN 'YoungFemale' END
  END AS cohort
FROM patient pa JOIN person pe ON pa.patientID = pe.personID
"""


def cohort_listing(t: CareTables) -> DataFrame:
    """The cohort listing; the same rows as ``patient_cohorts``."""
    return patient_cohorts(t)


COHORT_LISTING_SQL = PATIENT_COHORTS_SQL


def _spec_cohort() -> F.Column:
    band = C.birth_band("dob")
    return (F.when(C.is_gender("gender", "male"), F.concat(band, F.lit("Male")))
            .when(C.is_gender("gender", "female"), F.concat(band, F.lit("Female"))))


def patient_cohorts_spec(t: CareTables) -> DataFrame:
    """Each patient's cohort, with the same four birth bands for both genders."""
    return _patients_with_person(t).select("patientID", "personName", "gender", "dob",
                                           _spec_cohort().alias("cohort"))


PATIENT_COHORTS_SPEC_SQL = """
SELECT pa.patientID, pe.personName, pe.gender, pa.dob,
  CASE WHEN pa.dob IS NULL THEN NULL
       WHEN lower(pe.gender) IN ('male', 'female') THEN
         CASE WHEN year(pa.dob) >= 2005 THEN 'Young' WHEN year(pa.dob) >= 1985 THEN 'Adult'
              WHEN year(pa.dob) >= 1970 THEN 'MidAge' ELSE 'Elder' END
         || CASE WHEN lower(pe.gender) = 'male' THEN 'Male' ELSE 'Female' END
  END AS cohort
FROM patient pa JOIN person pe ON pa.patientID = pe.personID
"""


def cohort_listing_spec(t: CareTables) -> DataFrame:
    """Per disease, the cohorts with the most distinct treated patients; ties kept."""
    pairs = (t.treatments("patientID", "diseaseID")
             .where(F.col("patientID").isNotNull() & F.col("diseaseID").isNotNull())
             .join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
             .select("patientID", "diseaseName").distinct())
    cohorts = _patients_with_person(t).select("patientID", _spec_cohort().alias("cohort"))
    counted = (pairs.join(cohorts, "patientID").where(F.col("cohort").isNotNull())
               .groupBy("diseaseName", "cohort").agg(F.count(F.lit(1)).alias("patients")))
    return rows_at_max(counted, "diseaseName", "patients")


COHORT_LISTING_SPEC_SQL = """
WITH c AS (""" + PATIENT_COHORTS_SPEC_SQL + """),
g AS (SELECT d.diseaseName, c.cohort, count(DISTINCT t.patientID) AS patients
      FROM (SELECT DISTINCT * FROM treatment) t JOIN c ON t.patientID = c.patientID
      JOIN disease d ON t.diseaseID = d.diseaseID
      WHERE c.cohort IS NOT NULL GROUP BY 1, 2)
SELECT diseaseName, cohort, patients FROM g
WHERE patients = (SELECT max(patients) FROM g g2 WHERE g2.diseaseName = g.diseaseName)
"""


def repeat_patients(t: CareTables, as_of: dt.date | str = AS_OF) -> DataFrame:
    """Persons treated more than once, with their count and completed age."""
    repeats = treatment_counts(t, count="treatments").where(F.col("treatments") > 1)
    person = t.person.select(F.col("personID").alias("patientID"), "personName")
    return (repeats.join(person, "patientID").join(t.patient.select("patientID", "dob"), "patientID")
            .select(F.col("patientID").alias("personID"), "personName", "treatments",
                    C.completed_years("dob", C.to_date(as_of)).alias("age")))


REPEAT_PATIENTS_SQL = """
WITH t AS (SELECT DISTINCT * FROM treatment),
c AS (SELECT patientID, count(*) AS treatments FROM t GROUP BY 1 HAVING count(*) > 1)
SELECT pe.personID, pe.personName, c.treatments,
  CAST(floor(((2023 * 10000 + 101) - (year(pa.dob) * 10000 + month(pa.dob) * 100 + day(pa.dob))) / 10000) AS INTEGER) AS age
FROM c JOIN person pe ON pe.personID = c.patientID JOIN patient pa ON pa.patientID = c.patientID
"""


def gender_claim_ratio(t: CareTables) -> DataFrame:
    """Per gender: treatments, those whose claim row exists, and their ratio.

    Persons without treatments still form their gender's row.
    """
    treat = t.treatments("patientID", "claimID").where(F.col("patientID").isNotNull())
    # Unclaimed treatments have no key to join on and would all meet in one task.
    claimed = treat.where(F.col("claimID").isNotNull()).join(t.claims().select("claimID"), "claimID", "left_semi")
    per_patient = (treat.groupBy("patientID").agg(F.count(F.lit(1)).alias("n"))
                   .join(claimed.groupBy("patientID").agg(F.count(F.lit(1)).alias("c")), "patientID", "left"))
    person = t.person.select(F.col("personID").alias("patientID"), "gender")
    return (person.join(per_patient, "patientID", "left").groupBy("gender")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("treatments"),
                 F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("claims"))
            .withColumn("ratio", C.ratio("treatments", "claims")))
