"""Gender rollups per state and per disease.

Each rollup or cube runs over treatment counts already reduced per patient,
so the grouping-set expansion multiplies a small table instead of the
treatments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.rollup import labelled_totals
from carelake.plans.paths import resident_treatment_counts, treatment_counts
from carelake.sources.tables import CareTables


def state_gender_rollup(t: CareTables, disease_id: int = 8) -> DataFrame:
    """Treatments for one disease by residents' state and gender, with state
    subtotals and a grand total labelled ``Total``."""
    rows = resident_treatment_counts(t, where=F.col("diseaseID") == F.lit(disease_id))
    return labelled_totals(rows.rollup("state", "gender"), ["state", "gender"],
                           F.sum("n").cast("long").alias("treatments"))


_RESIDENCE_SQL = """
(SELECT t.*, pe.gender, a.state FROM (SELECT DISTINCT * FROM treatment) t
 JOIN patient pa ON t.patientID = pa.patientID JOIN person pe ON pe.personID = t.patientID
 JOIN address a ON a.addressID = pe.addressID)
"""

STATE_GENDER_ROLLUP_SQL = f"""
SELECT CASE WHEN grouping(state) = 1 THEN 'Total' ELSE state END AS state,
  CASE WHEN grouping(gender) = 1 THEN 'Total' ELSE gender END AS gender, count(*) AS treatments
FROM {_RESIDENCE_SQL} WHERE diseaseID = 8 GROUP BY ROLLUP (state, gender) HAVING count(*) > 0
"""


def state_gender_rollup_spec(t: CareTables, disease_id: int = 8) -> DataFrame:
    """Distinct people treated for one disease by state and gender, with
    state, gender and grand totals. Each patient is one row after the
    per-patient reduction, so counting rows counts distinct people in every
    grouping set."""
    rows = resident_treatment_counts(t, where=F.col("diseaseID") == F.lit(disease_id))
    return labelled_totals(rows.cube("state", "gender"), ["state", "gender"],
                           F.count(F.lit(1)).alias("people"))


STATE_GENDER_ROLLUP_SPEC_SQL = f"""
SELECT CASE WHEN grouping(state) = 1 THEN 'Total' ELSE state END AS state,
  CASE WHEN grouping(gender) = 1 THEN 'Total' ELSE gender END AS gender, count(DISTINCT patientID) AS people
FROM {_RESIDENCE_SQL} WHERE diseaseID = 8 GROUP BY CUBE (state, gender) HAVING count(*) > 0
"""


def _patient_gender_counts(t: CareTables, where=None) -> DataFrame:
    counts = treatment_counts(t, ["diseaseID"], where=where)
    gender = (t.patient.select("patientID")
              .join(t.person.select(F.col("personID").alias("patientID"), "gender"), "patientID"))
    return counts.join(gender, "patientID")


def disease_gender_rollup(t: CareTables) -> DataFrame:
    """Treatments per disease and patient gender over all years, with a
    ``Total`` row per disease. The rollup's grand total and rows of unknown
    diseases fall away at the join to disease."""
    rolled = (_patient_gender_counts(t).rollup("diseaseID", "gender")
              .agg(F.sum("n").cast("long").alias("treatments"), F.grouping("gender").alias("_g")))
    named = rolled.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
    gender = F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("gender"))
    return named.select("diseaseName", gender.alias("gender"), "treatments")


def disease_gender_rollup_spec(t: CareTables, year: int = 2022) -> DataFrame:
    """Treatments of one year per disease and gender, with totals per disease,
    per gender and overall."""
    rows = (_patient_gender_counts(t, where=C.in_year("date", year))
            .join(t.disease.select("diseaseID", "diseaseName"), "diseaseID"))
    return labelled_totals(rows.cube("diseaseName", "gender"), ["diseaseName", "gender"],
                           F.sum("n").cast("long").alias("treatments"))


DISEASE_GENDER_ROLLUP_SPEC_SQL = """
SELECT CASE WHEN grouping(d.diseaseName) = 1 THEN 'Total' ELSE d.diseaseName END AS diseaseName,
  CASE WHEN grouping(pe.gender) = 1 THEN 'Total' ELSE pe.gender END AS gender, count(*) AS treatments
FROM (SELECT DISTINCT * FROM treatment) t JOIN patient pa ON pa.patientID = t.patientID
JOIN person pe ON pe.personID = pa.patientID JOIN disease d ON d.diseaseID = t.diseaseID
WHERE year(t.date) = 2022 GROUP BY CUBE (d.diseaseName, pe.gender) HAVING count(*) > 0
"""
