"""Disease reports: gender splits, household clusters, claims, extremes and
rankings per place, and the disease lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.lookup import answer
from carelake.operators.ranking import dense_rank_within, extreme_pairs, rows_at_max
from carelake.operators.rollup import TOTAL
from carelake.plans.paths import resident_treatment_counts, treatment_counts
from carelake.sources.tables import CareTables

DISTINCT_T = "(SELECT DISTINCT * FROM treatment)"


def _gender_counts_by_disease(t: CareTables, where=None) -> DataFrame:
    counts = treatment_counts(t, ["diseaseID"], where=where)
    person = t.person.select(F.col("personID").alias("patientID"), "gender")
    return (counts.join(person, "patientID").groupBy("diseaseID").agg(
        F.sum(F.when(C.is_gender("gender", "male"), F.col("n")).otherwise(0)).cast("long").alias("male"),
        F.sum(F.when(C.is_gender("gender", "female"), F.col("n")).otherwise(0)).cast("long").alias("female"))
        .withColumn("ratio", C.ratio("male", "female")))


def disease_gender_ratio(t: CareTables) -> DataFrame:
    """Per disease, treatments of men and of women and men per woman."""
    return _gender_counts_by_disease(t).select("diseaseID", "male", "female", "ratio")


_GENDER_COUNTS_SQL = """
SELECT t.diseaseID,
  count(*) FILTER (WHERE lower(p.gender) = 'male') AS male,
  count(*) FILTER (WHERE lower(p.gender) = 'female') AS female
FROM {t} t JOIN person p ON t.patientID = p.personID {where} GROUP BY t.diseaseID
"""

DISEASE_GENDER_RATIO_SQL = f"""
WITH g AS ({_GENDER_COUNTS_SQL.format(t=DISTINCT_T, where='')})
SELECT diseaseID, male, female, male / nullif(female, 0) AS ratio FROM g
"""


def disease_gender_counts(t: CareTables) -> DataFrame:
    """Per disease, women's and men's treatments and men per woman, all years."""
    return _gender_counts_by_disease(t).select("diseaseID", "female", "male", "ratio")


DISEASE_GENDER_COUNTS_SQL = f"""
WITH g AS ({_GENDER_COUNTS_SQL.format(t=DISTINCT_T, where='')})
SELECT diseaseID, female, male, male / nullif(female, 0) AS ratio FROM g
"""


def disease_gender_counts_spec(t: CareTables, year: int = 2021) -> DataFrame:
    """Per disease, women's and men's treatments of one year and their ratio."""
    return _gender_counts_by_disease(t, C.in_year("date", year)).select("diseaseID", "female", "male", "ratio")


DISEASE_GENDER_COUNTS_SPEC_SQL = f"""
WITH g AS ({_GENDER_COUNTS_SQL.format(t=DISTINCT_T, where='WHERE year(t.date) = 2021')})
SELECT diseaseID, female, male, male / nullif(female, 0) AS ratio FROM g
"""


def _gender_report(t: CareTables, tie: str, disease_id: int | None = None) -> DataFrame:
    per_disease = _gender_counts_by_disease(t).where(F.col("diseaseID").isNotNull())
    if disease_id is not None:
        per_disease = per_disease.where(F.col("diseaseID") == F.lit(disease_id))
    named = per_disease.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
    by_name = named.groupBy("diseaseName").agg(
        F.sum("male").cast("long").alias("male"), F.sum("female").cast("long").alias("female"))
    more = (F.when(F.col("female") > F.col("male"), "female")
            .when(F.col("male") > F.col("female"), "male").otherwise(tie))
    return by_name.select("diseaseName", "male", "female", more.alias("more_treated"))


def disease_gender_report(t: CareTables, disease_id: int | None = None) -> DataFrame:
    """Per treated disease, which gender is treated more; a tie reports male.
    ``disease_id`` narrows the answer to one disease (no row when it has no
    treatments)."""
    return _gender_report(t, "male", disease_id)


_GENDER_REPORT_SQL = """
WITH g AS (SELECT d.diseaseName,
  count(*) FILTER (WHERE lower(p.gender) = 'male') AS male,
  count(*) FILTER (WHERE lower(p.gender) = 'female') AS female
  FROM (SELECT DISTINCT * FROM treatment) t JOIN disease d ON t.diseaseID = d.diseaseID
  JOIN person p ON p.personID = t.patientID GROUP BY d.diseaseName)
SELECT diseaseName, male, female,
  CASE WHEN female > male THEN 'female' WHEN male > female THEN 'male' ELSE '{tie}' END AS more_treated FROM g
"""

DISEASE_GENDER_REPORT_SQL = _GENDER_REPORT_SQL.format(tie="male")


def disease_gender_report_spec(t: CareTables, disease_id: int | None = None) -> DataFrame:
    """Per treated disease, which gender is treated more; a tie reports same."""
    return _gender_report(t, "same", disease_id)


DISEASE_GENDER_REPORT_SPEC_SQL = _GENDER_REPORT_SQL.format(tie="same")


def _households(t: CareTables, distinct_patients: bool) -> DataFrame:
    per_patient = resident_treatment_counts(t, ["diseaseID"]).where(F.col("diseaseID").isNotNull())
    measure = F.count(F.lit(1)) if distinct_patients else F.sum("n")
    per_address = per_patient.groupBy("diseaseID", "addressID").agg(measure.alias("k"))
    qualifying = per_address.where(F.col("k") > 1).groupBy("diseaseID").agg(
        F.count(F.lit(1)).alias("households"))
    return qualifying.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID").select(
        "diseaseName", "households")


def household_disease_clusters(t: CareTables) -> DataFrame:
    """Per disease, addresses with more than one treatment for it among residents."""
    return _households(t, distinct_patients=False)


_RESIDENCE_SQL = """
SELECT t.*, pa.dob, pe.gender, pe.personName, a.addressID, a.city, a.state
FROM (SELECT DISTINCT * FROM treatment) t JOIN patient pa ON t.patientID = pa.patientID
JOIN person pe ON pe.personID = t.patientID JOIN address a ON a.addressID = pe.addressID
"""

HOUSEHOLD_DISEASE_CLUSTERS_SQL = f"""
WITH r AS ({_RESIDENCE_SQL}),
q AS (SELECT diseaseID, addressID FROM r GROUP BY 1, 2 HAVING count(*) > 1)
SELECT d.diseaseName, count(*) AS households FROM q JOIN disease d ON q.diseaseID = d.diseaseID
GROUP BY d.diseaseID, d.diseaseName
"""


def household_disease_clusters_spec(t: CareTables) -> DataFrame:
    """Per disease, addresses where more than one distinct patient was treated for it."""
    return _households(t, distinct_patients=True)


HOUSEHOLD_DISEASE_CLUSTERS_SPEC_SQL = f"""
WITH r AS ({_RESIDENCE_SQL}),
q AS (SELECT diseaseID, addressID FROM r GROUP BY 1, 2 HAVING count(DISTINCT patientID) > 1)
SELECT d.diseaseName, count(*) AS households FROM q JOIN disease d ON q.diseaseID = d.diseaseID
GROUP BY d.diseaseID, d.diseaseName
"""


def disease_claim_counts(t: CareTables) -> DataFrame:
    """Per treated disease, treatments that carry a claim number; zeros kept."""
    per_disease = t.treatments("diseaseID", "claimID").groupBy("diseaseID").agg(
        F.count("claimID").alias("claims"))
    return per_disease.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID").select(
        "diseaseName", "claims")


DISEASE_CLAIM_COUNTS_SQL = """
SELECT d.diseaseName, count(t.claimID) AS claims
FROM (SELECT DISTINCT * FROM treatment) t JOIN disease d ON t.diseaseID = d.diseaseID
GROUP BY d.diseaseID, d.diseaseName
"""


def _claims_per_disease(t: CareTables) -> DataFrame:
    """Joined treatment-claim rows per diseaseID (claims need a claim row)."""
    treat = t.treatments("diseaseID", "claimID").where(F.col("claimID").isNotNull())
    return (treat.join(t.claims().select("claimID"), "claimID")
            .groupBy("diseaseID").agg(F.count(F.lit(1)).alias("claims")))


def disease_claim_counts_spec(t: CareTables, text: str = "p") -> DataFrame:
    """Per claimed disease whose name contains the text (any case), its claims."""
    diseases = t.disease.where(F.lower("diseaseName").contains(F.lit(text.lower())))
    return (_claims_per_disease(t).join(diseases.select("diseaseID", "diseaseName"), "diseaseID")
            .groupBy("diseaseName").agg(F.sum("claims").cast("long").alias("claims")))


DISEASE_CLAIM_COUNTS_SPEC_SQL = """
SELECT d.diseaseName, count(*) AS claims
FROM (SELECT DISTINCT * FROM treatment) t JOIN (SELECT DISTINCT * FROM claim) c ON t.claimID = c.claimID
JOIN disease d ON t.diseaseID = d.diseaseID WHERE d.diseaseName ILIKE '%p%' GROUP BY d.diseaseName
"""


def disease_claim_level(t: CareTables, disease_id: int | None = None) -> DataFrame:
    """For every disease, whether its claims exceed the mean per claimed disease.

    mean = distinct claims / distinct claimed diseases, rounded to an integer.
    ``disease_id`` narrows the answer to one disease; an unknown ID gets the
    lower level.
    """
    treat = (t.treatments("diseaseID", "claimID").where(F.col("claimID").isNotNull())
             .join(t.claims().select("claimID"), "claimID")
             .join(t.disease.select("diseaseID"), "diseaseID"))
    claimed = treat.groupBy("diseaseID").agg(F.count(F.lit(1)).alias("claimed"))
    mean = treat.agg(F.round(F.try_divide(F.count_distinct("claimID"), F.count_distinct("diseaseID")))).scalar()
    diseases = t.disease.select("diseaseID")
    if disease_id is not None:
        diseases = t.spark.createDataFrame([(disease_id,)], "diseaseID long")
    level = F.when(F.col("claimed") > mean, "claimed higher than average").otherwise(
        "claimed lower than average")
    return diseases.join(claimed, "diseaseID", "left").select("diseaseID", level.alias("level"))


DISEASE_CLAIM_LEVEL_SQL = """
WITH j AS (SELECT t.diseaseID, t.claimID FROM (SELECT DISTINCT * FROM treatment) t
           JOIN (SELECT DISTINCT * FROM claim) c ON t.claimID = c.claimID
           JOIN disease d ON t.diseaseID = d.diseaseID),
m AS (SELECT round(count(DISTINCT claimID) / count(DISTINCT diseaseID)) AS mean FROM j),
c AS (SELECT diseaseID, count(*) AS claimed FROM j GROUP BY 1)
SELECT d.diseaseID, CASE WHEN c.claimed > m.mean THEN 'claimed higher than average'
                         ELSE 'claimed lower than average' END AS level
FROM disease d LEFT JOIN c ON d.diseaseID = c.diseaseID CROSS JOIN m
"""


def _state_disease_counts(t: CareTables, where=None) -> DataFrame:
    per_patient = resident_treatment_counts(t, ["diseaseID"], where=where).where(
        F.col("diseaseID").isNotNull())
    return per_patient.groupBy("state", "diseaseID").agg(F.sum("n").cast("long").alias("count"))


def state_disease_extremes(t: CareTables) -> DataFrame:
    """Per state, every pair of a most-treated and a least-treated disease."""
    counts = _state_disease_counts(t)
    return extreme_pairs(counts, "state", "diseaseID", "count").select(
        "state", F.col("max_diseaseID").alias("max_disease_id"),
        F.col("min_diseaseID").alias("min_disease_id"))


_STATE_DISEASE_COUNTS_SQL = """
SELECT state, diseaseID, count(*) AS cnt FROM ({r}) r WHERE diseaseID IS NOT NULL {where} GROUP BY 1, 2
""".replace("{r}", _RESIDENCE_SQL)

STATE_DISEASE_EXTREMES_SQL = f"""
WITH c AS ({_STATE_DISEASE_COUNTS_SQL.format(where='')}),
e AS (SELECT state, max(cnt) AS hi, min(cnt) AS lo FROM c GROUP BY state)
SELECT e.state, a.diseaseID AS max_disease_id, b.diseaseID AS min_disease_id
FROM e JOIN c a ON a.state IS NOT DISTINCT FROM e.state AND a.cnt = e.hi
JOIN c b ON b.state IS NOT DISTINCT FROM e.state AND b.cnt = e.lo
"""


def state_disease_rollup(t: CareTables) -> DataFrame:
    """The state disease extremes; a rollup's subtotal rows never reach the
    result, so this is the same computation as ``state_disease_extremes``."""
    return state_disease_extremes(t)


STATE_DISEASE_ROLLUP_SQL = STATE_DISEASE_EXTREMES_SQL


def state_disease_extremes_spec(t: CareTables, year: int = 2022) -> DataFrame:
    """Per state, most and least treated diseases of one year with their counts."""
    counts = _state_disease_counts(t, C.in_year("date", year))
    return extreme_pairs(counts, "state", "diseaseID", "count", with_values=True).select(
        "state", F.col("max_diseaseID").alias("max_disease_id"), "max_count",
        F.col("min_diseaseID").alias("min_disease_id"), "min_count")


STATE_DISEASE_EXTREMES_SPEC_SQL = f"""
WITH c AS ({_STATE_DISEASE_COUNTS_SQL.format(where='AND year(date) = 2022')}),
e AS (SELECT state, max(cnt) AS hi, min(cnt) AS lo FROM c GROUP BY state)
SELECT e.state, a.diseaseID AS max_disease_id, a.cnt AS max_count, b.diseaseID AS min_disease_id, b.cnt AS min_count
FROM e JOIN c a ON a.state IS NOT DISTINCT FROM e.state AND a.cnt = e.hi
JOIN c b ON b.state IS NOT DISTINCT FROM e.state AND b.cnt = e.lo
"""


def state_disease_rollup_spec(t: CareTables, year: int = 2022) -> DataFrame:
    """Most and least treated diseases of one year, per state and for all
    states together (state ``Total``), with counts.

    One aggregation with two grouping sets gives the per-state and the
    all-state counts in a single pass over the treatments.
    """
    per_patient = resident_treatment_counts(t, ["diseaseID"], where=C.in_year("date", year)).where(
        F.col("diseaseID").isNotNull())
    counts = (per_patient.groupingSets([["state", "diseaseID"], ["diseaseID"]], "state", "diseaseID")
              .agg(F.sum("n").cast("long").alias("count"), F.grouping("state").alias("_all")))
    counts = counts.select(F.when(F.col("_all") == 1, F.lit(TOTAL)).otherwise(F.col("state")).alias("state"),
                           "diseaseID", "count")
    return extreme_pairs(counts, "state", "diseaseID", "count", with_values=True).select(
        "state", F.col("max_diseaseID").alias("max_disease_id"), "max_count",
        F.col("min_diseaseID").alias("min_disease_id"), "min_count")


STATE_DISEASE_ROLLUP_SPEC_SQL = f"""
WITH s AS ({_STATE_DISEASE_COUNTS_SQL.format(where='AND year(date) = 2022')}),
c AS (SELECT state, diseaseID, cnt FROM s
      UNION ALL SELECT 'Total', diseaseID, sum(cnt) FROM s GROUP BY diseaseID),
e AS (SELECT state, max(cnt) AS hi, min(cnt) AS lo FROM c GROUP BY state)
SELECT e.state, a.diseaseID AS max_disease_id, a.cnt AS max_count, b.diseaseID AS min_disease_id, b.cnt AS min_count
FROM e JOIN c a ON a.state IS NOT DISTINCT FROM e.state AND a.cnt = e.hi
JOIN c b ON b.state IS NOT DISTINCT FROM e.state AND b.cnt = e.lo
"""


def top_disease_per_city(t: CareTables, state: str = "AL") -> DataFrame:
    """For each city of one state, the diseases tied for most treatments."""
    per_patient = resident_treatment_counts(t, ["diseaseID"]).where(F.col("state") == F.lit(state))
    counts = (per_patient.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
              .groupBy("city", "diseaseID", "diseaseName").agg(F.sum("n").cast("long").alias("treatments")))
    return rows_at_max(counts, "city", "treatments")


TOP_DISEASE_PER_CITY_SQL = f"""
WITH c AS (SELECT r.city, d.diseaseID, d.diseaseName, count(*) AS treatments
           FROM ({_RESIDENCE_SQL}) r JOIN disease d ON r.diseaseID = d.diseaseID
           WHERE r.state = 'AL' GROUP BY 1, 2, 3)
SELECT * FROM c WHERE treatments = (SELECT max(treatments) FROM c c2 WHERE c2.city IS NOT DISTINCT FROM c.city)
"""


def _city_disease_counts(t: CareTables) -> DataFrame:
    per_patient = resident_treatment_counts(t, ["diseaseID"], through_patient=False)
    return (per_patient.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
            .groupBy("city", "diseaseName").agg(F.sum("n").cast("long").alias("treatments")))


def city_disease_ranking(t: CareTables, k: int = 3) -> DataFrame:
    """Within each city, diseases in the top k dense ranks by treatments."""
    return dense_rank_within(_city_disease_counts(t), "city", "treatments", k).select(
        "city", "diseaseName", "treatments", "rank")


_PERSON_RESIDENCE_SQL = """
SELECT t.*, pe.gender, a.addressID, a.city, a.state, d.diseaseName
FROM (SELECT DISTINCT * FROM treatment) t JOIN person pe ON pe.personID = t.patientID
JOIN address a ON a.addressID = pe.addressID JOIN disease d ON d.diseaseID = t.diseaseID
"""

CITY_DISEASE_RANKING_SQL = f"""
WITH c AS (SELECT city, diseaseName, count(*) AS treatments FROM ({_PERSON_RESIDENCE_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city ORDER BY treatments DESC) AS INTEGER) AS rank FROM c)
SELECT city, diseaseName, treatments, rank FROM r WHERE rank <= 3
"""


def city_disease_ranking_spec(t: CareTables, k: int = 3) -> DataFrame:
    """Within each disease, cities in the top k dense ranks by treatments."""
    return dense_rank_within(_city_disease_counts(t), "diseaseName", "treatments", k).select(
        "diseaseName", "city", "treatments", "rank")


CITY_DISEASE_RANKING_SPEC_SQL = f"""
WITH c AS (SELECT diseaseName, city, count(*) AS treatments FROM ({_PERSON_RESIDENCE_SQL}) GROUP BY 1, 2),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY diseaseName ORDER BY treatments DESC) AS INTEGER) AS rank FROM c)
SELECT diseaseName, city, treatments, rank FROM r WHERE rank <= 3
"""


def _named_year_counts(t: CareTables) -> DataFrame:
    """Treatments per (patient, disease, year) joined to person, address, disease."""
    per_patient = resident_treatment_counts(t, ["diseaseID", F.year("date").alias("year")],
                                            through_patient=False)
    return per_patient.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")


def most_treated_disease(t: CareTables, state: str | None = None, year: int | None = None) -> DataFrame:
    """For every state and year, the disease with the most treatments of
    residents; the first name in code-point order on ties. Given both
    ``state`` and ``year``, the one answer (NULL name when there is no
    data)."""
    counts = (_named_year_counts(t).groupBy("state", "year", "diseaseName")
              .agg(F.sum("n").alias("count")))
    best = counts.groupBy("state", "year").agg(
        F.min_by("diseaseName", F.struct(-F.col("count"), F.col("diseaseName"))).alias("diseaseName"))
    best = best.select("state", F.col("year").cast("int"), "diseaseName")
    if state is not None and year is not None:
        return answer(t.spark, best, {"state": state, "year": year})
    if state is not None:
        best = best.where(F.col("state") == F.lit(state))
    if year is not None:
        best = best.where(F.col("year") == F.lit(year))
    return best


MOST_TREATED_DISEASE_SQL = f"""
WITH c AS (SELECT state, CAST(year(date) AS INTEGER) AS year, diseaseName, count(*) AS cnt
           FROM ({_PERSON_RESIDENCE_SQL}) GROUP BY 1, 2, 3)
SELECT state, year, arg_min(diseaseName, (-cnt, diseaseName)) AS diseaseName FROM c GROUP BY 1, 2
"""


def _treated(t: CareTables, distinct_people: bool, disease_name: str | None,
             city: str | None, year: int | None) -> DataFrame:
    rows = _named_year_counts(t).withColumn("diseaseName", F.lower("diseaseName"))
    if disease_name is not None:
        rows = rows.where(F.col("diseaseName") == F.lit(disease_name.lower()))
    if city is not None:
        rows = rows.where(F.col("city") == F.lit(city))
    if year is not None:
        rows = rows.where(F.col("year") == F.lit(year))
    measure = F.count_distinct("patientID") if distinct_people else F.sum("n")
    counts = rows.groupBy("diseaseName", "city", F.col("year").cast("int").alias("year")).agg(
        measure.cast("long").alias("treated"))
    if disease_name is not None and city is not None and year is not None:
        request = {"diseaseName": disease_name.lower(), "city": city, "year": year}
        return answer(t.spark, counts, request, {"treated": 0})
    return counts


def treated_count(t: CareTables, disease_name: str | None = None, city: str | None = None,
                  year: int | None = None) -> DataFrame:
    """Treatments per (disease name without case, city, year).

    The arguments narrow the answer; a disease name matches in any case.
    Given all three, the one answer, 0 when nothing matches.
    """
    return _treated(t, False, disease_name, city, year)


TREATED_COUNT_SQL = f"""
SELECT lower(diseaseName) AS diseaseName, city, CAST(year(date) AS INTEGER) AS year, count(*) AS treated
FROM ({_PERSON_RESIDENCE_SQL}) GROUP BY 1, 2, 3
"""


def treated_count_spec(t: CareTables, disease_name: str | None = None, city: str | None = None,
                       year: int | None = None) -> DataFrame:
    """Distinct people treated per (disease name without case, city, year)."""
    return _treated(t, True, disease_name, city, year)


TREATED_COUNT_SPEC_SQL = f"""
SELECT lower(diseaseName) AS diseaseName, city, CAST(year(date) AS INTEGER) AS year,
       count(DISTINCT patientID) AS treated
FROM ({_PERSON_RESIDENCE_SQL}) GROUP BY 1, 2, 3
"""
