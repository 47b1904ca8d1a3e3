"""Insurance reports: claims per plan and insurer, plan extremes, insurer
targeting, claim balances, and the year-by-plan rollups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.ranking import rows_at_max, top_k
from carelake.operators.rollup import labelled_totals
from carelake.plans.paths import claimed_treatments, plans_with_company, residents
from carelake.sources.tables import CareTables

# Plans, first row per uin in file order; DuckDB scans a single-row-group
# file in order, so row_number() over the scan is the file order.
_PLANS_SQL = """
(SELECT uin, planName, companyID FROM (
   SELECT *, row_number() OVER (PARTITION BY uin ORDER BY rn) AS k
   FROM (SELECT *, row_number() OVER () AS rn FROM insuranceplan)) WHERE k = 1)
"""

_CLAIMED_SQL = """
(SELECT t.treatmentID, t.date, t.diseaseID, t.patientID, c.claimID, c.balance, c.uin
 FROM (SELECT DISTINCT * FROM treatment) t JOIN (SELECT DISTINCT * FROM claim) c ON t.claimID = c.claimID)
"""


def _claims_per_plan(t: CareTables, by: Sequence = (), where=None) -> DataFrame:
    """Claimed treatments per (uin, by...), pre-aggregated before the plan
    join; ``by`` holds treatment column names or aliased expressions."""
    names = [b if isinstance(b, str) else t.treatment.select(b).columns[0] for b in by]
    return (claimed_treatments(t, list(by), where=where)
            .groupBy("uin", *names).agg(F.count(F.lit(1)).alias("n")))


def plan_extremes_per_disease(t: CareTables) -> DataFrame:
    """Per disease, the plan names claimed least and most often for its
    treatments, with the counts; ties to the first name in code-point order."""
    counts = (_claims_per_plan(t, ["diseaseID"]).join(t.plans().select("uin", "planName"), "uin")
              .groupBy("diseaseID", "planName").agg(F.sum("n").cast("long").alias("k")))
    return counts.groupBy("diseaseID").agg(
        F.min_by("planName", F.struct(F.col("k"), F.col("planName"))).alias("least_plan"),
        F.min_by("planName", F.struct(-F.col("k"), F.col("planName"))).alias("most_plan"),
        F.min("k").alias("least_claims"), F.max("k").alias("most_claims"))


PLAN_EXTREMES_PER_DISEASE_SQL = f"""
WITH c AS (SELECT x.diseaseID, p.planName, count(*) AS k FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin GROUP BY 1, 2)
SELECT diseaseID, arg_min(planName, (k, planName)) AS least_plan, arg_min(planName, (-k, planName)) AS most_plan,
  min(k) AS least_claims, max(k) AS most_claims FROM c GROUP BY diseaseID
"""


def plan_claim_counts(t: CareTables) -> DataFrame:
    """Claimed treatments per insurer name and plan name."""
    return (_claims_per_plan(t).join(plans_with_company(t), "uin")
            .groupBy("companyName", "planName").agg(F.sum("n").cast("long").alias("treatments")))


PLAN_CLAIM_COUNTS_SQL = f"""
SELECT ic.companyName, p.planName, count(*) AS treatments
FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin JOIN insurancecompany ic ON ic.companyID = p.companyID
GROUP BY 1, 2
"""


def company_plan_extremes(t: CareTables) -> DataFrame:
    """Per insurer, the alphabetically last and first of its claimed plan
    names, compared without case (claim counts play no part); among
    names equal without case the smallest stored spelling is returned."""
    claimed = _claims_per_plan(t).select("uin")
    plans = t.plans().join(claimed, "uin", "left_semi")
    folded = plans.groupBy("companyID", F.lower("planName").alias("folded")).agg(
        F.min("planName").alias("name"))
    picked = folded.groupBy("companyID").agg(
        F.max_by("name", "folded").alias("most_claimed"), F.min_by("name", "folded").alias("least_claimed"))
    return (picked.join(t.insurancecompany.select("companyID", "companyName"), "companyID")
            .select("companyName", "most_claimed", "least_claimed"))


COMPANY_PLAN_EXTREMES_SQL = f"""
WITH p AS (SELECT * FROM {_PLANS_SQL} WHERE uin IN (SELECT uin FROM {_CLAIMED_SQL})),
f AS (SELECT companyID, lower(planName) AS folded, min(planName) AS name FROM p GROUP BY 1, 2),
g AS (SELECT companyID, arg_max(name, folded) AS most_claimed, arg_min(name, folded) AS least_claimed FROM f GROUP BY 1)
SELECT ic.companyName, g.most_claimed, g.least_claimed FROM g JOIN insurancecompany ic ON ic.companyID = g.companyID
"""


def company_plan_extremes_spec(t: CareTables) -> DataFrame:
    """Per insurer, its most and least claimed plan names by claimed
    treatments; ties to the smallest name."""
    counts = (_claims_per_plan(t).join(t.plans(), "uin")
              .groupBy("companyID", "planName").agg(F.sum("n").alias("k")))
    picked = counts.groupBy("companyID").agg(
        F.min_by("planName", F.struct(-F.col("k"), F.col("planName"))).alias("most_claimed"),
        F.min_by("planName", F.struct(F.col("k"), F.col("planName"))).alias("least_claimed"))
    return (picked.join(t.insurancecompany.select("companyID", "companyName"), "companyID")
            .select("companyName", "most_claimed", "least_claimed"))


COMPANY_PLAN_EXTREMES_SPEC_SQL = f"""
WITH c AS (SELECT p.companyID, p.planName, count(*) AS k FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY companyID ORDER BY k DESC, planName NULLS FIRST) AS hi,
             row_number() OVER (PARTITION BY companyID ORDER BY k, planName NULLS FIRST) AS lo FROM c),
g AS (SELECT companyID, max(planName) FILTER (WHERE hi = 1) AS most_claimed,
             max(planName) FILTER (WHERE lo = 1) AS least_claimed FROM r GROUP BY 1)
SELECT ic.companyName, g.most_claimed, g.least_claimed FROM g JOIN insurancecompany ic ON ic.companyID = g.companyID
"""


def insurer_state_targeting(t: CareTables) -> DataFrame:
    """Per insurer and the state of its address: claimed treatments of
    patients living at the insurer's own address, times its number of plans,
    as the chain of joins insurer-address-plan-person-patient-treatment
    counts them (both columns equal).

    Treatments are counted per address and plans per insurer before the two
    meet, so the multiplied join rows are never formed.
    """
    per_patient = (t.treatments("patientID", "claimID").where(F.col("patientID").isNotNull())
                   .groupBy("patientID").agg(F.count(F.lit(1)).alias("n"), F.count("claimID").alias("c")))
    person = t.person.select(F.col("personID").alias("patientID"), "addressID")
    per_address = (per_patient.join(t.patient.select("patientID"), "patientID").join(person, "patientID")
                   .groupBy("addressID").agg(F.sum("n").alias("n"), F.sum("c").alias("c")))
    plans = t.plans().groupBy("companyID").agg(F.count(F.lit(1)).alias("plans"))
    insurers = (t.insurancecompany.select("companyID", "companyName", "addressID")
                .join(t.address.select("addressID", "state"), "addressID").join(plans, "companyID"))
    rows = insurers.join(per_address, "addressID")
    return (rows.groupBy("state", "companyName").agg(F.sum(F.col("c") * F.col("plans")).cast("long").alias("max_count"))
            .withColumn("targeting_count", F.col("max_count")))


INSURER_STATE_TARGETING_SQL = f"""
SELECT a.state, ic.companyName, count(t.claimID) AS max_count, count(t.claimID) AS targeting_count
FROM insurancecompany ic JOIN address a ON a.addressID = ic.addressID
JOIN {_PLANS_SQL} p ON p.companyID = ic.companyID
JOIN person pe ON pe.addressID = ic.addressID JOIN patient pa ON pa.patientID = pe.personID
JOIN (SELECT DISTINCT * FROM treatment) t ON t.patientID = pa.patientID
GROUP BY 1, 2
"""


def insurer_state_targeting_spec(t: CareTables) -> DataFrame:
    """Per insurer, the patient states with the most claimed treatments under
    its plans; ties kept."""
    per_patient_plan = (claimed_treatments(t, ("patientID",)).where(F.col("patientID").isNotNull())
                        .groupBy("patientID", "uin").agg(F.count(F.lit(1)).alias("n")))
    per_patient_company = (per_patient_plan.join(t.plans().select("uin", "companyID"), "uin")
                           .groupBy("patientID", "companyID").agg(F.sum("n").alias("n")))
    counts = (per_patient_company.join(residents(t).select("patientID", "state"), "patientID")
              .groupBy("companyID", "state").agg(F.sum("n").cast("long").alias("claims")))
    return (rows_at_max(counts, "companyID", "claims")
            .join(t.insurancecompany.select("companyID", "companyName"), "companyID")
            .select("companyID", "companyName", "state", "claims"))


INSURER_STATE_TARGETING_SPEC_SQL = f"""
WITH c AS (SELECT ic.companyID, ic.companyName, a.state, count(*) AS claims
  FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin JOIN insurancecompany ic ON ic.companyID = p.companyID
  JOIN patient pa ON pa.patientID = x.patientID JOIN person pe ON pe.personID = x.patientID
  JOIN address a ON a.addressID = pe.addressID GROUP BY 1, 2, 3)
SELECT * FROM c WHERE claims = (SELECT max(claims) FROM c c2 WHERE c2.companyID = c.companyID)
"""


def _plan_company_claims(t: CareTables) -> DataFrame:
    per_uin = t.claims("uin").groupBy("uin").agg(F.count(F.lit(1)).alias("n"))
    return (per_uin.join(plans_with_company(t), "uin")
            .groupBy("planName", "companyName").agg(F.sum("n").cast("long").alias("claims")))


def plan_claim_extremes(t: CareTables, k: int = 3) -> DataFrame:
    """Within each insurer name, plans in the top k or bottom k ranks by
    claims, labelled Most Claimed (which wins) or Least Claimed."""
    counts = _plan_company_claims(t)
    by_company = Window.partitionBy("companyName")
    ranked = counts.select(
        "planName", "companyName",
        F.rank().over(by_company.orderBy(F.col("claims").desc())).alias("most_rank"),
        F.rank().over(by_company.orderBy(F.col("claims").asc())).alias("least_rank"))
    return ranked.where((F.col("most_rank") <= k) | (F.col("least_rank") <= k)).select(
        "planName", "companyName",
        F.when(F.col("most_rank") <= k, "Most Claimed").otherwise("Least Claimed").alias("status"))


_PLAN_COMPANY_CLAIMS_SQL = f"""
(SELECT p.planName, ic.companyName, count(*) AS claims FROM (SELECT DISTINCT * FROM claim) c
 JOIN {_PLANS_SQL} p ON p.uin = c.uin JOIN insurancecompany ic ON ic.companyID = p.companyID GROUP BY 1, 2)
"""

PLAN_CLAIM_EXTREMES_SQL = f"""
WITH r AS (SELECT planName, companyName,
  rank() OVER (PARTITION BY companyName ORDER BY claims DESC) AS most_rank,
  rank() OVER (PARTITION BY companyName ORDER BY claims) AS least_rank FROM {_PLAN_COMPANY_CLAIMS_SQL})
SELECT planName, companyName, CASE WHEN most_rank <= 3 THEN 'Most Claimed' ELSE 'Least Claimed' END AS status
FROM r WHERE most_rank <= 3 OR least_rank <= 3
"""


def plan_claim_extremes_spec(t: CareTables, k: int = 3) -> DataFrame:
    """The k most and k least claimed (plan, insurer) pairs over all insurers;
    ties by plan then insurer name. Two bounded top-k scans of the per-pair
    counts, one per end."""
    counts = _plan_company_claims(t)
    names = [F.col("planName").asc_nulls_first(), F.col("companyName").asc_nulls_first()]
    most = top_k(counts, k, [F.col("claims").desc(), *names]).withColumn("status", F.lit("Most Claimed"))
    least = top_k(counts, k, [F.col("claims").asc(), *names]).withColumn("status", F.lit("Least Claimed"))
    return most.unionByName(least).select("planName", "companyName", "claims", "status")


PLAN_CLAIM_EXTREMES_SPEC_SQL = f"""
(SELECT planName, companyName, claims, 'Most Claimed' AS status FROM {_PLAN_COMPANY_CLAIMS_SQL}
 ORDER BY claims DESC, planName NULLS FIRST, companyName NULLS FIRST LIMIT 3)
UNION ALL
(SELECT planName, companyName, claims, 'Least Claimed' AS status FROM {_PLAN_COMPANY_CLAIMS_SQL}
 ORDER BY claims, planName NULLS FIRST, companyName NULLS FIRST LIMIT 3)
"""


def company_plan_performance(t: CareTables, company_id: int | None = None) -> DataFrame:
    """For every insurer and plan name, the diseases most often claimed under
    it, ties kept; ``company_id`` narrows the answer to one insurer."""
    plans = plans_with_company(t)
    if company_id is not None:
        plans = plans.where(F.col("companyID") == F.lit(company_id))
    counts = (_claims_per_plan(t, ["diseaseID"]).join(plans.select("uin", "companyID", "planName"), "uin")
              .groupBy("companyID", "planName", "diseaseID").agg(F.sum("n").cast("long").alias("claims")))
    return rows_at_max(counts, ["companyID", "planName"], "claims").select(
        "companyID", "planName", "claims", "diseaseID")


COMPANY_PLAN_PERFORMANCE_SQL = f"""
WITH c AS (SELECT ic.companyID, p.planName, x.diseaseID, count(*) AS claims
  FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin JOIN insurancecompany ic ON ic.companyID = p.companyID
  GROUP BY 1, 2, 3)
SELECT companyID, planName, claims, diseaseID FROM c
WHERE claims = (SELECT max(claims) FROM c c2 WHERE c2.companyID = c.companyID AND c2.planName IS NOT DISTINCT FROM c.planName)
"""


def company_plan_performance_spec(t: CareTables) -> DataFrame:
    """Every plan with its claimed treatments and its most claimed disease's
    name (ties to the smallest name); most claimed plans first."""
    per_disease = _claims_per_plan(t, ["diseaseID"])
    named = per_disease.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID")
    by_name = named.groupBy("uin", "diseaseName").agg(F.sum("n").alias("k"))
    top = by_name.groupBy("uin").agg(
        F.min_by("diseaseName", F.struct(-F.col("k"), F.col("diseaseName"))).alias("top_disease"))
    totals = per_disease.groupBy("uin").agg(F.sum("n").cast("long").alias("claims"))
    return (t.plans().join(totals, "uin", "left").join(top, "uin", "left")
            .select("uin", "companyID", "planName", F.coalesce("claims", F.lit(0)).alias("claims"), "top_disease")
            .orderBy(F.col("claims").desc()))


COMPANY_PLAN_PERFORMANCE_SPEC_SQL = f"""
WITH n AS (SELECT x.uin, d.diseaseName, count(*) AS k FROM {_CLAIMED_SQL} x JOIN disease d ON d.diseaseID = x.diseaseID GROUP BY 1, 2),
top AS (SELECT uin, arg_min(diseaseName, (-k, diseaseName)) AS top_disease FROM n GROUP BY 1),
tot AS (SELECT uin, count(*) AS claims FROM {_CLAIMED_SQL} GROUP BY 1)
SELECT p.uin, p.companyID, p.planName, coalesce(tot.claims, 0) AS claims, top.top_disease
FROM {_PLANS_SQL} p LEFT JOIN tot ON tot.uin = p.uin LEFT JOIN top ON top.uin = p.uin
"""


def insurer_name_patterns(insurancecompany: DataFrame) -> DataFrame:
    """The first word of every insurer name, lower-cased, each once."""
    word = F.regexp_extract(F.lower(F.trim("companyName")), r"^(\S+)", 1)
    return insurancecompany.select(word.alias("pattern")).where(F.col("pattern") != "").distinct()


def average_claim_balance(t: CareTables, year: int = 2022, patterns: DataFrame | str | None = None) -> DataFrame:
    """For each insurer-name pattern, the mean balance of the year's claims,
    pooled over every insurer whose name contains it (any case), as an
    integer; NULL when nothing matches.

    Patterns are matched with the insurer table alone; balances, summed per
    insurer, then join on its key.
    """
    if patterns is None:
        patterns = insurer_name_patterns(t.insurancecompany)
    elif isinstance(patterns, str):
        patterns = t.spark.createDataFrame([(patterns,)], "pattern string")
    per_uin = (claimed_treatments(t, ("date",), where=C.in_year("date", year))
               .groupBy("uin").agg(F.sum("balance").alias("s"), F.count("balance").alias("c")))
    per_company = (per_uin.join(t.plans().select("uin", "companyID"), "uin")
                   .groupBy("companyID").agg(F.sum("s").alias("s"), F.sum("c").alias("c")))
    # Containment is no equi-join; Spark broadcasts the insurers, a fixed table.
    company = t.insurancecompany.select("companyID", "companyName")
    matched = (patterns.join(company, F.lower(company["companyName"]).contains(F.lower(patterns["pattern"])), "left")
               .join(per_company, "companyID", "left"))
    return matched.groupBy("pattern").agg(
        F.round(F.try_divide(F.sum("s"), F.sum("c"))).cast("long").alias("balance"))


AVERAGE_CLAIM_BALANCE_SQL = f"""
WITH pat AS (SELECT DISTINCT regexp_extract(lower(trim(companyName)), '^(\\S+)', 1) AS pattern FROM insurancecompany
             WHERE companyName IS NOT NULL AND regexp_extract(lower(trim(companyName)), '^(\\S+)', 1) != ''),
x AS (SELECT ic.companyName, x.balance FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin
      JOIN insurancecompany ic ON ic.companyID = p.companyID WHERE year(x.date) = 2022)
SELECT pat.pattern, CAST(round(avg(x.balance)) AS BIGINT) AS balance
FROM pat LEFT JOIN x ON contains(lower(x.companyName), pat.pattern) GROUP BY pat.pattern
"""


def year_plan_rollup(t: CareTables) -> DataFrame:
    """Claimed treatments by year (as text) and plan name, with a subtotal
    per year (plan ``Total``) and a grand total (NULL year, plan ``Total``)."""
    counts = (_claims_per_plan(t, [F.year("date").cast("string").alias("yr")])
              .join(plans_with_company(t).select("uin", "planName"), "uin"))
    return labelled_totals(counts.rollup("yr", "planName"), ["yr", "planName"],
                           F.sum("n").cast("long").alias("claims"), labelled=["planName"])


YEAR_PLAN_ROLLUP_SQL = f"""
SELECT CAST(year(x.date) AS VARCHAR) AS yr,
  CASE WHEN grouping(p.planName) = 1 THEN 'Total' ELSE p.planName END AS planName, count(*) AS claims
FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin JOIN insurancecompany ic ON ic.companyID = p.companyID
GROUP BY ROLLUP (CAST(year(x.date) AS VARCHAR), p.planName) HAVING count(*) > 0
"""


def year_plan_rollup_spec(t: CareTables, years: Sequence[int] = (2020, 2021, 2022)) -> DataFrame:
    """Claimed treatments per year, insurer and plan for the years, with totals
    per plan, per year and overall, as one multi-grouping-set aggregate."""
    counts = (_claims_per_plan(t, [F.year("date").cast("string").alias("yr")], where=C.in_years("date", years))
              .join(plans_with_company(t).select("uin", "companyName", "planName"), "uin"))
    sets = [["yr", "companyName", "planName"], ["companyName", "planName"], ["yr"], []]
    return labelled_totals(counts.groupingSets(sets, "yr", "companyName", "planName"),
                           ["yr", "companyName", "planName"], F.sum("n").cast("long").alias("claims"))


YEAR_PLAN_ROLLUP_SPEC_SQL = f"""
SELECT CASE WHEN grouping(yr) = 1 THEN 'Total' ELSE yr END AS yr,
  CASE WHEN grouping(companyName) = 1 THEN 'Total' ELSE companyName END AS companyName,
  CASE WHEN grouping(planName) = 1 THEN 'Total' ELSE planName END AS planName, count(*) AS claims
FROM (SELECT CAST(year(x.date) AS VARCHAR) AS yr, ic.companyName, p.planName
      FROM {_CLAIMED_SQL} x JOIN {_PLANS_SQL} p ON p.uin = x.uin JOIN insurancecompany ic ON ic.companyID = p.companyID
      WHERE year(x.date) BETWEEN 2020 AND 2022)
GROUP BY GROUPING SETS ((yr, companyName, planName), (companyName, planName), (yr), ()) HAVING count(*) > 0
"""

