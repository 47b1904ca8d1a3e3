"""Reports kept up to date from load to load, and summaries made to be combined.

``load_cases`` continues monthly case counts without counting older treatments
again. What lasts is one append-only ledger with two kinds of rows: each
patient's first appearance in a state, disease and month, and the new totals of
every month that a load has changed. A load is one commit to it, so after a stop
either all of a load is there or nothing.

``balance_summaries`` holds, per insurance plan and day, a count and two
sketches. Any days can be combined from them, in any order, without going back
to the claims.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.paths import claimed_treatments
from carelake.sources import store
from carelake.sources.tables import CareTables

CASES = "case_ledger"
LEDGER = "state string, diseaseID long, month date, patientID long, treatments long, patients long, claimed long, last_treatmentID long"
MONTH = ["state", "diseaseID", "month"]
# The error of a rank is about 2.3 / SKETCH ** 0.9, here 0.13 %; that of a distinct count 0.8 %.
SKETCH, DISTINCT_BITS = 4096, 14


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    empty = spark.createDataFrame([], LEDGER)
    return store.read_stored(spark, root, CASES, empty.schema) if store.table_exists(spark, root, CASES) else empty


def read_cases(spark: SparkSession, root: str) -> DataFrame:
    """Per state, disease and month: treatments, distinct patients, treatments
    with a claim, and the last treatment counted."""
    totals = _ledger(spark, root).where(F.col("patientID").isNull())
    latest = F.max(F.struct("last_treatmentID", "treatments", "patients", "claimed")).alias("t")
    return totals.groupBy(*MONTH).agg(latest).select(*MONTH, "t.treatments", "t.patients", "t.claimed", "t.last_treatmentID")


def load_cases(t: CareTables, root: str) -> None:
    """Count the treatments that are newer, by treatmentID, than those counted."""
    ledger = _ledger(t.spark, root)
    last = ledger.agg(F.max("last_treatmentID")).first()[0]
    new = F.col("date").isNotNull() & F.col("diseaseID").isNotNull() & F.col("patientID").isNotNull()
    if last is not None:
        new = new & (F.col("treatmentID") > last)
    homes = t.person.select(F.col("personID").alias("patientID"), "addressID").join(t.address.where(F.col("state").isNotNull()).select("addressID", "state"), "addressID")
    by_patient = (t.treatments("patientID", "diseaseID", F.trunc("date", "month").alias("month"), F.col("claimID").isNotNull().alias("claim"), where=new)
                  .groupBy("patientID", "diseaseID", "month")
                  .agg(F.count(F.lit(1)).alias("treatments"), F.count_if("claim").alias("claimed"), F.max("treatmentID").alias("last_treatmentID"))
                  .join(homes.drop("addressID"), "patientID"))
    known = ledger.where(F.col("patientID").isNotNull()).select(*MONTH, "patientID", F.lit(0).alias("patients"))
    by_patient = by_patient.join(known, [*MONTH, "patientID"], "left").withColumn("patients", F.coalesce("patients", F.lit(1)))
    added = by_patient.groupBy(*MONTH).agg(*(F.sum(c).alias(c) for c in ("treatments", "patients", "claimed")), F.max("last_treatmentID").alias("last_treatmentID"))
    before = read_cases(t.spark, root).select(*MONTH, *(F.col(c).alias(f"_{c}") for c in ("treatments", "patients", "claimed")))
    totals = added.join(before, MONTH, "left").select(
        *MONTH, F.lit(None).cast("long").alias("patientID"), *((F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in ("treatments", "patients", "claimed")), "last_treatmentID")
    store.write_table(totals.union(by_patient.where("patients = 1").select(totals.columns)), root, CASES, store.APPEND)


REPORT_INCREMENTS_SQL = """
SELECT a.state, t.diseaseID, CAST(date_trunc('month', t.date) AS DATE) AS month, count(*) AS treatments, count(DISTINCT t.patientID) AS patients,
       count(t.claimID) AS claimed, max(t.treatmentID) AS last_treatmentID
FROM (SELECT DISTINCT * FROM treatment) t JOIN person p ON p.personID = t.patientID JOIN address a USING (addressID)
WHERE t.date IS NOT NULL AND t.diseaseID IS NOT NULL AND a.state IS NOT NULL GROUP BY 1, 2, 3
"""


def balance_summaries(t: CareTables) -> DataFrame:
    """Per plan and day: treatments with a claim, and sketches of their patients
    and balances."""
    claimed = claimed_treatments(t, ("date", "patientID"), F.col("date").isNotNull()).where(F.col("balance").isNotNull() & F.col("uin").isNotNull())
    return claimed.groupBy("uin", "date").agg(F.count(F.lit(1)).alias("treatments"), F.hll_sketch_agg("patientID", DISTINCT_BITS).alias("patients"),
                                              F.kll_sketch_agg_bigint("balance", SKETCH).alias("balances"))


def balance_quantiles(summaries: DataFrame) -> DataFrame:
    """How balances spread within each plan and year, from the summaries alone."""
    balances = F.kll_merge_agg_bigint("balances", SKETCH)
    rows = summaries.groupBy("uin", F.year("date").alias("year")).agg(
        F.sum("treatments").alias("treatments"), F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"), balances.alias("balances"))
    return rows.select("uin", "year", "treatments", "patients", *(F.kll_sketch_get_quantile_bigint("balances", F.lit(p / 100)).alias(f"p{p}") for p in (50, 90, 99)))
