"""Operational reports: settling claims, patient overviews and episodes of
care, stock, outbreaks, forecasts and extracts for research."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.operators.dedupe import dealt_by_key
from carelake.plans.patients import patient_cohorts_spec
from carelake.plans.paths import prescriptions_with_treatment, residents, resident_treatment_counts
from carelake.sources.tables import CareTables, explode_lines


def claim_reconciliation(t: CareTables) -> DataFrame:
    """Every claim number with its treatments and what, if anything, is wrong.

    Treatments are counted per claim before the join, so a claim number used
    by very many of them is one row there.
    """
    used = (t.treatments("claimID", where=F.col("claimID").isNotNull())
            .groupBy("claimID").agg(F.count(F.lit(1)).alias("treatments")))
    plans = t.insuranceplan.select("uin").distinct().withColumn("_planned", F.lit(True))
    claims = t.claims("balance", "uin").join(plans, "uin", "left").withColumn("_claimed", F.lit(True))
    status = (F.when(F.col("_claimed").isNull(), "missing claim").when(F.col("treatments").isNull(), "no treatment")
              .when(F.col("treatments") > 1, "shared claim").when(F.col("_planned").isNull(), "unknown plan")
              .when(F.col("balance").isNull(), "no balance").otherwise("matched"))
    return claims.join(used, "claimID", "full").select(
        "claimID", status.alias("status"), F.coalesce("treatments", F.lit(0)).cast("long").alias("treatments"), "uin", "balance")


def patient_summary(t: CareTables) -> DataFrame:
    """One row per patient: residence, treatments, claims and prescriptions."""
    own = F.col("patientID").isNotNull()
    treated = (t.treatments("patientID", "diseaseID", "date", where=own).groupBy("patientID", "diseaseID")
               .agg(F.count(F.lit(1)).alias("n"), F.min("date").alias("first"), F.max("date").alias("last"))
               .groupBy("patientID").agg(F.sum("n").alias("treatments"), F.count("diseaseID").alias("diseases"),
                                         F.min("first").alias("first_date"), F.max("last").alias("last_date")))
    claimed = (t.treatment.where(own & F.col("claimID").isNotNull()).select("patientID", "claimID").distinct()
               .join(t.claims("balance"), "claimID").groupBy("patientID")
               .agg(F.count(F.lit(1)).alias("claims"), F.sum("balance").alias("balance")))
    prescribed = (prescriptions_with_treatment(t, [C.line_quantity_total().alias("q")], ["patientID"], where=own).groupBy("patientID")
                  .agg(F.count(F.lit(1)).alias("prescriptions"), F.sum("q").alias("quantity")))
    homes = (t.person.select(F.col("personID").alias("patientID"), "addressID")
             .join(t.address.select("addressID", "city", "state"), "addressID").drop("addressID"))
    rows = dealt_by_key(t.patient.select("patientID"), "patientID")
    for part in (homes, treated, claimed, prescribed):
        rows = rows.join(part, "patientID", "left")
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.select("patientID", "city", "state", total("treatments"), total("diseases"), "first_date", "last_date",
                       total("claims"), total("balance"), total("prescriptions"), total("quantity"))


def _prescribed(t: CareTables, year: int) -> DataFrame:
    """Units of each medicine that each pharmacy prescribed in a year."""
    lines = explode_lines(prescriptions_with_treatment(t, ["pharmacyID", "lines"], [], where=C.in_year("date", year)), ["pharmacyID"])
    return (lines.where(F.col("pharmacyID").isNotNull() & F.col("medicineID").isNotNull())
            .groupBy("pharmacyID", "medicineID").agg(F.sum("quantity").cast("long").alias("prescribed")))


def _held(t: CareTables) -> DataFrame:
    return t.current_stock().select("pharmacyID", "medicineID", F.coalesce("quantity", F.lit(0)).cast("long").alias("in_stock"))


def _places(t: CareTables) -> DataFrame:
    """The city and state of each pharmacy that has both."""
    return (t.pharmacy.select("pharmacyID", "addressID").join(t.address.select("addressID", "city", "state"), "addressID")
            .where(F.col("city").isNotNull() & F.col("state").isNotNull()).select("pharmacyID", "city", "state"))


def stock_shortfall(t: CareTables, year: int = 2022) -> DataFrame:
    """Medicines that pharmacies prescribed in a year beyond their current
    stock, with what the other pharmacies of the same city hold."""
    held, places = _held(t), _places(t)
    short = (_prescribed(t, year).join(held, ["pharmacyID", "medicineID"], "left").withColumn("in_stock", F.coalesce("in_stock", F.lit(0)))
             .where(F.col("prescribed") > F.col("in_stock")))
    in_city = held.join(places, "pharmacyID").groupBy("medicineID", "city", "state").agg(F.sum("in_stock").alias("_city"))
    others = F.coalesce("_city", F.lit(0)) - F.when(F.col("_city").isNotNull(), F.col("in_stock")).otherwise(0)
    return (short.join(places, "pharmacyID", "left").join(in_city, ["medicineID", "city", "state"], "left")
            .select("pharmacyID", "medicineID", "prescribed", "in_stock", (F.col("prescribed") - F.col("in_stock")).alias("shortfall"),
                    F.when(F.col("city").isNotNull(), others).cast("long").alias("nearby")))


def stock_transfer_plan(t: CareTables, year: int = 2022) -> DataFrame:
    """Who sends how much of a medicine to whom within a city, so that the
    year's shortages are met from what other pharmacies can spare.

    Needed and spare units of a medicine in a city are laid out on one line
    each, by pharmacy. Where the lines are cut by the end of any pharmacy's
    units, every piece has one sender and one receiver: those whose units end
    there or next. So a city costs one sort of its pharmacies, not a comparison
    of all senders with all receivers.
    """
    lacking = F.coalesce("prescribed", F.lit(0)) - F.coalesce("in_stock", F.lit(0))
    units = (_prescribed(t, year).join(_held(t), ["pharmacyID", "medicineID"], "full").withColumn("lacking", lacking).where("lacking != 0")
             .join(_places(t), "pharmacyID").withColumn("needs", F.col("lacking") > 0))
    market = ["city", "state", "medicineID"]
    own_line = Window.partitionBy(*market, "needs").orderBy("pharmacyID")
    ends = units.withColumn("end", F.sum(F.abs("lacking")).over(own_line))
    cuts = Window.partitionBy(*market).orderBy("end")
    here_or_next = cuts.rangeBetween(0, Window.unboundedFollowing)
    pieces = ends.select(
        "medicineID", F.min(F.when(~F.col("needs"), F.col("pharmacyID"))).over(here_or_next).alias("from_pharmacyID"),
        F.min(F.when(F.col("needs"), F.col("pharmacyID"))).over(here_or_next).alias("to_pharmacyID"),
        (F.col("end") - F.coalesce(F.max("end").over(cuts.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("units"))
    # Two lines cut at the same place give the same piece twice.
    return (pieces.where(F.col("from_pharmacyID").isNotNull() & F.col("to_pharmacyID").isNotNull()).distinct()
            .select("from_pharmacyID", "to_pharmacyID", "medicineID", "units"))


STOCK_TRANSFER_PLAN_SQL = """
WITH tr AS (SELECT DISTINCT treatmentID FROM treatment WHERE year(date) = 2022),
l AS (SELECT pharmacyID, treatmentID, unnest(lines).medicineID AS medicineID, unnest(lines).quantity AS q FROM (SELECT DISTINCT * FROM prescription)),
p AS (SELECT pharmacyID, medicineID, sum(q) AS prescribed FROM l WHERE treatmentID IN (FROM tr) AND medicineID IS NOT NULL GROUP BY ALL),
h AS (SELECT pharmacyID, medicineID, quantity AS held FROM stock_update QUALIFY row_number() OVER (PARTITION BY pharmacyID, medicineID ORDER BY seq DESC) = 1),
b AS (SELECT pharmacyID, medicineID, coalesce(prescribed, 0) - coalesce(held, 0) AS lacking, city, state
      FROM p FULL JOIN h USING (pharmacyID, medicineID) JOIN pharmacy USING (pharmacyID) JOIN address USING (addressID) WHERE city IS NOT NULL AND state IS NOT NULL),
u AS (SELECT *, sum(abs(lacking)) OVER (PARTITION BY city, state, medicineID, lacking > 0 ORDER BY pharmacyID) AS e FROM b WHERE lacking <> 0)
SELECT s.pharmacyID AS from_pharmacyID, n.pharmacyID AS to_pharmacyID, s.medicineID,
       CAST(least(s.e, n.e) - greatest(s.e + s.lacking, n.e - n.lacking) AS BIGINT) AS units
FROM u s JOIN u n ON s.city = n.city AND s.state = n.state AND s.medicineID = n.medicineID AND s.lacking < 0 AND n.lacking > 0
WHERE least(s.e, n.e) > greatest(s.e + s.lacking, n.e - n.lacking)
"""


def stock_at_treatment(t: CareTables) -> DataFrame:
    """Every prescribed medicine with the stock its pharmacy last reported up to
    the day of the treatment.

    A report is current from its day until the day of one with a higher ``seq``.
    It is listed under each year of treatments in that time, so a line is compared
    with at most one report for each day of its year, however long the history is.
    """
    lines = (explode_lines(t.prescriptions("pharmacyID", "treatmentID", "lines"), ["pharmacyID", "treatmentID"]).where(F.col("medicineID").isNotNull())
             .groupBy("prescriptionID", "medicineID", "pharmacyID", "treatmentID").agg(F.sum("quantity").cast("long").alias("quantity"))
             .join(t.treatments("date"), "treatmentID", "left").drop("treatmentID"))
    pair = ["pharmacyID", "medicineID"]
    in_order = Window.partitionBy(*pair).orderBy("since")
    reports = (t.stock_update.where(F.col("updated_at").isNotNull()).groupBy(*pair, F.to_date("updated_at").alias("since"))
               .agg(F.max(F.struct("seq", "quantity", "updated_at")).alias("report"))
               .withColumn("last", F.max("report").over(in_order)).where(F.col("report") == F.col("last"))
               .withColumn("until", F.lead("since").over(in_order)))
    years = t.treatment.select(F.year("date").alias("year")).distinct()
    current = reports.join(F.broadcast(years), F.col("year").between(F.year("since"), F.coalesce(F.year("until"), F.col("year"))))
    then = [F.col(f"line.{c}") == F.col(f"stock.{c}") for c in pair] + [
        F.year("date") == F.col("year"), F.col("date") >= F.col("since"), F.col("until").isNull() | (F.col("date") < F.col("until"))]
    return lines.alias("line").join(current.alias("stock"), then, "left").select(
        "prescriptionID", "line.medicineID", "line.pharmacyID", "date", "quantity", F.col("report.quantity").cast("long").alias("in_stock"),
        F.col("report.updated_at").cast("timestamp_ntz").alias("reported_at"))


STOCK_AT_TREATMENT_SQL = """
WITH l AS (SELECT prescriptionID, pharmacyID, treatmentID, unnest(lines).medicineID AS medicineID, unnest(lines).quantity AS q FROM (SELECT DISTINCT * FROM prescription)),
d AS (SELECT prescriptionID, medicineID, pharmacyID, treatmentID, CAST(sum(q) AS BIGINT) AS quantity FROM l WHERE medicineID IS NOT NULL GROUP BY ALL),
r AS (SELECT d.*, t.date FROM d LEFT JOIN (SELECT DISTINCT treatmentID, date FROM treatment) t USING (treatmentID)),
a AS (SELECT r.prescriptionID, r.medicineID, r.pharmacyID, r.date, r.quantity, arg_max({'quantity': s.quantity, 'at': s.updated_at}, s.seq) AS x
      FROM r LEFT JOIN stock_update s ON s.pharmacyID = r.pharmacyID AND s.medicineID = r.medicineID AND CAST(s.updated_at AS DATE) <= r.date GROUP BY ALL)
SELECT prescriptionID, medicineID, pharmacyID, date, quantity, CAST(x.quantity AS BIGINT) AS in_stock, x.at AS reported_at FROM a
"""


def care_episodes(t: CareTables, gap_days: int = 30) -> DataFrame:
    """Each patient's treatments in episodes: one belongs to the episode of the
    treatment before it if it is at most ``gap_days`` days later.

    Episodes are found on the distinct days of a patient, so a patient with
    very many treatments has no more rows in order than there are days.
    """
    known = F.col("patientID").isNotNull() & F.col("date").isNotNull()
    treated = t.treatments("patientID", "date", "diseaseID", "claimID", where=known)
    in_order = Window.partitionBy("patientID").orderBy("date")
    opens = F.coalesce(F.date_diff("date", F.lag("date").over(in_order)) > gap_days, F.lit(True))
    # Copies of a treatment change neither the days nor the claims of an episode.
    delivered = t.treatment.where(known)
    days = (delivered.select("patientID", "date").distinct().withColumn("opened", F.when(opens, F.col("date")))
            .withColumn("first_date", F.max("opened").over(in_order)).drop("opened"))
    episode = ["patientID", "first_date"]
    diseases = (treated.join(days, ["patientID", "date"]).groupBy(*episode, "diseaseID")
                .agg(F.max("date").alias("last"), F.count(F.lit(1)).alias("n")))
    claims = (delivered.where(F.col("claimID").isNotNull()).select("patientID", "date", "claimID").join(days, ["patientID", "date"])
              .select(*episode, "claimID").distinct().join(t.claims("balance"), "claimID"))
    return diseases.unionByName(claims, allowMissingColumns=True).groupBy(*episode).agg(
        F.max("last").alias("last_date"), F.sum("n").alias("treatments"), F.count("diseaseID").alias("diseases"),
        F.count("claimID").alias("claims"), F.coalesce(F.sum("balance"), F.lit(0)).alias("balance"))


CARE_EPISODES_SQL = """
WITH t AS (SELECT DISTINCT * FROM treatment WHERE date IS NOT NULL AND patientID IS NOT NULL),
o AS (SELECT *, lag(date) OVER (PARTITION BY patientID ORDER BY date) AS before FROM t),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR date - before > 30 THEN 1 ELSE 0 END) OVER (PARTITION BY patientID ORDER BY date) AS episode FROM o),
e AS (SELECT patientID, episode, min(date) AS first_date, max(date) AS last_date, count(*) AS treatments, count(DISTINCT diseaseID) AS diseases FROM n GROUP BY ALL),
c AS (SELECT patientID, episode, count(*) AS claims, sum(balance) AS balance
      FROM (SELECT DISTINCT patientID, episode, claimID FROM n) JOIN (SELECT DISTINCT * FROM claim) USING (claimID) GROUP BY ALL)
SELECT patientID, first_date, last_date, treatments, diseases, coalesce(claims, 0) AS claims, CAST(coalesce(balance, 0) AS BIGINT) AS balance
FROM e LEFT JOIN c USING (patientID, episode)
"""


def _month(date: Column) -> Column:
    """Months since year 0."""
    return F.year(date) * 12 + F.month(date) - 1


def disease_outbreaks(t: CareTables, months: int = 12, factor: float = 3, min_cases: int = 3) -> DataFrame:
    """Months in which a state had far more cases of a disease than usual.

    Usual is the mean of the months before; far more is ``factor`` population
    standard deviations above it. The comparison is made on whole numbers, so
    a month exactly at the limit never counts by rounding.
    """
    known = F.col("date").isNotNull() & F.col("diseaseID").isNotNull()
    cases = (resident_treatment_counts(t, ["diseaseID", _month(F.col("date")).alias("m")], known, through_patient=False)
             .where(F.col("state").isNotNull()).groupBy("state", "diseaseID", "m").agg(F.sum("n").alias("cases")))
    # A window holds at most one row per month of one disease in one state;
    # months without cases add nothing to either sum.
    before = Window.partitionBy("state", "diseaseID").orderBy("m").rangeBetween(-months, -1)
    s, squares = F.coalesce(F.sum("cases").over(before), F.lit(0)), F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0))
    start = cases.agg(F.min("m")).scalar() + months
    spread, above = months * F.col("squares") - F.col("s") * F.col("s"), months * F.col("cases") - F.col("s")
    return (cases.withColumns({"s": s, "squares": squares})
            .where((F.col("m") >= start) & (F.col("cases") >= min_cases) & (above > 0) & (above * above > factor * factor * spread))
            .select("state", "diseaseID", F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
                    F.col("cases").cast("long").alias("cases"), (F.col("s") / months).alias("expected"), (F.sqrt(spread) / months).alias("deviation")))


def research_extract(t: CareTables, k: int = 11, secret: str | None = None) -> DataFrame:
    """Treatments without names, exact dates or addresses, in groups of at
    least ``k`` patients of one state and cohort.

    Patients get a code keyed with ``secret``; without one, a new secret is
    drawn and forgotten, so two extracts cannot be linked.
    """
    secret = secret or secrets.token_hex(32)
    people = (patient_cohorts_spec(t).select("patientID", "cohort").join(residents(t).select("patientID", "state"), "patientID")
              .where(F.col("cohort").isNotNull() & F.col("state").isNotNull()))
    rows = t.treatments("patientID", "date", "diseaseID", "claimID").join(people, "patientID")
    large = (rows.select("state", "cohort", "patientID").distinct().groupBy("state", "cohort")
             .agg(F.count(F.lit(1)).alias("_patients")).where(F.col("_patients") >= k).select("state", "cohort"))
    code = F.sha2(F.concat(F.lit(secret), F.col("patientID").cast("string"), F.lit(secret)), 256)
    return rows.join(large, ["state", "cohort"], "left_semi").select(
        code.alias("patient_code"), F.year("date").alias("year"), "diseaseID", "state", "cohort", F.col("claimID").isNotNull().alias("claimed"))


def treatment_forecast(t: CareTables, year: int = 2022) -> DataFrame:
    """Expected and actual treatments of each disease in each month of a year.

    Three forecasts are tried on the year before: the same month a year
    earlier, that year's monthly mean, and the mean of both. The one with the
    smallest total error there is used for every disease.
    """
    counts = (t.treatments("diseaseID", "date", where=F.col("diseaseID").isNotNull() & F.col("date").isNotNull() & (F.col("date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
              .groupBy("diseaseID", F.year("date").alias("y"), F.month("date").alias("month")).agg(F.count(F.lit(1)).alias("n")))

    def forecasts(target: int) -> DataFrame:
        """At most twelve rows per disease, made from the years before."""
        earlier = counts.where(F.col("y") < target)
        grid = earlier.select("diseaseID").distinct().select("diseaseID", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
        last = earlier.where(F.col("y") == target - 1)
        mean = last.groupBy("diseaseID").agg((F.sum("n") / 12).alias("mean"))
        actual = counts.where(F.col("y") == target).select("diseaseID", "month", F.col("n").alias("actual"))
        rows = (grid.join(last.select("diseaseID", "month", F.col("n").alias("same")), ["diseaseID", "month"], "left")
                .join(mean, "diseaseID", "left").join(actual, ["diseaseID", "month"], "left").na.fill(0, ["same", "mean", "actual"]))
        return rows.withColumn("both", (F.col("same") + F.col("mean")) / 2)

    errors = forecasts(year - 1).agg(*(F.coalesce(F.sum(F.abs(F.col(c) - F.col("actual"))), F.lit(0.0)).alias(c) for c in ("same", "mean", "both")))
    best = errors.select(F.when((F.col("both") <= F.col("mean")) & (F.col("both") < F.col("same")), "both")
                         .when(F.col("mean") < F.col("same"), "mean").otherwise("same")).scalar()
    chosen = F.when(best == "both", F.col("both")).when(best == "mean", F.col("mean")).otherwise(F.col("same"))
    return forecasts(year).select("diseaseID", "month", chosen.cast("double").alias("forecast"), F.col("actual").cast("long").alias("actual"))


def patient_return_risk(t: CareTables, year: int = 2022, weight: int = 20) -> DataFrame:
    """Each patient's chance of a treatment in a year, and whether there was one.

    Patients are grouped by their treatments in the year before and in all years
    before that. A group's risk is the share of such patients who came back one
    year earlier, drawn towards the share of all patients as if ``weight`` more
    of them were in the group. The year itself teaches nothing.
    """
    visits = (t.treatments("patientID", F.year("date").alias("y"), where=F.col("patientID").isNotNull() & (F.col("date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
              .groupBy("patientID", "y").agg(F.count(F.lit(1)).alias("n")))
    group = ["recent", "older"]

    def histories(target: int) -> DataFrame:
        known = visits.groupBy("patientID").agg(*(F.sum(F.when(which, F.col("n")).otherwise(0)).alias(name) for name, which in (
            ("recent", F.col("y") == target - 1), ("older", F.col("y") < target - 1), ("came", F.col("y") == target))))
        rows = t.patient.select("patientID").join(known, "patientID", "left").na.fill(0, [*group, "came"])
        return rows.select("patientID", F.least("recent", F.lit(6)).alias("recent"), F.least("older", F.lit(12)).alias("older"), (F.col("came") > 0).alias("treated"))

    lessons = histories(year - 1).groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.count_if("treated").alias("back"))
    overall = F.coalesce(lessons.agg(F.sum("back") / F.sum("n")).scalar(), F.lit(0.0))
    back, n = F.coalesce("back", F.lit(0)), F.coalesce("n", F.lit(0))
    return histories(year).join(lessons, group, "left").select("patientID", ((back + weight * overall) / (n + weight)).alias("risk"), "treated")
