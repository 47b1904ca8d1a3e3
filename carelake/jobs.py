"""Ready-to-run jobs: each takes a SparkSession and a folder of tables.

Every job reads ``<folder>/<table>.parquet`` for the tables it needs, with
their declared schemas, runs one report, lookup or maintenance job with its
default parameters, and returns the result DataFrame without acting on it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import (baskets, changes, deliveries, diseases, geography, increments, insurance, medicines, operations, patients,
                            pharmacies, quality, refresh, rollups)
from carelake.session import new_work_folder
from carelake.sources import store
from carelake.sources.tables import CareTables, read_table
from carelake.streaming import places

Job = Callable[[SparkSession, str], DataFrame]


def _on_folder(report: Callable[..., DataFrame], **params) -> Job:
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return report(CareTables.from_folder(spark, folder), **params)

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = report.__doc__
    job.report = report
    job.kind = "report"
    return job


def _on_table(report: Callable[..., DataFrame], table: str, **params) -> Job:
    """A job for a report that reads a single table."""
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return report(CareTables.from_folder(spark, folder)[table], **params)

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = report.__doc__
    job.report = lambda t: report(t[table], **params)
    job.kind = "report"
    return job


# Patients
treatments_by_age_band = _on_folder(patients.treatments_by_age_band)
treatments_by_age = _on_folder(patients.treatments_by_age)
treatments_by_age_spec = _on_folder(patients.treatments_by_age_spec)
patient_cohorts = _on_folder(patients.patient_cohorts)
patient_cohorts_spec = _on_folder(patients.patient_cohorts_spec)
cohort_listing = _on_folder(patients.cohort_listing)
cohort_listing_spec = _on_folder(patients.cohort_listing_spec)
repeat_patients = _on_folder(patients.repeat_patients)
gender_claim_ratio = _on_folder(patients.gender_claim_ratio)

# Operations
claim_reconciliation = _on_folder(operations.claim_reconciliation)
stock_shortfall = _on_folder(operations.stock_shortfall)
disease_outbreaks = _on_folder(operations.disease_outbreaks)
stock_at_treatment = _on_folder(operations.stock_at_treatment)
stock_transfer_plan = _on_folder(operations.stock_transfer_plan)
care_episodes = _on_folder(operations.care_episodes)
patient_return_risk = _on_folder(operations.patient_return_risk)
treatment_forecast = _on_folder(operations.treatment_forecast)

# Diseases
disease_gender_ratio = _on_folder(diseases.disease_gender_ratio)
disease_gender_counts = _on_folder(diseases.disease_gender_counts)
disease_gender_counts_spec = _on_folder(diseases.disease_gender_counts_spec)
disease_gender_report = _on_folder(diseases.disease_gender_report)
disease_gender_report_spec = _on_folder(diseases.disease_gender_report_spec)
household_disease_clusters = _on_folder(diseases.household_disease_clusters)
household_disease_clusters_spec = _on_folder(diseases.household_disease_clusters_spec)
disease_claim_counts = _on_folder(diseases.disease_claim_counts)
disease_claim_counts_spec = _on_folder(diseases.disease_claim_counts_spec)
disease_claim_level = _on_folder(diseases.disease_claim_level)
state_disease_extremes = _on_folder(diseases.state_disease_extremes)
state_disease_extremes_spec = _on_folder(diseases.state_disease_extremes_spec)
state_disease_rollup = _on_folder(diseases.state_disease_rollup)
state_disease_rollup_spec = _on_folder(diseases.state_disease_rollup_spec)
top_disease_per_city = _on_folder(diseases.top_disease_per_city)
city_disease_ranking = _on_folder(diseases.city_disease_ranking)
city_disease_ranking_spec = _on_folder(diseases.city_disease_ranking_spec)
most_treated_disease = _on_folder(diseases.most_treated_disease)
treated_count = _on_folder(diseases.treated_count)
treated_count_spec = _on_folder(diseases.treated_count_spec)

# States and cities
state_claim_ratio = _on_folder(geography.state_claim_ratio)
state_person_patient_ratio = _on_folder(geography.state_person_patient_ratio)
state_unclaimed_share = _on_folder(geography.state_unclaimed_share)
state_unclaimed_share_spec = _on_folder(geography.state_unclaimed_share_spec)
city_patient_share = _on_folder(geography.city_patient_share)
city_patient_share_spec = _on_folder(geography.city_patient_share_spec)
city_entity_counts = _on_folder(geography.city_entity_counts)
city_entity_counts_spec = _on_folder(geography.city_entity_counts_spec)
underserved_cities = _on_folder(geography.underserved_cities)
state_recommendation = _on_folder(geography.state_recommendation)
state_recommendation_spec = _on_folder(geography.state_recommendation_spec)

# Pharmacies and prescriptions
pharmacy_inventory_value = _on_folder(pharmacies.pharmacy_inventory_value)
pharmacy_inventory_value_spec = _on_folder(pharmacies.pharmacy_inventory_value_spec)
pharmacy_quantity_stats = _on_folder(pharmacies.pharmacy_quantity_stats)
pharmacy_quantity_stats_spec = _on_folder(pharmacies.pharmacy_quantity_stats_spec)
exclusive_prescriptions_by_pharmacy = _on_folder(pharmacies.exclusive_prescriptions_by_pharmacy)
tax_class_quantity = _on_folder(pharmacies.tax_class_quantity)
prescription_quantity_tags = _on_folder(pharmacies.prescription_quantity_tags)
pharmacy_prescription_tags = _on_folder(pharmacies.pharmacy_prescription_tags)
above_average_prescriptions = _on_folder(pharmacies.above_average_prescriptions)
inventory_tags = _on_folder(pharmacies.inventory_tags)
inventory_tags_spec = _on_folder(pharmacies.inventory_tags_spec)
pharmacy_dispensed_quantity = _on_folder(pharmacies.pharmacy_dispensed_quantity)
pharmacy_dispensed_quantity_spec = _on_folder(pharmacies.pharmacy_dispensed_quantity_spec)
pharmacy_disease_year_pivot = _on_folder(pharmacies.pharmacy_disease_year_pivot)
top_pharmacies_for_disease = _on_folder(pharmacies.top_pharmacies_for_disease)
top_pharmacies_for_disease_spec = _on_folder(pharmacies.top_pharmacies_for_disease_spec)
pharmacies_stocking = _on_folder(pharmacies.pharmacies_stocking)
pharmacy_cost_estimate = _on_folder(pharmacies.pharmacy_cost_estimate)
pharmacy_cost_estimate_spec = _on_folder(pharmacies.pharmacy_cost_estimate_spec)
pharmacy_prescription_rollup = _on_folder(pharmacies.pharmacy_prescription_rollup)
pharmacy_prescription_rollup_spec = _on_folder(pharmacies.pharmacy_prescription_rollup_spec)

# Medicines
medicine_type_labels = _on_table(medicines.medicine_type_labels, "medicine")
medicine_price_vs_average = _on_table(medicines.medicine_price_vs_average, "medicine")
medicine_price_vs_average_spec = _on_table(medicines.medicine_price_vs_average_spec, "medicine")
medicine_price_bands = _on_table(medicines.medicine_price_bands, "medicine")
medicine_price_bands_spec = _on_table(medicines.medicine_price_bands_spec, "medicine")
top_substance_makers = _on_table(medicines.top_substance_makers, "medicine")

# Insurance
plan_extremes_per_disease = _on_folder(insurance.plan_extremes_per_disease)
plan_claim_counts = _on_folder(insurance.plan_claim_counts)
company_plan_extremes = _on_folder(insurance.company_plan_extremes)
company_plan_extremes_spec = _on_folder(insurance.company_plan_extremes_spec)
insurer_state_targeting = _on_folder(insurance.insurer_state_targeting)
insurer_state_targeting_spec = _on_folder(insurance.insurer_state_targeting_spec)
plan_claim_extremes = _on_folder(insurance.plan_claim_extremes)
plan_claim_extremes_spec = _on_folder(insurance.plan_claim_extremes_spec)
company_plan_performance = _on_folder(insurance.company_plan_performance)
company_plan_performance_spec = _on_folder(insurance.company_plan_performance_spec)
average_claim_balance = _on_folder(insurance.average_claim_balance)
year_plan_rollup = _on_folder(insurance.year_plan_rollup)
year_plan_rollup_spec = _on_folder(insurance.year_plan_rollup_spec)

# Rollups
state_gender_rollup = _on_folder(rollups.state_gender_rollup)
state_gender_rollup_spec = _on_folder(rollups.state_gender_rollup_spec)
disease_gender_rollup = _on_folder(rollups.disease_gender_rollup)
disease_gender_rollup_spec = _on_folder(rollups.disease_gender_rollup_spec)


# Tables, checks and changes. These jobs write what they produce under a
# fresh folder of the cluster's checkpoint root and return it read back.

def _write_and_read(spark: SparkSession, df: DataFrame, purpose: str, name: str, **write_args) -> DataFrame:
    root = new_work_folder(spark, purpose)
    store.write_table(df, root, name, **write_args)
    return store.read_stored(spark, root, name)


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored treatment row, repeated rows included, with the declared types."""
    return read_table(spark, folder, "treatment")


def write_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store disease with mode replace, then again with create_if_absent
    (which keeps the stored rows), and read the table back."""
    disease = CareTables.from_folder(spark, folder).disease
    root = new_work_folder(spark, "write_tables")
    store.write_table(disease, root, "disease", store.REPLACE)
    store.write_table(disease, root, "disease", store.CREATE_IF_ABSENT)
    return store.read_stored(spark, root, "disease")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the constraint violation report."""
    report = quality.constraint_violations(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, report, "constraint_violations", "violations")


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the foreign-key orphan report."""
    report = quality.foreign_key_orphans(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, report, "foreign_key_orphans", "orphans")


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the repeated-delivery report of the fact feeds."""
    report = quality.duplicate_deliveries(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, report, "duplicate_deliveries", "duplicates")


late_stock_rows = _on_folder(quality.late_stock_rows)
late_stock_rows.kind = "check"


def insert_ignore_plans(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the plans insert-ignore style into the plan table under ``root`` (a
    new folder unless given), write the ignored rows, and return the table."""
    t = CareTables.from_folder(spark, folder)
    root = root or new_work_folder(spark, "insert_ignore_plans")
    existing = store.read_stored(spark, root, "insuranceplan") if store.table_exists(spark, root, "insuranceplan") else None
    table, ignored = changes.insert_ignore_plans(t, existing)
    store.write_table(table, root, "insuranceplan")
    store.write_table(ignored, root, "insuranceplan_ignored")
    return store.read_stored(spark, root, "insuranceplan")


def stock_snapshot_merge(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the stock feed into the stock snapshot under ``root`` (a new folder
    unless given) and return it."""
    t = CareTables.from_folder(spark, folder)
    root = root or new_work_folder(spark, "stock_snapshot_merge")
    current = store.read_stored(spark, root, "stock") if store.table_exists(spark, root, "stock") else None
    store.write_table(changes.merge_stock(t.stock_update, current), root, "stock")
    return store.read_stored(spark, root, "stock").select("pharmacyID", "medicineID", "quantity", "discount")


assign_log_sequence = _on_folder(changes.assign_log_sequence)
assign_log_sequence.kind = "change"
clean_text_names = _on_folder(changes.clean_text_names)
clean_text_names.kind = "change"


def inventory_change_log(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the stock changes of the feed to the change log under ``root`` (a new
    folder unless given), write the new stock, and return the log. However the
    feed is split into runs, the log is that of one run over all of it."""
    t = CareTables.from_folder(spark, folder)
    root = root or new_work_folder(spark, "inventory_change_log")
    append_stock_changes(t, root)
    return store.read_stored(spark, root, "keeplog")


def append_stock_changes(t: CareTables, root: str) -> None:
    """Continue the change log and the stock stored under ``root``.

    What lasts is the table of stock rows, which each run extends in one
    commit. Log and stock are written anew from it: a late row changes the
    entries around it and the ids after it, and a run that stopped half-way is
    completed by the next one.
    """
    new = t.stock_update.select(*changes.STOCK_KEY, "seq", "quantity", "discount").dropDuplicates([*changes.STOCK_KEY, "seq"])
    if store.table_exists(t.spark, root, "stock_rows"):
        new = new.join(store.read_stored(t.spark, root, "stock_rows"), [*changes.STOCK_KEY, "seq"], "left_anti")
    store.write_table(new, root, "stock_rows", store.APPEND)
    rows = store.read_stored(t.spark, root, "stock_rows")
    store.write_table(changes.inventory_change_log(rows), root, "keeplog")
    store.write_table(changes.merge_stock(rows), root, "stock")


def residence_join(spark: SparkSession, folder: str) -> DataFrame:
    """Write the treatment residence table, partitioned by year and sorted by
    date, and return it."""
    joined = refresh.residence_join(CareTables.from_folder(spark, folder)).withColumn("year", F.year("date"))
    back = _write_and_read(spark, joined, "residence_join", "residence",
                           partition_by=["year"], sort_within=["year", "date"])
    return back.drop("year")


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table of one wide row per patient and return it."""
    rows = operations.patient_summary(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, rows, "patient_summary", "patients")


def research_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write the treatments released for research and return them."""
    rows = operations.research_extract(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, rows, "research_extract", "extract")


def nightly_stock_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the nights of stock deliveries not loaded yet into the lasting
    stock and change log under ``root`` (a new folder unless given), and
    return the account of every night."""
    root = root or new_work_folder(spark, "nightly_stock_load")
    deliveries.load_nights(deliveries.read_deliveries(spark, folder), root)
    return deliveries.read_nights(spark, root)


def report_increments(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Count the treatments not counted yet into the monthly cases under
    ``root`` (a new folder unless given), and return these."""
    root = root or new_work_folder(spark, "report_increments")
    increments.load_cases(CareTables.from_folder(spark, folder), root)
    return increments.read_cases(spark, root)


def balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Write the daily summaries of claim balances and return each plan's
    spread per year, read from them."""
    daily = increments.balance_summaries(CareTables.from_folder(spark, folder))
    return increments.balance_quantiles(_write_and_read(spark, daily, "balance_quantiles", "daily_balances"))


def medicine_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """Medicines that are often prescribed together."""
    return baskets.medicine_baskets(CareTables.from_folder(spark, folder))


def claims_join(spark: SparkSession, folder: str) -> DataFrame:
    """Write the claimed-treatment table and return it."""
    joined = refresh.claims_join(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, joined, "claims_join", "claims")


def prescription_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prescription lines table and return it."""
    lines = refresh.prescription_lines(CareTables.from_folder(spark, folder))
    return _write_and_read(spark, lines, "prescription_lines", "prescription_lines")


def curate_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated tables and return their row counts."""
    t = CareTables.from_folder(spark, folder)
    root = new_work_folder(spark, "curate_fact_tables")
    versions = refresh.write_curated(t, root)
    return refresh.table_sizes(spark, root, sorted(versions))


def nightly_reports() -> dict[str, Callable[..., DataFrame]]:
    """The reports the scheduled refresh runs, by name, each a function of
    the table bundle with default parameters."""
    return {name: job.report for name, job in globals().items()
            if callable(job) and getattr(job, "report", None) is not None and getattr(job, "kind", "") == "report"}


def nightly_refresh(spark: SparkSession, folder: str, parallel_writes: int = 4, log_root: str | None = None) -> DataFrame:
    """The scheduled workload: curate the fact tables, validate the raw
    tables, continue the stock change log and the place log, and run every
    report over the curated tables, writing each result. Returns one row per
    written table with its row count.

    The report writes are independent Spark jobs; up to ``parallel_writes``
    of them are submitted at once from driver threads so small reports do
    not leave the cluster idle. The logs last from night to night when
    ``log_root`` names their folder.
    """
    raw = CareTables.from_folder(spark, folder)
    root = new_work_folder(spark, "nightly_refresh")
    written = list(refresh.write_curated(raw, root))
    outputs = {"constraint_violations": quality.constraint_violations(raw),
               "foreign_key_orphans": quality.foreign_key_orphans(raw),
               "duplicate_deliveries": quality.duplicate_deliveries(raw)}
    curated = refresh.read_curated(spark, root)
    outputs.update({f"report_{name}": report(curated) for name, report in nightly_reports().items()})
    logs = log_root or f"{root}/logs"
    append_stock_changes(raw, logs)
    log = places.read_place_log(spark, logs) if store.table_exists(spark, logs, places.LOG_NAME) else None
    store.write_table(changes.new_places_log(raw.address, log), logs, places.LOG_NAME, store.APPEND)
    with ThreadPoolExecutor(max_workers=max(1, parallel_writes)) as pool:
        futures = {name: pool.submit(store.write_table, df, root, name) for name, df in outputs.items()}
        for name, future in futures.items():
            future.result()
            written.append(name)
    return refresh.table_sizes(spark, root, written).union(refresh.table_sizes(spark, logs, ["keeplog", places.LOG_NAME]))
