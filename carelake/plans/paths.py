"""The join paths most reports share.

Treatments are the fact table; patients, persons and addresses grow with it;
diseases, insurers, plans and medicines are small and fixed. Reports that
count treatments per place or per person first count the distinct treatments
per patient (or per claim plan), so a patient or disease holding a large share
of the rows reaches the joins as a handful of pre-aggregated rows rather than
as one oversized join partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.dedupe import dealt_by_key
from carelake.sources.tables import CareTables


def residents(t: CareTables, through_patient: bool = True) -> DataFrame:
    """One row per person (or patient) with the address they live at.

    Columns: patientID (the person's ID), personName, gender, addressID, city,
    state, and dob when ``through_patient``. Inner joins throughout, so people
    without an address row, or without a patient row, drop out.
    """
    person = t.person.select(F.col("personID").alias("patientID"), "personName", "gender", "addressID")
    address = t.address.select("addressID", "city", "state")
    people = person.join(address, "addressID")
    if through_patient:
        people = t.patient.select("patientID", "dob").join(people, "patientID")
    return people


def treatment_counts(t: CareTables, by: Sequence[str | Column] = (), where: Column | None = None,
                     count: str = "n") -> DataFrame:
    """Distinct treatments counted per patient and the given treatment columns.

    ``by`` holds treatment column names or aliased expressions over them
    (``F.year("date").alias("year")``); only those columns and the patient
    are carried through the de-duplication.
    """
    names = [b if isinstance(b, str) else t.treatment.select(b).columns[0] for b in by]
    base = t.treatments("patientID", *by, where=F.col("patientID").isNotNull() if where is None
                        else (where & F.col("patientID").isNotNull()))
    return base.groupBy("patientID", *names).agg(F.count(F.lit(1)).alias(count))


def resident_treatment_counts(t: CareTables, by: Sequence[str] = (), where: Column | None = None,
                              through_patient: bool = True) -> DataFrame:
    """Per-patient treatment counts joined to where the patient lives.

    Columns: the resident columns, the ``by`` columns and ``n``.
    """
    counts = treatment_counts(t, by, where)
    return counts.join(residents(t, through_patient), "patientID")


def claimed_treatments(t: CareTables, columns: Sequence[str | Column] = ("diseaseID", "date"),
                       where: Column | None = None) -> DataFrame:
    """Distinct treatments joined to their distinct claim rows.

    Columns: treatmentID, claimID, balance, uin and the requested treatment
    columns. Treatments whose claimID has no claim row drop out.
    """
    not_null = F.col("claimID").isNotNull()
    treat = t.treatment.where(not_null if where is None else where & not_null).select("treatmentID", "claimID", *columns)
    return joined_once(t, treat, t.claim.select("claimID", "balance", "uin"), "claimID")


def joined_once(t: CareTables, feed: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Two fact feeds joined on ``key``, repeated rows of either counted once.

    ``other`` is reduced where the join needs it, and ``feed`` after the join,
    when its copies already share a partition: each feed is shuffled once.
    """
    if t.clean:
        return feed.join(other, key)
    return feed.join(dealt_by_key(other, key).distinct(), key).distinct()


def plans_with_company(t: CareTables) -> DataFrame:
    """Plans (first row per uin) with their insurer; inner join on companyID."""
    company = t.insurancecompany.select("companyID", "companyName")
    return t.plans().join(company, "companyID")


def treated_in(t: CareTables, where: Column) -> DataFrame:
    """IDs of treatments matching a date filter; for semi joins, so repeated
    treatment rows never multiply prescriptions."""
    return t.treatment.where(where).select("treatmentID")


def prescriptions_with_treatment(t: CareTables, columns: Sequence[str | Column],
                                 treatment_columns: Sequence[str | Column],
                                 where: Column | None = None) -> DataFrame:
    """Distinct prescriptions joined to the distinct treatment they belong to.

    ``where`` filters the treatments (a date range, typically) before the
    join, so only the matching treatment rows are shuffled.
    """
    presc = t.prescription.where(F.col("treatmentID").isNotNull()).select("prescriptionID", "treatmentID", *columns)
    treat = (t.treatment if where is None else t.treatment.where(where)).select("treatmentID", *treatment_columns)
    return joined_once(t, presc, treat, "treatmentID")
