"""Declared schemas of the twelve tables.

Tables are always read with these schemas, never inferred, so a file with a
drifted type fails at the scan instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType([
    T.StructField("addressID", T.LongType()),
    T.StructField("address1", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
])

PERSON = T.StructType([
    T.StructField("personID", T.LongType()),
    T.StructField("personName", T.StringType()),
    T.StructField("phoneNumber", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("addressID", T.LongType()),
])

PATIENT = T.StructType([
    T.StructField("patientID", T.LongType()),
    T.StructField("ssn", T.IntegerType()),
    T.StructField("dob", T.DateType()),
])

DISEASE = T.StructType([
    T.StructField("diseaseID", T.LongType()),
    T.StructField("diseaseName", T.StringType()),
    T.StructField("description", T.StringType()),
])

PHARMACY = T.StructType([
    T.StructField("pharmacyID", T.LongType()),
    T.StructField("pharmacyName", T.StringType()),
    T.StructField("phone", T.LongType()),
    T.StructField("addressID", T.LongType()),
])

INSURANCE_COMPANY = T.StructType([
    T.StructField("companyID", T.LongType()),
    T.StructField("companyName", T.StringType()),
    T.StructField("addressID", T.LongType()),
])

INSURANCE_PLAN = T.StructType([
    T.StructField("uin", T.StringType()),
    T.StructField("planName", T.StringType()),
    T.StructField("companyID", T.LongType()),
])

MEDICINE = T.StructType([
    T.StructField("medicineID", T.LongType()),
    T.StructField("companyName", T.StringType()),
    T.StructField("productName", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("substanceName", T.StringType()),
    T.StructField("productType", T.IntegerType()),
    T.StructField("taxCriteria", T.StringType()),
    T.StructField("hospitalExclusive", T.StringType()),
    T.StructField("governmentDiscount", T.StringType()),
    T.StructField("taxImunity", T.StringType()),
    T.StructField("maxPrice", T.DecimalType(12, 2)),
])

TREATMENT = T.StructType([
    T.StructField("treatmentID", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("patientID", T.LongType()),
    T.StructField("diseaseID", T.LongType()),
    T.StructField("claimID", T.LongType()),
])

CLAIM = T.StructType([
    T.StructField("claimID", T.LongType()),
    T.StructField("balance", T.LongType()),
    T.StructField("uin", T.StringType()),
])

LINE = T.StructType([
    T.StructField("medicineID", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

PRESCRIPTION = T.StructType([
    T.StructField("prescriptionID", T.LongType()),
    T.StructField("pharmacyID", T.LongType()),
    T.StructField("treatmentID", T.LongType()),
    T.StructField("lines", T.ArrayType(LINE)),
])

STOCK_UPDATE = T.StructType([
    T.StructField("pharmacyID", T.LongType()),
    T.StructField("medicineID", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Output tables of the two change logs.
PLACE_LOG = T.StructType([
    T.StructField("placeID", T.LongType()),
    T.StructField("placeName", T.StringType()),
    T.StructField("placeType", T.StringType()),
    T.StructField("timeAdded", T.TimestampNTZType()),
])

STOCK_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("medicineID", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "address": ADDRESS,
    "person": PERSON,
    "patient": PATIENT,
    "disease": DISEASE,
    "pharmacy": PHARMACY,
    "insurancecompany": INSURANCE_COMPANY,
    "insuranceplan": INSURANCE_PLAN,
    "medicine": MEDICINE,
    "treatment": TREATMENT,
    "claim": CLAIM,
    "prescription": PRESCRIPTION,
    "stock_update": STOCK_UPDATE,
}

TABLE_NAMES = tuple(SCHEMAS)

# Key of each fact feed. Rows of a feed that share this key are exact copies
# (a delivery repeated upstream), so one row per key is the clean table.
FACT_KEYS: dict[str, tuple[str, ...]] = {
    "treatment": ("treatmentID",),
    "claim": ("claimID",),
    "prescription": ("prescriptionID",),
    "stock_update": ("pharmacyID", "medicineID", "seq"),
}

# Primary keys of the dimension and catalogue tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "address": ("addressID",),
    "person": ("personID",),
    "patient": ("patientID",),
    "disease": ("diseaseID",),
    "pharmacy": ("pharmacyID",),
    "insurancecompany": ("companyID",),
    "insuranceplan": ("uin",),
    "medicine": ("medicineID",),
}

# Columns declared NOT NULL besides the primary keys.
NOT_NULL_COLUMNS = {
    "disease": ("diseaseName", "description"),
    "pharmacy": ("pharmacyName", "phone", "addressID"),
}

# Declared maximum lengths in characters (VARCHAR sizes).
MAX_LENGTHS = {
    "address": {"address1": 200, "city": 100, "state": 20},
    "person": {"personName": 22},
    "disease": {"diseaseName": 100, "description": 1000},
    "pharmacy": {"pharmacyName": 33},
    "insurancecompany": {"companyName": 100},
    "insuranceplan": {"uin": 25, "planName": 100},
}
