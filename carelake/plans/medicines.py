"""Medicine catalogue reports: type labels, price bands, price against the
mean, and the makers of a substance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.ranking import top_k

# Words for the product-type codes 1 to 8, in code order.
PRODUCT_TYPE_NAMES = ("Generic", "Patent", "Reference", "Similar", "New", "Specific", "Biological", "Dinamized")


def medicine_type_labels(medicine: DataFrame) -> DataFrame:
    """Medicines of types 1-3 taxed ``I`` and types 4-6 taxed ``II``, with the
    word for their type."""
    ptype, tax = F.col("productType"), F.col("taxCriteria")
    keep = (ptype.between(1, 3) & (tax == "I")) | (ptype.between(4, 6) & (tax == "II"))
    names = F.array(*[F.lit(n) for n in PRODUCT_TYPE_NAMES])
    type_name = F.when(ptype.between(1, len(PRODUCT_TYPE_NAMES)), F.element_at(names, ptype))
    return medicine.where(keep).select("medicineID", "productName", "productType", "taxCriteria",
                                       type_name.alias("type_name"))


MEDICINE_TYPE_LABELS_SQL = """
SELECT medicineID, productName, productType, taxCriteria,
  ['Generic', 'Patent', 'Reference', 'Similar', 'New', 'Specific', 'Biological', 'Dinamized'][productType] AS type_name
FROM medicine WHERE (productType BETWEEN 1 AND 3 AND taxCriteria = 'I') OR (productType BETWEEN 4 AND 6 AND taxCriteria = 'II')
"""


def _versus_average(medicine: DataFrame) -> DataFrame:
    a = medicine.agg(F.round(F.avg("maxPrice"), 2)).scalar()
    p = F.col("maxPrice")
    category = F.when(p > a * 2, "Costly").when(p < a / 2, "Affordable")
    return (medicine.withColumn("category", category).where(F.col("category").isNotNull())
            .withColumn("avg_price", a.cast("double")))


def medicine_price_vs_average(medicine: DataFrame) -> DataFrame:
    """Medicines priced above twice or below half the mean price (rounded to
    cents), labelled costly or affordable; the mean is a scalar subquery,
    computed once."""
    return _versus_average(medicine).select("medicineID", "maxPrice", "avg_price", "category")


MEDICINE_PRICE_VS_AVERAGE_SQL = """
WITH a AS (SELECT round(avg(maxPrice), 2) AS a FROM medicine)
SELECT medicineID, maxPrice, CAST(a.a AS DOUBLE) AS avg_price,
  CASE WHEN maxPrice > 2 * a.a THEN 'Costly' ELSE 'Affordable' END AS category
FROM medicine, a WHERE maxPrice > 2 * a.a OR maxPrice < a.a / 2
"""


def medicine_price_vs_average_spec(medicine: DataFrame) -> DataFrame:
    """Hospital-exclusive medicines far from the mean price of all medicines."""
    return (_versus_average(medicine).where(F.col("hospitalExclusive") == "S")
            .select("medicineID", "productName", "maxPrice", "avg_price", "category"))


MEDICINE_PRICE_VS_AVERAGE_SPEC_SQL = """
WITH a AS (SELECT round(avg(maxPrice), 2) AS a FROM medicine)
SELECT medicineID, productName, maxPrice, CAST(a.a AS DOUBLE) AS avg_price,
  CASE WHEN maxPrice > 2 * a.a THEN 'Costly' ELSE 'Affordable' END AS category
FROM medicine, a WHERE hospitalExclusive = 'S' AND (maxPrice > 2 * a.a OR maxPrice < a.a / 2)
"""


def _price_bands(medicine: DataFrame, low: float, high: float) -> DataFrame:
    p = F.col("maxPrice")
    category = F.when(p > F.lit(high), "Pricey").when(p < F.lit(low), "Affordable")
    return medicine.select("medicineID", "companyName", "productName", "description", "maxPrice",
                           category.alias("category"))


def medicine_price_bands(medicine: DataFrame, low: float = 5, high: float = 1000) -> DataFrame:
    """Every medicine labelled pricey, affordable or neither; cheapest first."""
    return _price_bands(medicine, low, high).orderBy(F.col("maxPrice").asc_nulls_first())


MEDICINE_PRICE_BANDS_SQL = """
SELECT medicineID, companyName, productName, description, maxPrice,
  CASE WHEN maxPrice > 1000 THEN 'Pricey' WHEN maxPrice < 5 THEN 'Affordable' END AS category
FROM medicine
"""


def medicine_price_bands_spec(medicine: DataFrame, low: float = 5, high: float = 1000) -> DataFrame:
    """Only medicines labelled pricey or affordable; most expensive first."""
    return (_price_bands(medicine, low, high).where(F.col("category").isNotNull())
            .orderBy(F.col("maxPrice").desc()))


MEDICINE_PRICE_BANDS_SPEC_SQL = f"SELECT * FROM ({MEDICINE_PRICE_BANDS_SQL}) WHERE category IS NOT NULL"


def top_substance_makers(medicine: DataFrame, substance: str = "ranitidina", k: int = 3) -> DataFrame:
    """The k makers with the most products whose substance contains the text
    (any case); ties by maker name."""
    matching = medicine.where(F.lower("substanceName").contains(F.lit(substance.lower())))
    per_maker = matching.groupBy("companyName").agg(F.count(F.lit(1)).alias("products"))
    return top_k(per_maker, k, [F.col("products").desc(), F.col("companyName").asc_nulls_first()])


TOP_SUBSTANCE_MAKERS_SQL = """
SELECT companyName, count(*) AS products FROM medicine WHERE substanceName ILIKE '%ranitidina%'
GROUP BY companyName ORDER BY products DESC, companyName NULLS FIRST LIMIT 3
"""
