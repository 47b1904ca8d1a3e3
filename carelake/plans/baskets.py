"""Medicines that are prescribed together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir
from carelake.sources.tables import CareTables


def medicine_baskets(t: CareTables, one_in: int = 5000, min_baskets: int = 3) -> DataFrame:
    """For each set of medicines that at least ``min_baskets`` prescriptions and
    one in ``one_in`` hold together, and each medicine in it: how often it comes
    with the others, and how much more often than by chance (``lift``)."""
    ensure_checkpoint_dir(t.spark)
    medicines = F.array_sort(F.array_distinct(F.filter(F.transform("lines", lambda x: x["medicineID"]), lambda m: m.isNotNull())))
    baskets = t.prescriptions(medicines.alias("items")).where(F.size("items") > 0).select(F.monotonically_increasing_id().alias("basket"), "items").checkpoint()
    total = baskets.count()
    if not total:
        return t.spark.createDataFrame([], "others string, medicineID long, prescriptions long, confidence double, lift double")
    least = max(min_baskets, -(-total // one_in))
    counted = lambda rows, *by: rows.groupBy(*by).agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= least)
    singles = counted(baskets.select(F.explode("items").alias("a")), "a")
    in_baskets = (baskets.where(F.size("items") > 1).select("basket", "items", F.posexplode("items").alias("at", "a"))
                  .select("basket", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b")))
    pairs = counted(in_baskets, "a", "b").checkpoint()
    # All pairs of a larger set are frequent as well, so only medicines of such pairs are left to search.
    rest = (in_baskets.join(pairs.select("a", "b"), ["a", "b"]).groupBy("basket").agg(F.array_union(F.collect_set("a"), F.collect_set("b")).alias("items"))
            .where(F.size("items") > 2).select("items").checkpoint())
    sets = singles.select(F.array("a").alias("items"), "freq").union(pairs.select(F.array("a", "b"), "freq"))
    left = rest.count()
    if left >= least:
        # Half a basket less, so that rounding can't raise the limit.
        found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / left).fit(rest).freqItemsets
        sets = sets.union(found.where(F.size("items") > 2).select(F.array_sort("items"), "freq"))
    sets = sets.checkpoint()
    text = lambda items: F.array_join(F.transform(items, lambda m: m.cast("string")), "|")
    held = sets.select(text(F.col("items")).alias("others"), F.col("freq").alias("others_freq"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("medicineID"), F.col("freq").alias("own_freq"))
    rows = (sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("medicineID"))
            .select(text(F.array_remove("items", F.col("medicineID"))).alias("others"), "medicineID", F.col("freq").alias("prescriptions")))
    confidence = F.col("prescriptions") / F.col("others_freq")
    return rows.join(held, "others").join(single, "medicineID").select(
        "others", "medicineID", "prescriptions", confidence.alias("confidence"), (confidence * total / F.col("own_freq")).alias("lift"))


# Sets of two and three medicines; larger ones would each need a join of their own.
SMALL_BASKETS_SQL = """
WITH b AS (SELECT DISTINCT prescriptionID, m FROM (SELECT prescriptionID, unnest(lines).medicineID AS m FROM prescription) WHERE m IS NOT NULL),
s AS (SELECT CAST(a.m AS VARCHAR) || '|' || b.m AS items, count(*) AS n FROM b a JOIN b ON a.prescriptionID = b.prescriptionID AND a.m < b.m GROUP BY ALL
      UNION ALL
      SELECT CAST(a.m AS VARCHAR) || '|' || b.m || '|' || c.m, count(*)
      FROM b a JOIN b ON a.prescriptionID = b.prescriptionID AND a.m < b.m JOIN b c ON c.prescriptionID = b.prescriptionID AND b.m < c.m GROUP BY ALL)
SELECT items, n FROM s WHERE n >= 3 AND n * 5000 >= (SELECT count(DISTINCT prescriptionID) FROM b)
"""
