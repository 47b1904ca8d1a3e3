"""People registered more than once under slightly different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.operators.components import connected_components
from carelake.operators.dedupe import dealt_by_key

# Up to so many different names at one address or phone number are compared in pairs.
FEW_NAMES = 50


def _spellings(name: Column) -> Column:
    """What two names that differ by one character have in common.

    Two names with one character replaced are equal with that place left open.
    If one has a character more, it equals the other without it. So a place
    left open (``open``) joins all names that have it, and a shortened name
    joins those that are spelt like it in full (``full``).
    """
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name))).otherwise(F.array().cast("array<int>"))
    before, after = (lambda i: F.substring(name, F.lit(1), i - 1)), (lambda i: F.substring(name, i + 1, F.length(name)))
    entry = lambda kind, text: F.struct(F.lit(kind != "open").alias("whole"), F.lit(kind == "full").alias("full"), text.alias("spelling"))
    return F.concat(F.array(entry("full", name)), F.transform(places, lambda i: entry("short", F.concat(before(i), after(i)))),
                    F.transform(places, lambda i: entry("open", F.concat(before(i), F.lit("\0"), after(i)))))


def _linked_by_spelling(people: DataFrame) -> DataFrame:
    """Links between people (personID, kind, value, name) of one contact whose
    names have a spelling in common."""
    spelt = people.select("personID", "kind", "value", F.explode(_spellings(F.col("name"))).alias("s")).select("personID", "kind", "value", "s.*")
    where = ["kind", "value", "whole", "spelling"]
    # A shortened name links to nobody unless someone is spelt so in full.
    head = (spelt.groupBy(*where).agg(F.min(F.when(F.col("full") | ~F.col("whole"), F.col("personID"))).alias("head"), F.count(F.lit(1)).alias("n"))
            .where(F.col("head").isNotNull() & (F.col("n") > 1)))
    return spelt.join(head, where).where(F.col("personID") != F.col("head")).select("personID", "head")


def duplicate_people(registrations: DataFrame) -> DataFrame:
    """Registrations (the columns of person) that belong to one human: their
    names differ by at most one character and their phone number or address is
    equal, directly or through others.

    Everyone with the same name at one address or phone number is linked to one
    of them, who alone stands for that name. The names of a household are then
    compared with each other. Where more than ``FEW_NAMES`` meet, no pairs are
    formed: names are linked through their spellings, so an address that very
    many people share costs one row for each character of their names.
    """
    name = F.lower(F.regexp_replace("personName", r"(?U)^\s+|\s+$", ""))
    contacts = F.explode(F.array(*(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value")) for c in ("phoneNumber", "addressID")))).alias("contact")
    people = (registrations.where(F.col("personName").isNotNull()).select("personID", name.alias("name"), contacts)
              .select("personID", "name", "contact.*").where(F.col("value").isNotNull()))
    contact = ["kind", "value"]
    people = dealt_by_key(people, *contact, "name")
    named = people.groupBy(*contact, "name").agg(F.min("personID").alias("head"))
    same = people.join(named, [*contact, "name"]).where(F.col("personID") != F.col("head")).select("personID", "head")
    meeting = named.groupBy(*contact).agg(F.count(F.lit(1)).alias("names")).where("names > 1")
    named = dealt_by_key(named, *contact).join(meeting, contact)
    few = named.where(F.col("names") <= FEW_NAMES).select(*contact, "name", "head")
    other = few.select(*contact, F.col("name").alias("other"), F.col("head").alias("personID"))
    alike = (F.col("name") < F.col("other")) & (F.abs(F.length("name") - F.length("other")) <= 1) & (F.levenshtein("name", "other") <= 1)
    paired = few.join(other, contact).where(alike & (F.col("personID") != F.col("head"))).select("personID", "head")
    many = named.where(F.col("names") > FEW_NAMES).select(F.col("head").alias("personID"), *contact, "name")
    links = same.union(paired).union(_linked_by_spelling(many)).distinct()
    others = connected_components(links).select(F.col("node").alias("personID"), F.col("component").alias("group_id"))
    sizes = others.groupBy("group_id").agg((F.count(F.lit(1)) + 1).alias("size"))
    members = others.union(sizes.select("group_id", "group_id"))
    return members.join(sizes, "group_id").select("personID", "group_id", "size")
