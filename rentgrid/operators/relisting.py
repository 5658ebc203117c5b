"""Units that came back on the market under a new listing id and a reworded title.

A listing continues an earlier one if both have the same address, property group,
beds, baths and size, the earlier one had left the site before the later one appeared,
and their titles share enough words.  It continues the one that left last, unless the
rents are too far apart; of several that could continue the same listing, the first to
appear does.  So every unit is a chain of listings, one after the other.

A title that only repeats the address says nothing about the unit.  Such listings are
linked only if their size is known, and so equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import dimensions as D
from rentgrid.session import pin

# Share of all words of two titles that both must hold.
LEAST_SHARED_WORDS = 0.5
# The higher of two rents, as a multiple of the lower, up to which they can be one unit's.
MOST_RENT_RATIO = 1.5


def _words(text: Column) -> Column:
    return F.filter(F.array_distinct(F.split(F.lower(text), r"[^\p{L}\p{N}]+")), lambda w: w != "")


def listing_lives(staging: DataFrame) -> DataFrame:
    """One row per listing with an address: its kind of unit, title words, time on the site and rents.

    Words of the street say nothing about the unit and are left out of the title.
    """
    street = F.lower(F.regexp_replace(F.trim("street"), r"\s+", " "))
    latest = F.max(F.struct(
        "loaded_at", "listing_name", street.alias("street"), "postal_code",
        D.property_group(F.col("property_type")).alias("property_group"), "beds_avg", "bath_avg", "size_avg",
    ))
    rent = F.when(F.col("rent_avg").isNotNull(), F.struct("loaded_at", "rent_avg"))
    lives = staging.where("listing_id is not null and loaded_at is not null").groupBy("listing_id").agg(
        latest.alias("latest"), F.min("loaded_at").alias("first_seen"), F.max("loaded_at").alias("last_seen"),
        F.min(rent)["rent_avg"].alias("first_rent"), F.max(rent)["rent_avg"].alias("last_rent"),
    )
    title = F.array_except(_words(F.coalesce("latest.listing_name", F.lit(""))), _words(F.col("latest.street")))
    return lives.where("latest.street <> '' and latest.postal_code <> ''").select(
        "listing_id", F.col("latest.listing_name").alias("listing_name"), "first_seen", "last_seen", "first_rent", "last_rent",
        F.col("latest").dropFields("loaded_at", "listing_name").alias("kind"), F.sort_array(title).alias("words"),
    )


def similar_titles(titles: DataFrame, least: float) -> DataFrame:
    """For each ``kind`` and ``words``, the ``other`` titles of that kind that share enough words, itself included if it says anything.

    Two titles that do also share one of their first words by any fixed order, if enough
    of them are taken.  Long words come first here, as few titles hold them.
    """
    by_length = F.transform("words", lambda w: F.struct((-F.length(w)).alias("order"), w.alias("word")))
    taken = (F.size("words") - F.ceil(F.size("words") * least) + 1).cast("int")
    keyed = titles.select("kind", "words", F.explode(F.slice(F.sort_array(by_length), 1, taken)).alias("key"))
    others = keyed.select("kind", F.col("words").alias("other"), "key")
    share = F.size(F.array_intersect("words", "other")) / F.size(F.array_union("words", "other"))
    found = keyed.join(others, ["kind", "key"]).where(F.col("words") != F.col("other")).withColumn("share", share)
    found = found.where(F.col("share") >= least).select("kind", "words", "other", "share").distinct()
    telling = titles.where((F.size("words") > 0) | F.col("kind.size_avg").isNotNull())
    return found.union(telling.select("kind", "words", "words", F.lit(1.0)))


def continued_listings(lives: DataFrame, least: float, most_rent_ratio: float) -> DataFrame:
    """Pairs of a listing and the ``previous`` one that it continues; each listing is in a role once.

    Listings of one kind and title that left (or appeared) in the same load can't be told apart
    and aren't linked.  Counted together, they also keep a crowded building small.
    """

    def at(time: str, rent: str) -> DataFrame:
        return lives.groupBy("kind", "words", F.col(time).alias("at")).agg(
            F.min("listing_id").alias("id"), F.min(rent).alias("rent"), F.count("*").alias("n")
        )

    similar = similar_titles(lives.select("kind", "words").distinct(), least)
    came = at("first_seen", "first_rent").where("n = 1").join(similar, ["kind", "words"])
    came = came.select("kind", F.col("other").alias("words"), "at", F.lit(0).alias("turn"), F.struct("at", "share", "id", "rent").alias("came"))
    left = at("last_seen", "last_rent").select("kind", "words", "at", F.lit(1).alias("turn"), F.struct("at", "n", "id", "rent").alias("left"))
    so_far = Window.partitionBy("kind", "words").orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0)
    met = came.unionByName(left, allowMissingColumns=True).withColumn("left", F.last("left", ignorenulls=True).over(so_far))
    last_left = F.max(F.struct("left.at", "came.share", "left.n", "left.id", "left.rent"))
    best = met.where("came is not null and left is not null").groupBy("came.id", "came.at", "came.rent").agg(last_left.alias("left"))
    first = F.min(F.struct("at", (-F.col("left.share")).alias("order"), "id"))["id"]
    ratio = F.greatest("rent", "left.rent") <= most_rent_ratio * F.least("rent", "left.rent")
    unknown = F.col("rent").isNull() | F.col("left.rent").isNull()
    return best.where((F.col("left.n") == 1) & (ratio | unknown)).groupBy(F.col("left.id").alias("previous")).agg(first.alias("listing_id"))


def chain_starts(links: DataFrame) -> DataFrame:
    """The first listing (``unit_id``) of each listing's chain; every step doubles the distance looked back."""
    back = pin(links.select("listing_id", F.col("previous").alias("unit_id")), "chains")
    while True:
        further = back.select(F.col("listing_id").alias("unit_id"), F.col("unit_id").alias("start"))
        step = pin(back.join(further, "unit_id", "left"), "chains")
        if step.where("start is not null").isEmpty():
            return back.union(back.select("unit_id", "unit_id").distinct())
        back = step.select("listing_id", F.coalesce("start", "unit_id").alias("unit_id"))


def relisted_units(
    staging: DataFrame, least_shared_words: float = LEAST_SHARED_WORDS, most_rent_ratio: float = MOST_RENT_RATIO
) -> DataFrame:
    """One row per listing of every unit that was listed at least twice, with its rent beside the one before.

    ``unit_id`` is the unit's first listing and ``listing_no`` counts from 1; the first has no
    ``days_off_market`` and no ``rent_change``.  Listings without an address take no part.
    """
    lives = pin(listing_lives(staging), "listing_lives")
    in_unit = Window.partitionBy("unit_id").orderBy("first_seen")
    return chain_starts(continued_listings(lives, least_shared_words, most_rent_ratio)).join(lives, "listing_id").select(
        "unit_id",
        F.row_number().over(in_unit).alias("listing_no"),
        "listing_id",
        "listing_name",
        "first_seen",
        "last_seen",
        F.date_diff("first_seen", F.lag("last_seen").over(in_unit)).alias("days_off_market"),
        "first_rent",
        "last_rent",
        (F.col("first_rent") - F.lag("last_rent").over(in_unit)).alias("rent_change"),
    )
