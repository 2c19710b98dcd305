"""Pedigree lookups and yearly breeding statistics.

A pedigree is a five-generation tree flattened to 62 names in pre-order
over father (F) and mother (M) paths: position 0 is the sire (F) and 32
the dam's sire (MF).  A list without exactly 62 names lost a link during
extraction and every later name shifted, so it gives no ancestors at all.

A popular sire can have a tenth of all horses.  The statistics are
therefore aggregated per horse and year first, joined to the pedigree at
that grain, and only then summed per sire with Spark's partial (map-side)
aggregation, so the hot sire never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREE_SIZE = 62
ROLE_POSITIONS = {"sire": 0, "damsire": 32}


def ancestor_paths(before: str = "", generations: int = 5) -> list[str]:
    """The places of the tree in page order, each named by its path from the horse: F, FF, FFF and so on."""
    if len(before) == generations:
        return []
    return [path for side in "FM" for path in (before + side, *ancestor_paths(before + side, generations))]


def complete_trees(pedigree: DataFrame) -> DataFrame:
    """One row per horse with all 62 ancestors."""
    return pedigree.where(F.size("ancestors") == TREE_SIZE).dropDuplicates(["horse_id"])


def pedigree_by_path(pedigree: DataFrame) -> DataFrame:
    """The ancestors of each horse with a complete tree, in a column for each path."""
    return complete_trees(pedigree).select("horse_id", *(
        F.col("ancestors")[place].alias(path) for place, path in enumerate(ancestor_paths())))


def inbreeding(pedigree: DataFrame) -> DataFrame:
    """Ancestors on both sides of a horse, with what each adds to its inbreeding.

    A cross is a place on the sire's side and one on the dam's that hold the same name,
    while the lines from both down to the horse share none.  It adds half to the power
    of both generations less one.  A tree has 31 places on a side, so a horse's
    crosses are found within its row.
    """
    paths = ancestor_paths()
    name = {path: F.col("ancestors")[place] for place, path in enumerate(paths)}

    def side(first: str):
        return F.array(*(F.struct(
            name[path].alias("name"), F.lit(len(path)).alias("generation"),
            F.array_compact(F.array(*(name[path[:n]] for n in range(1, len(path)))).cast("array<string>")).alias("line"))
            for path in paths if path[0] == first))

    def crosses(a):
        met = F.filter("dams", lambda b: (a["name"] == b["name"]) & ~F.arrays_overlap(a["line"], b["line"]))
        return F.transform(met, lambda b: F.struct(a["name"].alias("ancestor"), a["generation"].alias("sire_generation"),
                                                   b["generation"].alias("dam_generation")))

    sides = complete_trees(pedigree).select("horse_id", side("F").alias("sires"), side("M").alias("dams"))
    found = sides.select("horse_id", F.inline(F.flatten(F.transform("sires", crosses))))
    share = F.pow(F.lit(0.5), F.col("sire_generation") + F.col("dam_generation") - 1)
    return found.groupBy("horse_id", "ancestor").agg(
        F.count("*").cast("int").alias("crosses"), F.min("sire_generation").alias("sire_generation"),
        F.min("dam_generation").alias("dam_generation"), F.sum(share).alias("inbreeding"))


def valid_pedigree(pedigree: DataFrame) -> DataFrame:
    """One row per horse with a complete tree: ``horse_id, sire, damsire``."""
    rows = pedigree.select("horse_id", F.size("ancestors").alias("_size"),
                           *[F.get("ancestors", F.lit(pos)).alias(role) for role, pos in ROLE_POSITIONS.items()])
    return rows.dropDuplicates(["horse_id"]).where(F.col("_size") == TREE_SIZE).drop("_size")


def with_pedigree(results: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Each distinct runner with its sire and dam's sire (null when unknown)."""
    keys = results.select("race_id", "horse_id").distinct()
    return keys.join(valid_pedigree(pedigree), "horse_id", "left").select(
        "race_id", "horse_id", "sire", "damsire")


def horse_year_record(window_rows: DataFrame) -> DataFrame:
    """Central wins, finished starts and prize money per year and horse."""
    return window_rows.groupBy("year", "horse_id").agg(
        F.count_if(F.col("rank") == 1).cast("long").alias("wins"),
        F.count(F.lit(1)).cast("long").alias("starts"),
        F.coalesce(F.sum("prize"), F.lit(0.0)).cast("double").alias("prize"),
    )


def ancestor_year_stats(window_rows: DataFrame, pedigree: DataFrame, role: str = "sire") -> DataFrame:
    """Yearly wins, starts and prize of runners grouped by one pedigree role.

    ``role`` is ``sire`` or ``damsire``.  Horses without a complete
    pedigree are dropped.
    """
    per_horse = horse_year_record(window_rows)
    ped = valid_pedigree(pedigree).select("horse_id", role).where(F.col(role).isNotNull())
    return per_horse.join(ped, "horse_id").groupBy("year", role).agg(
        F.sum("wins").cast("long").alias("wins"),
        F.sum("starts").cast("long").alias("starts"),
        F.sum("prize").cast("double").alias("prize"),
    ).select("year", role, "wins", "starts", "prize")


def ancestor_records(starts: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Starts, wins, top-three finishes and prize per year, pedigree role and name.

    Starts are summed per horse and year before they meet the pedigree, so
    a popular sire's starts never reach one task as rows.
    """
    per_horse = starts.groupBy("year", "horse_id").agg(
        F.count(F.lit(1)).alias("starts"), F.count_if(F.col("rank") == 1).alias("wins"),
        F.count_if(F.col("rank") < 4).alias("top3"), F.coalesce(F.sum("prize"), F.lit(0.0)).alias("prize"))
    roles = valid_pedigree(pedigree).unpivot("horse_id", list(ROLE_POSITIONS), "role", "name")
    named = per_horse.join(roles.where(F.col("name").isNotNull()), "horse_id")
    return named.groupBy("year", "role", "name").agg(
        *[F.sum(c).alias(c) for c in ("starts", "wins", "top3", "prize")])
