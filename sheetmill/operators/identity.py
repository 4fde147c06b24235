"""Entity resolution: link spells that belong to the same person despite typos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.operators.components import build_edges_by_key, with_cluster
from sheetmill.operators.partitioning import spread
from sheetmill.schemas import PERSON_KEY


def cluster_people(roster: DataFrame) -> DataFrame:
    """Assign each spell a ``person_id``, the smallest spell id in its cluster of linked spells.

    Two spells are linked if their birth dates are equal and their trimmed, lowercased names are
    within edit distance 1, or if their names are equal and their birth dates are one day apart.
    To avoid pairwise comparison, each distinct name and birth date is expanded into match keys
    that it shares with exactly those it should link to.
    """
    name_sql = "concat(lower(trim(first_name)), ' ', lower(trim(last_name))) AS name"
    spells = roster.dropna(subset=list(PERSON_KEY)).selectExpr(
        "spell_id AS node", name_sql, "dob"
    )
    identities = spells.groupBy("name", "dob").agg(F.min("node").alias("node"))
    dob_keys = identities.selectExpr(
        "node", "name", "explode(array(dob, dob + 1)) AS midnight"
    )
    edges = (
        build_edges_by_key(spells, ["name", "dob"])
        .unionByName(build_edges_by_key(dob_keys, ["name", "midnight"]))
        .unionByName(
            build_edges_by_key(_build_wildcard_keys(identities), ["dob", "gap", "rest"])
        )
    )
    clustered = with_cluster(roster.select("spell_id"), "spell_id", edges)
    return clustered.withColumnRenamed("cluster", "person_id")


def _build_wildcard_keys(identities: DataFrame) -> DataFrame:
    """Build match keys with a wildcard for zero or one character at each position of each name.

    The rest of the name is hashed to keep rows small regardless of name length.
    """
    return (
        spread(identities, "node")
        .selectExpr("*", "explode(sequence(0, 2 * length(name))) AS step")
        .selectExpr(
            "node",
            "dob",
            "int(step div 2) AS gap",
            "md5(left(name, gap) || substr(name, gap + 1 + step % 2)) AS rest",
        )
    )
