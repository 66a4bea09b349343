"""Proximity joins: who is within a radius of a connected (flagged) person.

A pair matches when ``0 < distance < radius`` (both strict), so a person
never matches themself or anyone at the same position. Spark has no spatial
join, and a bare distance predicate would plan as a nested loop, so the
join goes through a grid: cells are ``radius`` wide, every connected person
is copied into the 3 x 3 block of cells around their own, and people are
equi-joined on the cell, then filtered on the exact squared distance. Each
person lies in exactly one cell and each connected copy in a distinct cell,
so every pair is produced exactly once.

Crowded cells (a dense square holding a few percent of all people) are
split by :func:`tidepool.operators.skew.skew_split_join`: their people are
salted over several tasks and the cell's connected copies replicated to each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.graph import connected_components
from tidepool.operators.skew import skew_split_join
from tidepool.session import stored

RADIUS = 6


def _cell(coord: str, radius: float) -> Column:
    return F.floor(F.col(coord) / F.lit(radius)).cast("bigint")


def connected_people(people: DataFrame, flag: str = "handshake") -> DataFrame:
    """Rows flagged ``yes`` (exact, case-sensitive)."""
    return people.where(F.col(flag) == F.lit("yes"))


def _grid_pairs(people: DataFrame, connected: DataFrame, radius: float, how: str,
                person_cols: list[str], connected_cols: list[str]) -> DataFrame:
    probe = people.select(
        *[F.col(c).alias(f"p_{c}") for c in person_cols],
        F.col("x").alias("p_x"), F.col("y").alias("p_y"),
        _cell("x", radius).alias("cx"), _cell("y", radius).alias("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    build = (connected.select(
        *[F.col(c).alias(f"c_{c}") for c in connected_cols],
        F.col("x").alias("c_x"), F.col("y").alias("c_y"),
        _cell("x", radius).alias("ccx"), _cell("y", radius).alias("ccy"),
        F.explode(offsets).alias("o"))
        .select("*", (F.col("ccx") + F.col("o.dx")).alias("cx"),
                (F.col("ccy") + F.col("o.dy")).alias("cy"))
        .drop("ccx", "ccy", "o"))
    dx = (F.col("p_x") - F.col("c_x")).cast("double")
    dy = (F.col("p_y") - F.col("c_y")).cast("double")
    d2 = dx * dx + dy * dy
    within = (d2 > F.lit(0.0)) & (d2 < F.lit(float(radius) * float(radius)))
    return skew_split_join(probe, build, ["cx", "cy"], how, dim_unique=False,
                           condition=within)


def pairs_within(people: DataFrame, connected: DataFrame | None = None,
                 radius: float = RADIUS) -> DataFrame:
    """Every (person, connected person) pair closer than ``radius``: ``person_id, connected_id``."""
    connected = connected_people(people) if connected is None else connected
    pairs = _grid_pairs(people, connected, radius, "inner", ["id"], ["id"])
    return pairs.select(F.col("p_id").alias("person_id"), F.col("c_id").alias("connected_id"))


def people_near_any(people: DataFrame, connected: DataFrame | None = None,
                    radius: float = RADIUS) -> DataFrame:
    """Distinct people within ``radius`` of at least one connected person.

    A left semi join emits each person at most once, so no distinct
    aggregation (and no second shuffle) is needed.
    """
    connected = connected_people(people) if connected is None else connected
    near = _grid_pairs(people, connected, radius, "left_semi", ["id"], ["id"])
    return near.select(F.col("p_id").alias("person_id"))


def neighbor_counts(people: DataFrame, connected: DataFrame | None = None,
                    radius: float = RADIUS) -> DataFrame:
    """People within ``radius`` of each connected person; people with none are absent."""
    return (pairs_within(people, connected, radius)
            .groupBy("connected_id").agg(F.count("*").alias("n")))


def contact_list(people: DataFrame, connected: DataFrame | None = None,
                 radius: float = RADIUS) -> DataFrame:
    """Matching pairs with both names, the person's e-mail and the distance."""
    connected = connected_people(people) if connected is None else connected
    pairs = _grid_pairs(people, connected, radius, "inner", ["id", "name", "email"],
                        ["id", "name"])
    dx = (F.col("p_x") - F.col("c_x")).cast("double")
    dy = (F.col("p_y") - F.col("c_y")).cast("double")
    return pairs.select(F.col("p_id").alias("person_id"), F.col("p_name").alias("person_name"),
                        F.col("p_email").alias("person_email"),
                        F.col("c_id").alias("connected_id"),
                        F.col("c_name").alias("connected_name"),
                        F.sqrt(dx * dx + dy * dy).alias("distance"))


def contact_groups(people: DataFrame, radius: float = RADIUS, flag: str = "handshake") -> DataFrame:
    """``person_id, group_id, group_size, connected_count`` of people joined by chains of contacts.

    Two people are in contact when they are closer than ``radius``, not at the same
    position, and at least one is connected. Everyone at one position who is connected,
    and everyone there who is not, has the same contacts. So each of these two sets is
    one node, and a crowded place costs no more than the positions it has.
    """
    is_connected = F.coalesce(F.col(flag) == "yes", F.lit(False)).alias("connected")
    placed = people.where("x is not null and y is not null").select("id", "x", "y", is_connected)
    nodes = stored(placed.groupBy("x", "y", "connected").agg(F.min("id").alias("id"), F.count("*").alias("n")),
                   "contact_nodes")
    links = _grid_pairs(nodes, nodes.where("connected"), radius, "inner", ["id"], ["id"]).select("p_id", "c_id")
    groups = stored(nodes.join(connected_components(links), F.col("id") == F.col("node")), "contact_groups")
    sizes = groups.groupBy("component").agg(
        F.sum("n").alias("group_size"), F.sum(F.when(F.col("connected"), F.col("n")).otherwise(0)).alias("connected_count"))
    grouped = skew_split_join(groups.select("x", "y", "connected", "component"), sizes, "component")
    return skew_split_join(placed, grouped, ["x", "y", "connected"]).select(
        F.col("id").alias("person_id"), F.col("component").alias("group_id"), "group_size", "connected_count")


_PAIRS_CORE_SQL = """
SELECT p.id AS person_id, c.id AS connected_id
FROM people p JOIN people c
  ON c.handshake = 'yes' AND abs(p.x - c.x) < 6 AND abs(p.y - c.y) < 6
WHERE (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) > 0
  AND (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) < 36
"""

PAIRS_WITHIN_SQL = _PAIRS_CORE_SQL

PEOPLE_NEAR_ANY_SQL = f"SELECT DISTINCT person_id FROM ({_PAIRS_CORE_SQL})"

NEIGHBOR_COUNTS_SQL = (f"SELECT connected_id, count(*) AS n FROM ({_PAIRS_CORE_SQL}) "
                       "GROUP BY connected_id")

CONTACT_LIST_SQL = """
SELECT p.id AS person_id, p.name AS person_name, p.email AS person_email,
       c.id AS connected_id, c.name AS connected_name,
       sqrt(CAST((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) AS DOUBLE)) AS distance
FROM people p JOIN people c
  ON c.handshake = 'yes' AND abs(p.x - c.x) < 6 AND abs(p.y - c.y) < 6
WHERE (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) > 0
  AND (p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y) < 36
"""
