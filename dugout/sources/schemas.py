"""Declared schemas and key columns of the twelve record tables.

Each table is flat, every field nullable.  Names are lower case.  The key
columns are the ones a row cannot be used without; ingestion quarantines rows
that miss any of them.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, T.StructType] = {
    "people": _struct(
        ("playerid", _S), ("birthyear", _I), ("birthcountry", _S), ("namefirst", _S),
        ("namelast", _S), ("namegiven", _S), ("weight", _I), ("height", _D),
        ("bats", _S), ("throws", _S), ("debut", _S), ("finalgame", _S),
    ),
    "teams": _struct(
        ("yearid", _I), ("lgid", _S), ("teamid", _S), ("franchid", _S), ("divid", _S),
        ("rank", _I), ("g", _I), ("ghome", _I), ("w", _I), ("l", _I), ("divwin", _S),
        ("wcwin", _S), ("wswin", _S), ("r", _I), ("hr", _I), ("so", _I), ("sb", _I),
        ("ra", _I), ("era", _D), ("attendance", _L), ("name", _S), ("park", _S),
    ),
    "appearances": _struct(
        ("yearid", _I), ("teamid", _S), ("lgid", _S), ("playerid", _S), ("g_all", _I),
        ("gs", _I), ("g_batting", _I), ("g_defense", _I), ("g_p", _I), ("g_c", _I),
        ("g_1b", _I), ("g_2b", _I), ("g_3b", _I), ("g_ss", _I), ("g_of", _I), ("g_dh", _I),
    ),
    "batting": _struct(
        ("playerid", _S), ("yearid", _I), ("stint", _I), ("teamid", _S), ("lgid", _S),
        ("g", _I), ("ab", _I), ("r", _I), ("h", _I), ("doubles", _I), ("triples", _I),
        ("hr", _I), ("rbi", _I), ("sb", _I), ("cs", _I), ("bb", _I), ("so", _I),
        ("ibb", _I), ("hbp", _I), ("sh", _I), ("sf", _I), ("gidp", _I),
    ),
    "pitching": _struct(
        ("playerid", _S), ("yearid", _I), ("stint", _I), ("teamid", _S), ("lgid", _S),
        ("w", _I), ("l", _I), ("g", _I), ("gs", _I), ("cg", _I), ("sho", _I), ("sv", _I),
        ("ipouts", _I), ("h", _I), ("er", _I), ("hr", _I), ("bb", _I), ("so", _I),
        ("era", _D), ("bfp", _I),
    ),
    "fielding": _struct(
        ("playerid", _S), ("yearid", _I), ("stint", _I), ("teamid", _S), ("lgid", _S),
        ("pos", _S), ("g", _I), ("gs", _I), ("innouts", _I), ("po", _I), ("a", _I),
        ("e", _I), ("dp", _I),
    ),
    "salaries": _struct(
        ("yearid", _I), ("teamid", _S), ("lgid", _S), ("playerid", _S), ("salary", _D),
    ),
    "homegames": _struct(
        ("year", _I), ("league", _S), ("team", _S), ("park", _S), ("park_name", _S),
        ("span_first", _S), ("span_last", _S), ("games", _I), ("openings", _I),
        ("attendance", _L),
    ),
    "collegeplaying": _struct(
        ("playerid", _S), ("schoolid", _S), ("yearid", _I), ("schoolname", _S),
        ("schoolstate", _S),
    ),
    "awards": _struct(
        ("playerid", _S), ("awardid", _S), ("yearid", _I), ("lgid", _S), ("role", _S),
        ("tie", _S), ("notes", _S),
    ),
    "managers": _struct(
        ("playerid", _S), ("yearid", _I), ("teamid", _S), ("lgid", _S), ("inseason", _I),
        ("g", _I), ("w", _I), ("l", _I), ("rank", _I), ("plyrmgr", _S),
    ),
    "halloffame": _struct(
        ("playerid", _S), ("yearid", _I), ("votedby", _S), ("ballots", _I), ("needed", _I),
        ("votes", _I), ("inducted", _S), ("category", _S),
    ),
}

RECORD_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Columns a usable row must have, per table.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "people": ("playerid",),
    "teams": ("yearid", "teamid"),
    "appearances": ("yearid", "teamid", "playerid"),
    "batting": ("playerid", "yearid", "stint"),
    "pitching": ("playerid", "yearid", "stint"),
    "fielding": ("playerid", "yearid", "stint", "pos"),
    "salaries": ("yearid", "teamid", "playerid"),
    "homegames": ("year", "team", "park"),
    "collegeplaying": ("playerid", "schoolid"),
    "awards": ("playerid", "awardid", "yearid"),
    "managers": ("yearid", "teamid", "playerid"),
    "halloffame": ("playerid", "yearid"),
}

# The column that holds the season in each table; used to partition curated
# tables and to append a newly delivered season.
SEASON_COLUMN: dict[str, str | None] = {
    "people": None,
    "teams": "yearid",
    "appearances": "yearid",
    "batting": "yearid",
    "pitching": "yearid",
    "fielding": "yearid",
    "salaries": "yearid",
    "homegames": "year",
    "collegeplaying": None,
    "awards": "yearid",
    "managers": "yearid",
    "halloffame": "yearid",
}
