"""Operators against pandas or a brute-force version on generated input."""

from __future__ import annotations

import random
import unicodedata

import pandas as pd
from pyspark.sql import functions as F

from dimflow.functions.collation import collated_groups
from dimflow.operators.keys import fill_missing_keys

# Column names like those of exports whose header row was a data record.
NAMES = ["index", "1", "1.1", "1.2", "2", "a b", "Bland Chromatin", "x"]


def test_fill_missing_keys_matches_brute_force(spark):
    rnd = random.Random(3)
    names = ["Ng", "Ngo", None, "Abe", "Zed", "Ábel"]
    rows = [(rnd.choice([None, None, rnd.randint(0, 500)]), rnd.choice(names), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k bigint, name string, id int").repartition(7)
    order = [F.col("name").asc_nulls_first(), F.col("id").asc()]
    got = {r.id: r.k for r in fill_missing_keys(df, "k", order).collect()}
    top = max((k for k, _, _ in rows if k is not None), default=0)
    missing = sorted((r for r in rows if r[0] is None), key=lambda r: ((r[1] is not None, r[1] or ""), r[2]))
    want = {i: k for k, _, i in rows if k is not None}
    want.update({r[2]: top + n + 1 for n, r in enumerate(missing)})
    assert got == want


def _fold(text: str | None) -> str | None:
    if text is None:
        return None
    base = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.combining(c))
    return base.casefold()


def test_collated_groups_match_brute_force(spark):
    rnd = random.Random(5)
    # made-up surnames with case, accent and trailing-space variants
    pool = ["Núñez", "nunez", "NUNEZ", "Nuñez ", "Ólafsson", "olafsson", "Zoë", "zoe", "ZOE ", None]
    rows = [(rnd.choice(pool), rnd.choice([None, 1, 2, 3, 4])) for _ in range(300)]
    df = spark.createDataFrame(rows, "name string, id bigint")
    got = {r.last_name: (r.documents, r.customers) for r in collated_groups(df, "name", "id", "last_name").collect()}
    groups: dict = {}
    for name, cid in rows:
        groups.setdefault(_fold(name), []).append((name, cid))
    want = {}
    for members in groups.values():
        names = [n for n, _ in members]
        label = None if names[0] is None else min(names)
        want[label] = (len(members), len({c for _, c in members if c is not None}))
    assert got == want
