import glob
import os

import pytest

from revmine.operators import similarity as S
from tests.helpers import duckdb_rows


FIXTURE = {"u1": ["100", "101", "98"], "u2": ["100", "101", "98", "99"], "u3": ["100", "101"],
           "u4": ["101", "98"], "u5": ["100", "98", "99"], "u6": ["102"]}


def test_exact_join_fixture(spark):
    rows = [(u, b) for u, bs in FIXTURE.items() for b in bs]
    pairs = spark.createDataFrame(rows, "user_id string, business_id string")
    got = {(r.business_id_1, r.business_id_2): round(r.similarity, 6)
           for r in S.exact_similarity_join(pairs, 0.5, cell_rows=1).collect()}
    assert got == {("100", "101"): 0.6, ("100", "98"): 0.6, ("100", "99"): 0.5, ("101", "98"): 0.6, ("98", "99"): 0.5}
