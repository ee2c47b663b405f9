"""Every query that has reference SQL must equal it row for row, on the regular
small tables and on the copy with nulls and repeated rows and keys."""

import importlib
import os

import pytest

from agora.plans import ranking, social
from agora.plans.reference_sql import ORACLE_SQL
from tests.compare import duck, rows_of_spark, rows_of_sql


def _job(name):
    for module in (social, ranking):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    base = os.path.join(data_dir, request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, tables, name):
    base, con = tables
    got = rows_of_spark(_job(name)(spark, base))
    want = rows_of_sql(con, ORACLE_SQL[name])
    assert len(got) == len(want)
    assert got == want
