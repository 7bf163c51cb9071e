"""Every job with an SQL statement beside it returns the same rows as DuckDB over the same tables.

The odd tables carry NULLs, repeated rows and repeated keys; sf0.001 is a
small clean-ish scale.
"""

import os

import pytest

from tests.compare import assert_same
from tests.registry import WITH_SQL


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(WITH_SQL))
def test_job_matches_sql(spark, data_root, duck_factory, name, scale):
    data_dir = os.path.join(data_root, scale)
    job, sql = WITH_SQL[name]
    assert_same(job(spark, data_dir), duck_factory(data_dir), sql)
