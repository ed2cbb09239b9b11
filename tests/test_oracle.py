"""Each job compared with its reference SQL, run by DuckDB over the same tables.

The odd tables carry nulls, repeated rows and repeated keys; sf0.001 is the
smallest regular scale.
"""

from importlib import resources

import pytest

from compare import diff
from conftest import data_root
from imprint.plans import catalog

SQL_DIR = resources.files("imprint.plans") / "sql"
NAMES = sorted(p.name[:-4] for p in SQL_DIR.iterdir() if p.name.endswith(".sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, name, tables):
    folder = f"{data_root()}/{tables}"
    job = getattr(catalog, name)
    problem = diff(job(spark, folder), (SQL_DIR / f"{name}.sql").read_text(), folder)
    assert problem is None, problem
