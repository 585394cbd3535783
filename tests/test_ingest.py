from pathlib import Path

import pytest

from rarewatch.plans import ingest
from tests.oracle import assert_same

SQL_DIR = Path(ingest.__file__).parent


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("name", ["ingest_card_csv", "quarantine_card_csv"])
def test_ingest_matches_sql(spark, data_root, scale, name):
    data_dir = f"{data_root}/{scale}"
    assert_same(getattr(ingest, name)(spark, data_dir), data_dir, sql(name))


def _line(values, label='"0"'):
    return ",".join(values) + "," + label
