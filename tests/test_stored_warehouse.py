"""Jobs that start from a stored warehouse: recovery of quarantined rows and refresh with a later delivery."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from mercato.plans import load, model
from mercato.plans.recovery import QUARANTINES, recover_quarantine
from mercato.schemas import LOAD_ORDER
from mercato.sources.catalog import WarehouseTarget, commit_version, write_version
from mercato.sources.tables import load_sources
from tests.compare import spark_rows


@pytest.fixture()
def stored(spark, odd, scratch):
    """The warehouse of the small table copies that hold odd rows."""
    target = WarehouseTarget(scratch, database=f"t_{uuid.uuid4().hex[:8]}")
    load.store_warehouse(spark, load_sources(spark, odd), target)
    return target


def contents(spark, target):
    return {name: spark_rows(spark.table(target.table(name))) for name in LOAD_ORDER}


def test_recovery_moves_rows_once(spark, stored):
    before = contents(spark, stored)
    recovered = recover_quarantine(spark, stored).where("recovered").count()
    after = contents(spark, stored)
    assert recovered > 0
    for fact, quarantine in QUARANTINES.items():
        assert not before[fact] - after[fact] and not after[quarantine] - before[quarantine]
        assert after[fact].total() + after[quarantine].total() == before[fact].total() + before[quarantine].total()
    added = after["dim_products"] - before["dim_products"]
    assert added and {category for _, category in added} == {"Desconhecido"} and set(added.values()) == {1}
    assert recover_quarantine(spark, stored).where("recovered").count() == 0
    assert contents(spark, stored) == after


def test_recovery_goes_on_after_a_stop(spark, stored):
    """The first run ends after it wrote the facts: their quarantines still hold the rows that moved."""
    old = {name: model.materialize(spark.table(stored.table(name))) for name in QUARANTINES.values()}
    recover_quarantine(spark, stored)
    after = contents(spark, stored)
    for name, rows in old.items():
        commit_version(spark, stored, name, write_version(rows, stored, name, "stopped")[0])
    recover_quarantine(spark, stored)
    assert contents(spark, stored) == after
