import pytest

from fleetpulse.plans import engine, store
from fleetpulse.plans.reference_sql import SAMPLE_STATEMENTS, STORE_STATEMENTS, statement
from tests.reference_frames import assert_same_rows, duckdb_frame


@pytest.mark.parametrize("query", sorted(STORE_STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_job_equals_its_reference_statement(spark, data_root, query, folder):
    import os

    tables = os.path.join(data_root, folder)
    ours = getattr(store, query)(spark, tables).toPandas()
    reference = duckdb_frame(tables, statement(STORE_STATEMENTS[query]))
    assert_same_rows(ours, reference)


@pytest.mark.parametrize("query", sorted(SAMPLE_STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sample_job_equals_its_reference_statement(spark, data_root, query, folder):
    import os

    tables = os.path.join(data_root, folder)
    ours = getattr(engine, query)(spark, tables).toPandas()
    reference = duckdb_frame(tables, statement(SAMPLE_STATEMENTS[query]))
    assert_same_rows(ours, reference)
