"""Every job with reference SQL equals that SQL's result (DuckDB over the same tables)."""

import pytest

from saleslens.plans import curation, dashboard, filters, insights, keyed_load, measures, quality, reports, run, value_audit
from tests.helpers import assert_same

MODULES = (curation, reports, dashboard, measures, quality, filters, insights, keyed_load, value_audit, run)


def reference_statements():
    out = {}
    for module in MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and isinstance(value, str) and hasattr(run, name[:-4].lower()):
                out[name[:-4].lower()] = value
    return out


STATEMENTS = reference_statements()
# Jobs also checked on the small table of odd rows (nulls, repeated rows and keys).
ODD_CHECKED = (
    "curate_sales",
    "imputation_medians",
    "handle_nulls",
    "engineer_features",
    "kpi_summary",
    "constraint_violations",
    "dataset_summary",
    "sliced_kpis",
    "sliced_yoy_growth",
    "post_load_checks",
    "null_profile",
    "possession_buyer_matrix",
    "load_keyed_table",
    "recover_sale_dates",
    "builder_price_benchmark",
    "booking_drivers",
    "audit_sale_values",
    "buyer_personas",
    "imputation_backtest",
)


def test_every_reference_statement_has_a_job():
    assert len(STATEMENTS) >= 63


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(run, name)(spark, sf001), sf001, STATEMENTS[name])


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_job_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(run, name)(spark, odd), odd, STATEMENTS[name])
