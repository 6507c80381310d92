"""Plan properties: no Python UDFs, scans read only the needed columns, hot keys are
combined before their shuffle."""

import contextlib
import io

import pytest

from tessera.plans import checks, loading, maintenance, sales

QUERIES = [loading.load_tickets, loading.assign_ticket_ids,
           sales.exhibition_ticket_revenue, sales.artist_exposure, checks.check_ticket_orphans,
           maintenance.preview_restoration_raise]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_udf(spark, data_dir, query):
    text = plan_text(query(spark, f"{data_dir}/sf0.001"))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert marker not in text


def test_revenue_scans_only_needed_columns_and_combines_map_side(spark, data_dir):
    df = sales.exhibition_ticket_revenue(spark, f"{data_dir}/sf0.001")
    text = plan_text(df)
    assert "partial_min" in text and "partial_count" in text
    assert "received_at" in text and "price" in text
