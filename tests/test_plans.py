"""Physical plans: no Python in the hot path, no whole-table single-task windows, pushdown."""

import os

import pytest

from layerline.jobs import passenger_queries as pq
from layerline.jobs import sales_queries as sq

JOBS = {name[4:]: getattr(sq, name) for name in dir(sq) if name.startswith("run_")}
JOBS.update({name[4:]: getattr(pq, name) for name in dir(pq) if name.startswith("run_")})
JOBS.pop("survival_classifier")


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation_in_plans(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text, (name, node)


def test_fact_table_window_is_never_unpartitioned(spark, data_root):
    from layerline.jobs.common import silver
    from layerline.plans import sales

    df = sales.dim_customer(silver(spark, os.path.join(data_root, "sf0.001")))
    text = plan_text(df)
    assert "Window" not in text
    assert "SinglePartition" not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    df = sq.run_late_arrival_report(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")][0]
    assert "invoice_date" in schema and "landed_at" in schema and "description" not in schema
