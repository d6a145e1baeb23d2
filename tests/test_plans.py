"""Physical plans: no Python in the data path, no unaggregated rows funnelled into one task."""

import contextlib
import inspect
import io
import re
from datetime import date

import pytest

from starlayer.plans import queries as Q

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
# Operators whose output is already reduced to a bounded number of rows.
REDUCED = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "WindowGroupLimit", "TakeOrderedAndProject", "LocalLimit")
NAMES = [n for n, f in inspect.getmembers(Q, inspect.isfunction) if f.__module__ == Q.__name__ and not n.startswith("_")]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="simple")
    return buf.getvalue()


@pytest.fixture(scope="module")
def plans(spark, shared_builds, data_dir):
    folder = str(data_dir / "sf0.001")
    out = {}
    for name in NAMES:
        fn = getattr(Q, name)
        kwargs = {"as_of": date(2026, 1, 1)} if "as_of" in inspect.signature(fn).parameters else {}
        out[name] = _plan(fn(spark, folder, **kwargs))
    return out


def test_no_python_evaluation(plans):
    for name, plan in plans.items():
        assert not any(node in plan for node in PYTHON_NODES), name


def test_single_partition_exchanges_only_over_reduced_rows(plans):
    for name, plan in plans.items():
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                below = next(
                    (l for l in lines[i + 1 :] if re.search(r"[A-Za-z]", l) and not re.search(r"\b(Project|Filter)\b", l)),
                    "",
                )
                assert any(op in below for op in REDUCED), f"{name}: {below.strip()}"


def test_feed_scans_prune_columns(plans):
    # the order-count query reads only the columns it needs from the sales feed
    scan = [l for l in plans["order_count"].splitlines() if "crm_sales_details" in l and "FileScan" in l]
    assert scan and all("sls_due_dt" not in l for l in scan)
