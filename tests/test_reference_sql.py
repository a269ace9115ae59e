"""Every report that SQL can state equals its reference SQL run by DuckDB."""

import os

import pytest

from tidemark.plans import ads, behavior, logins, orders, weblog
from tidemark.testing import differences

_CASES = [(module, name) for module in (behavior, weblog, ads, logins, orders)
          for name in module.REFERENCE_SQL]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", _CASES, ids=[n for _, n in _CASES])
def test_report_equals_reference_sql(spark, data_root, folder, module, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} data")
    report = getattr(module, name)(spark, data_dir)
    assert differences(report, module.REFERENCE_SQL[name], data_dir) is None
