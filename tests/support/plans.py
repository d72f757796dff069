"""Helpers for inspecting a job's physical plans, including those of intermediate writes."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter


def physical_plan(df):
    """Return the DataFrame's formatted physical plan, with untruncated column lists."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def broadcast_keys(*plans):
    """Return the column names used as broadcast hash join keys in the plans."""
    join_keys = (
        keys
        for plan in plans
        for keys in re.findall(r"BroadcastHashJoin.*\nLeft keys (.*)", plan)
    )
    return {name for keys in join_keys for name in re.findall(r"(\w+)#", keys)}


@contextmanager
def written_plans():
    """Yield a list that collects the physical plan of every DataFrame written inside the context."""
    plans = []

    def with_plan_capture(write_method):
        def wrapper(writer, *args, **kwargs):
            plans.append(physical_plan(writer._df))
            return write_method(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans
