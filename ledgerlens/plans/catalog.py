"""Find a job by query name across the plan modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from ledgerlens.plans import (
    approx_jobs,
    block_jobs,
    folder_jobs,
    graph_jobs,
    incremental,
    ledger_jobs,
    money_jobs,
    reports,
    stream_jobs,
)

MODULES = (ledger_jobs, graph_jobs, block_jobs, money_jobs, folder_jobs, approx_jobs, incremental, stream_jobs, reports)


def job(name: str) -> Callable:
    """The job function called ``name`` (for example ``build_transfers``)."""
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__:
            return fn
    raise KeyError(f"no job named {name!r}")


def _is_job(fn) -> bool:
    try:
        params = list(inspect.signature(fn).parameters)
    except (TypeError, ValueError):
        return False
    return params[:2] == ["spark", "root"]


def job_names() -> list[str]:
    """Every job name, module by module."""
    return [attr for module in MODULES for attr, fn in vars(module).items()
            if not attr.startswith("_") and callable(fn) and not isinstance(fn, type)
            and getattr(fn, "__module__", None) == module.__name__ and _is_job(fn)]
