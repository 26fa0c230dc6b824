"""Registry of jobs by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.plans import (
    associations,
    audits,
    closing,
    drop_folder,
    estimation,
    file_steps,
    incremental,
    ingestion,
    maintenance,
    reconciliation,
    sales_steps,
    stock_steps,
    stocking,
    tabulation,
    trading,
)
from stallbook.streaming import alerts, loads, payments, sessions

_BATCH = (
    reconciliation,
    incremental,
    drop_folder,
    ingestion,
    tabulation,
    maintenance,
    closing,
)
_REPORTS = (audits, trading, stocking, associations, estimation)
_STREAMS = (loads, payments, sessions, alerts)
_STEPS = (file_steps, sales_steps, stock_steps)


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _BATCH + _REPORTS + _STREAMS + _STEPS
    for name, job in vars(module).items()
    if _is_job(job)
}
