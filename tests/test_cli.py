"""The command line lists jobs and finds each by name."""

import pytest

from ledgerlens.__main__ import main
from ledgerlens.plans.catalog import job, job_names


def test_list(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert {"build_transfers", "pagerank", "stream_transfers", "write_all_reports"} <= set(names)
    assert names == job_names()


def test_lookup():
    assert job("top_movers").__name__ == "top_movers"
    with pytest.raises(KeyError):
        job("no_such_job")
