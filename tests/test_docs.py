"""Test that the documentation lists every job."""

import re
from pathlib import Path

from tallyloom.jobs import discover_jobs


def test_every_job_is_listed_with_its_module():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    documented_jobs = dict(re.findall(r"^\| `(\w+)` \| `(\w+)` \|", text, re.MULTILINE))
    assert documented_jobs == {
        name: job.__module__.rpartition(".")[2] for name, job in discover_jobs().items()
    }
