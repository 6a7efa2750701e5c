"""Command-line entry point for the corpus jobs: ``python -m tallyhouse.llm --help``."""

import sys

from tallyhouse import cli
from tallyhouse.llm import jobs

COMMANDS = {
    name: job
    for name, job in cli.discover_jobs(jobs).items()
    if job is not jobs.read_table
}

if __name__ == "__main__":
    sys.exit(cli.main(jobs=COMMANDS))
