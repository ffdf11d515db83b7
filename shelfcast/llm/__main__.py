"""CLI for running corpus jobs: `python -m shelfcast.llm JOB DATA_DIR [options]`."""

from shelfcast.cli import main
from shelfcast.llm import jobs

main(modules=[jobs])
