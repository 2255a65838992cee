"""Command-line interface for the corpus jobs: ``python -m sectorflow.llm JOB INPUT_DIR [options]``."""

import sys
from collections.abc import Sequence

from sectorflow import cli
from sectorflow.llm.inspection import INSPECTION_QUERIES
from sectorflow.llm.jobs import JOBS, export_warc, import_warc


def main(argv: Sequence[str] | None = None) -> int:
    jobs = (*JOBS, import_warc, export_warc, *INSPECTION_QUERIES)
    return cli.main(
        argv,
        cli.build_parser(
            "sectorflow.llm", "Prepare text for training language models.", jobs
        ),
    )


if __name__ == "__main__":
    sys.exit(main())
