"""Command-line interface for the corpus jobs: `python -m farelake.llm JOB DATA_DIR [options]`."""

from collections.abc import Sequence

from farelake import cli
from farelake.llm import queries

JOBS = cli.discover_jobs([queries])


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    cli.main(argv, JOBS)


if __name__ == "__main__":
    main()
