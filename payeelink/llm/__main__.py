"""CLI entry point for the corpus jobs: ``python -m payeelink.llm JOB DATA [--output ...]``."""

from collections.abc import Sequence

from payeelink import cli
from payeelink.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run the corpus job specified on the command line."""
    cli.main(argv, cli.discover_jobs(queries), "payeelink.llm")


if __name__ == "__main__":
    main()
