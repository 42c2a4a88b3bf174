"""Entry point for ``python -m pulseloom.llm`` and for ``spark-submit``."""

import sys
from collections.abc import Sequence

from pulseloom import cli
from pulseloom.llm import commands


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand from ``commands`` and return the exit status."""
    return cli.main(
        argv,
        cli.build_parser([commands], "Preparing text for language-model training."),
    )


if __name__ == "__main__":
    sys.exit(main())
