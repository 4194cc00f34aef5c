"""Entry point for running one corpus operator via ``python -m panelsmith.llm <job> <corpus folder>`` or ``spark-submit``."""

from __future__ import annotations

from collections.abc import Sequence

from panelsmith import cli
from panelsmith.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    cli.run_command("panelsmith.llm", cli.discover_jobs([jobs]), argv)


if __name__ == "__main__":
    main()
