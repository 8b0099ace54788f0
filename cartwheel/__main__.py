"""CLI entry point for `python -m cartwheel` and `spark-submit`."""

from cartwheel.cli import main

main()
