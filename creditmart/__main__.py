"""CLI entry point for `python -m creditmart` and `spark-submit`."""

from creditmart.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
