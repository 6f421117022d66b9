"""Entry point for `python -m covertide` and spark-submit."""

from covertide.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
