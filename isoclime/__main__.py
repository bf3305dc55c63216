"""Entry point for `python -m isoclime` and for spark-submit."""

from isoclime.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
