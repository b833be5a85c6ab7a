"""Entry point for `python -m tillroll`, and the application file for spark-submit."""

from tillroll.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
