"""CLI entry point. Run with `python -m ladderlog`, or pass this file to spark-submit."""

from ladderlog.cli import main

if __name__ == "__main__":
    main()
