"""Entry point for running a job with ``python -m glyphmeans`` or ``spark-submit``."""

from glyphmeans.cli import main

if __name__ == "__main__":
    main()
