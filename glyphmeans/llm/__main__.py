"""Command-line entry point for the text processing jobs."""

from glyphmeans.cli import main
from glyphmeans.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
