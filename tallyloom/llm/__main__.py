"""Command-line entry point for corpus jobs: ``python -m tallyloom.llm JOB --data-dir FOLDER``."""

from tallyloom.cli import main
from tallyloom.llm import jobs

if __name__ == "__main__":
    main(
        offered={
            name: job for name, job in vars(jobs).items() if name.startswith("corpus_")
        }
    )
