"""CLI entry point for the corpus jobs: ``python -m carbonpanel.llm <job> <data_dir> [options]``."""

from carbonpanel.cli import main
from carbonpanel.llm import jobs

if __name__ == "__main__":
    main(
        jobs={
            name: job
            for name, job in vars(jobs).items()
            if name.endswith("_report") and not name.startswith("_")
        }
    )
