"""CLI entry point for the corpus jobs: ``python -m candor.llm <job> <data_dir>``."""

from candor import catalog, cli
from candor.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.jobs_in(jobs))
