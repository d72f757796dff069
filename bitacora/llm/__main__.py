"""CLI entry point for the corpus jobs: ``python -m bitacora.llm JOB DATA_DIR [options]``."""

from bitacora import cli
from bitacora.llm import jobs

if __name__ == "__main__":
    cli.main(offered=cli.collect_jobs(jobs))
