"""Entry point for corpus jobs: ``python -m coursemill.llm JOB DATA_DIR``."""

from coursemill.cli import get_module_jobs, main
from coursemill.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
