"""The library's command line, for the corpus jobs: ``python -m tabulark.llm list``."""

from tabulark.cli import main
from tabulark.jobs import find_jobs_in_modules
from tabulark.llm import jobs

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules(jobs))
