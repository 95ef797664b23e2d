"""Command-line interface for the corpus reports: ``python -m viewtally.llm REPORT DATA_DIR``."""

from viewtally.cli import main
from viewtally.jobs import jobs_in

if __name__ == "__main__":
    main(jobs=jobs_in("viewtally.llm.queries"))
