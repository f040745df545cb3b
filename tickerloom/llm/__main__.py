"""``python -m tickerloom.llm JOB DATA_DIR`` runs one of the corpus jobs."""

from tickerloom.cli import find_jobs_in_modules, main
from tickerloom.llm import jobs

main(
    jobs=find_jobs_in_modules(jobs),
    program="tickerloom.llm",
    purpose="Preparing a text corpus for language-model training.",
)
