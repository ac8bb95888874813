"""CLI entry point for the training-data jobs: `python -m skillpulse.llm <job> [options]`."""

from skillpulse.cli import main
from skillpulse.jobs import collect_jobs
from skillpulse.llm import jobs

main(
    jobs={
        name: job
        for name, job in collect_jobs(jobs).items()
        if job is not jobs.read_table
    }
)
