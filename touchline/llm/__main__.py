"""CLI entry point for the corpus reports: ``python -m touchline.llm JOB INPUT [options]``."""

from touchline import cli
from touchline.llm import reports

JOBS = (
    reports.chat_windows,
    reports.contamination_report,
    reports.language_report,
    reports.license_report,
    reports.near_duplicate_report,
    reports.quality_rule_report,
    reports.quality_score_report,
    reports.repeated_bytes_report,
    reports.repeated_words_report,
    reports.source_mix_report,
)

if __name__ == "__main__":
    cli.main(jobs={job.__name__: job for job in JOBS})
