"""CLI entry point for the corpus jobs: `python -m millrace.llm JOB ...`."""

from millrace.cli import main
from millrace.llm import queries

JOBS = (
    queries.judged_page_urls,
    queries.page_main_texts,
    queries.archived_pages,
    queries.document_quality,
    queries.document_toxicity,
    queries.near_duplicate_groups,
    queries.deduplicated_passages,
    queries.benchmark_contamination,
    queries.resampled_documents,
    queries.conversation_prefixes,
    queries.document_tokens,
    queries.document_shards,
)

if __name__ == "__main__":
    main(jobs=JOBS)
