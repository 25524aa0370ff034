"""Run a corpus job by name: ``python -m dialtide.llm <job> <corpus folder>``."""

from dialtide.cli import main
from dialtide.llm.decontamination import benchmark_contamination
from dialtide.llm.exact_dedup import exact_duplicates
from dialtide.llm.language_id import page_languages
from dialtide.llm.line_dedup import repeated_lines
from dialtide.llm.near_dedup import near_duplicates
from dialtide.llm.packing import packed_documents
from dialtide.llm.quality import quality_scores
from dialtide.llm.substring_dedup import repeated_passages
from dialtide.llm.token_counts import document_token_counts
from dialtide.llm.token_store import export_token_ids

JOBS = (
    page_languages,
    exact_duplicates,
    near_duplicates,
    repeated_lines,
    repeated_passages,
    benchmark_contamination,
    quality_scores,
    document_token_counts,
    export_token_ids,
    packed_documents,
)

if __name__ == "__main__":
    main(tasks={job.__name__: job for job in JOBS})
