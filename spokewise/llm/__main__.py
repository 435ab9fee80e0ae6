"""Command-line entry point for the corpus operators.

python -m spokewise.llm drop-near-duplicates --docs /data/documents.parquet --save /lake/distinct
"""

from __future__ import annotations

from spokewise.cli import main
from spokewise.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    quality,
    scoring,
    secret_scan,
    substrings,
    surrogates,
    tool_calls,
)

OPERATORS = (
    quality.apply_quality_rules,
    near_duplicates.near_duplicate_groups,
    near_duplicates.drop_near_duplicates,
    substrings.remove_repeated_passages,
    decontamination.find_leaks,
    decontamination.drop_contaminated,
    surrogates.replace_personal_data,
    secret_scan.find_secrets,
    language.document_languages,
    scoring.score_documents,
    packing.pack_documents,
    packing.assemble_sequences,
    tool_calls.link_tool_calls,
)
COMMANDS = {operator.__name__.replace("_", "-"): operator for operator in OPERATORS}

if __name__ == "__main__":
    main(commands=COMMANDS)
