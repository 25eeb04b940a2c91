"""Run a built-in corpus query: `python -m tillhouse.llm QUERY --data FOLDER --save-to TABLE`."""

import sys

from tillhouse.cli import run_query
from tillhouse.llm import queries

QUERIES = [
    queries.bpe_round_trip,
    queries.token_counts,
    queries.secret_spans,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.nearest_neighbours,
    queries.document_shards,
    queries.packed_pieces,
]

if __name__ == "__main__":
    sys.exit(run_query(QUERIES))
