"""Table-level operators: generated columns, sampling, membership, foreign keys, cleaning."""
