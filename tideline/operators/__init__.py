"""DataFrame operators: windows and top-N, sequences, trailing aggregates, reconciliation, upserts, change logs."""
