SELECT * FROM staged_ranks
