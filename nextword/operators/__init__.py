"""DataFrame operators of the model build: records, counts, estimation, ranking, audits."""
