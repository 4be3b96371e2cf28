"""DataFrame -> DataFrame building blocks of the ledger, block and graph jobs."""
