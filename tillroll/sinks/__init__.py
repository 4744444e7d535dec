"""Writers: text reports in key order or key shards, and ledger tables that take each batch once."""
