"""Reading ledgers and raw inputs, and writing results."""
