"""DataFrame-to-DataFrame operators: ledger, matching, tax, comparison and reports."""
