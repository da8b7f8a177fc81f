"""End-to-end formatting, reconciliation and reporting runs built from the operators."""
