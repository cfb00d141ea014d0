"""Data quality: table-wide audits and load-time validation based on the declared rules, plus control totals."""
