"""Analytics jobs beyond the operational reports: students served, funding, family groups and dropout."""
