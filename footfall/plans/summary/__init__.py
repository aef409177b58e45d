"""Standard log reports: totals, statuses, URLs, errors, hosts and hourly traffic."""
