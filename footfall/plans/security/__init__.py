"""Detection of scans, brute-force logins, attack signatures and other abuse."""
