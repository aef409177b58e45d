-- The view shows the parsed requests as they are.
${parse_logs}
