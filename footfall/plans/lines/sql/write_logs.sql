-- Writing the lines to files and reading them back changes nothing.
${format_logs}
