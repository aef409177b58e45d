"""Log sources and sinks: text files, uploaded files and the input tables."""
