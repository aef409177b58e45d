-- An expression: the pattern of a valid line, with a group for each text field.
'^([^[:space:]]+) [^[:space:]]+ [^[:space:]]+ \[([\w:/]+[ \t\v\f][+-]\d{4})\]'
    || ' "([^[:space:]]+) ([^[:space:]]*)[ \t\v\f]*([^[:space:]]*)"'
    || ' (\d{3}) ([^[:space:]]+) "([^"\r\n]*)" "([^"\r\n]+)"[\x{85}\x{2028}\x{2029}]?\z'
