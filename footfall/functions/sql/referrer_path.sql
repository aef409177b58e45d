-- An expression: the path of `referrer`, or '/'.
coalesce(
    nullif(regexp_replace(regexp_extract(referrer, '^[^?#]*'), '^[A-Za-z]+://[^/]*', ''), ''), '/'
)
