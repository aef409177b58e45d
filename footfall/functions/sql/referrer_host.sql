-- An expression: the lower-cased host of `referrer`, or ''.
translate(
    regexp_extract(referrer, '^[A-Za-z]+://([^/?#:]*)', 1),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)
