-- The positions of the set bits of the column mask, or null.
CASE WHEN regexp_full_match(mask, '[0-9a-fA-F]+') THEN list_filter(
    range(4 * length(mask)),
    lambda n: ((strpos('0123456789abcdef', lower(mask)[length(mask) - n // 4]) - 1) >> (n % 4)) & 1 = 1
)::INTEGER[] END
