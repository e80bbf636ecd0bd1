-- The time of the column stamp, or null.
CASE
    WHEN regexp_full_match(substr(stamp, 10, 8), '[0-9a-fA-F]+')
        AND try_cast('0x' || substr(stamp, 10, 8) AS BIGINT) < 2147483648
    THEN to_timestamp(try_cast('0x' || substr(stamp, 10, 8) AS BIGINT))
END
