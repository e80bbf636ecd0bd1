-- The domain that is delivered for the column qname.
string_split(
    rtrim(regexp_replace(regexp_replace(qname, '\.$', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), ','), ','
)[-1]
