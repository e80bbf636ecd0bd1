-- The verdict for the columns handling and categories: 1, 0, or null where it can't be decided.
CASE
    WHEN handling IN ('blocked', 'botnet', 'domaintagging', 'malware', 'nxdomain', 'phish', 'refused', 'security')
        THEN 1
    WHEN handling IN ('url-proxy', 'url-proxy-https') THEN list_contains(categories, 151)::INTEGER
    ELSE 0
END
