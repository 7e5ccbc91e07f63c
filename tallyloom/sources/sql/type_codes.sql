-- A character beyond U+FFFF counts as its two surrogates.
SELECT sock_type,
    coalesce(list_sum([
        if(point < 65536, point, 55296 + (point - 65536) // 1024 + 56320 + (point - 65536) % 1024)
        FOR point IN [unicode(sock_type[i]) FOR i IN range(1, length(sock_type) + 1)]
    ]), 0)::BIGINT AS type_code
FROM (SELECT DISTINCT sock_type FROM valid_orders)
