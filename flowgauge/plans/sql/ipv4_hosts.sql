-- The IPv4 addresses in the decoded records, with their octets and number.
SELECT *, list_reduce(octets, lambda a, b: a * 256 + b) AS number
FROM (
    SELECT host_ip, CASE WHEN regexp_full_match(host_ip, '[0-9]{1,3}([.][0-9]{1,3}){3}')
        THEN string_split(host_ip, '.')::BIGINT[] END AS octets
    FROM (SELECT src_ip AS host_ip FROM flow_records UNION SELECT dst_ip FROM flow_records)
) WHERE list_max(octets) <= 255
