-- The most specific block of each address that lies in one.
-- uses: ipv4_hosts
WITH parts AS (
    SELECT *, split_part(cidr, '/', 1) AS address,
        try_cast(split_part(cidr, '/', 2) AS INT) AS bits,
        CASE WHEN regexp_full_match(address, '[0-9]{1,3}([.][0-9]{1,3}){3}')
        THEN string_split(address, '.')::BIGINT[] END AS octets
    FROM networks WHERE regexp_full_match(cidr, '[^/]+/[0-9]+')
), blocks AS MATERIALIZED (
    SELECT network_id, network_name, monitored, bits, 1::BIGINT << (32 - bits) AS width,
        list_reduce(octets, lambda a, b: a * 256 + b) // width * width AS low
    FROM parts WHERE bits <= 32 AND list_max(octets) <= 255
)
SELECT host_ip, network_id, network_name, monitored
FROM ipv4_hosts JOIN blocks ON number >= low AND number < low + width
QUALIFY row_number() OVER (PARTITION BY host_ip ORDER BY bits DESC, network_id) = 1
