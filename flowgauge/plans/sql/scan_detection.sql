-- Sweeps and port scans per five minutes.
-- uses: probes
SELECT end_window AS window_start, src_ip, 'sweep' AS kind, dst_port AS target,
    count(DISTINCT dst_ip) AS spread, count(*) AS probes
FROM probes WHERE dst_port IS NOT NULL GROUP BY ALL HAVING spread >= 20
UNION ALL
SELECT end_window, src_ip, 'port_scan', dst_ip, count(DISTINCT dst_port) AS spread, count(*)
FROM probes WHERE dst_port IS NOT NULL GROUP BY ALL HAVING spread >= 20
