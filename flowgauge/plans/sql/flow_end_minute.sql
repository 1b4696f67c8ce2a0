-- The minute in which each flow ends.
-- uses: parsed_flows
SELECT filename, start_ts, duration_ms,
    strftime(start_ts + to_microseconds(duration_ms * 1000), '%Y-%m-%d-%H:%M') AS tstamp
FROM parsed_flows
