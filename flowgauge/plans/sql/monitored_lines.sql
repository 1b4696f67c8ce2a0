-- The log lines that mention a monitored network.
-- uses: log_lines
SELECT * FROM log_lines WHERE contains(value, '202.113.') OR contains(value, '59.67.')
