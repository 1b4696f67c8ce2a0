-- The monitored lines that cannot be parsed.
-- uses: checked_lines
SELECT filename, value, reason FROM checked_lines WHERE reason IS NOT NULL
