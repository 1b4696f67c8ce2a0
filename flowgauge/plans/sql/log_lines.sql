-- The lines of the files that are flow logs.
SELECT filename, value FROM flow_lines WHERE starts_with(filename, 'nfcapd')
